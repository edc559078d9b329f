"""Secrets in texts: a pattern finds what may be one, a random forest removes false positives.

Candidates are long runs of letters and digits, and strings of any length and
characters where a secret is asked for: after a name such as password or api_key with
= or :, and before the host of a URL.  The forest judges them by their length, how often they change between kinds of characters, how much of them
common words cover, whether they are part of a path, and the words beside them.
It is trained on findings that people have labelled."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN = "[A-Za-z0-9_+/-]"
ASKING_WORD = "(?i:key|token|secret|passw|passphrase|pwd|auth|credential|bearer|private)"
# The name of a secret with its sign, such as password: or "api_key" =>
NAME = rf"(?=[a-cA-CkKpPsStT]){ASKING_WORD}[A-Za-z_-]{{0,30}}[0-9]{{0,3}}[\"'`]?\h{{0,9}}(?:=>|:=|:|=(?!=)|(?<=\h)==)"
CANDIDATE = "|".join([
    # After a name: all up to the closing quote, or else up to a space or the next parameter.
    rf"({NAME}\h{{0,9}}(?:(?i:bearer|basic)\h{{1,9}})?([\"'`])?+)(?:(?<=[\"'`])([^\n]+?)(?<!(?<!\\)\\)(?=\2)"
    r"|([^\s\"'`]\S*?)(?=[\"'`.,;<>()\[\]{}]{0,3}(?:\s|\z)|[&,;][\"']?[\w.-]{1,40}[\"']?[=:]))",
    # The password of a URL.
    r"(://[^\s:/@\"']{0,100}:)([^\s/]+)(?=@)",
    # A long run with a digit, up to a name that ends it; = only pads its end.
    rf"(?<!{RUN})(?=[A-Za-z_+/-]*[0-9])(?={RUN}{{16}})(?!{RUN}{{0,15}}?{NAME})({RUN}{{16,}}?(?={NAME})|{RUN}{{16,}}+(?:={{1,2}}(?![A-Za-z0-9_+/=-]))?)",
])
MARK = "\u0001"
BESIDE = 40          # characters looked at before and after a candidate
DICTIONARY = 400     # most common words that count as a dictionary
TRAINING = 20_000    # labelled findings to learn from

ASKING = rf"{ASKING_WORD}[\w-]*[\s\"'`=:>-]*(?:(?i:bearer|basic)\s+)?$|://[^\s:/@]*:$"
NAMING = r"(?i)(?:commit|revision|sha\d*|md5|checksum|digest|hash|uuid|etag|build|version|request|trace|file|image)\w*[\s\"'=:>-]*$"
CHANGE = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
FEATURES = ["length", "changes", "digits", "variety", "covered", "path", "assigned", "asking", "naming"]


def common_words(docs: DataFrame, n: int = DICTIONARY) -> list[str]:
    """The ``n`` most frequent words of 4 to 12 letters in all texts."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where(F.length("word").between(4, 12))
    return [r.word for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(n).collect()]


def candidates(docs: DataFrame) -> DataFrame:
    """What may be a secret in ``docs`` (doc_id, text): doc_id, start (code points before it), finding, before, after."""
    clean = docs.where(F.col("text").rlike(CANDIDATE)).select(
        F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), F.translate("text", MARK, " ").alias("text"))
    parts = F.split(F.regexp_replace("text", CANDIDATE, f"$1$5{MARK}$3$4$6$7{MARK}"), MARK)
    pieces = clean.select("doc_id", "row", F.posexplode(F.transform(parts, lambda part, i: F.struct(
        F.length(part).alias("n"), F.when(i % 2 == 1, part).alias("finding"),
        F.right(part, F.lit(BESIDE)).alias("tail"), F.left(part, F.lit(BESIDE)).alias("head")))))
    along = Window.partitionBy("row").orderBy("pos")
    # Other candidates may stand close by, so what is beside one can span several pieces.
    before = F.concat(*[F.coalesce(F.lag("col.tail", i).over(along), F.lit("")) for i in (3, 2, 1)])
    after = F.concat(*[F.coalesce(F.lead("col.head", i).over(along), F.lit("")) for i in (1, 2, 3)])
    return pieces.select(
        "doc_id", F.coalesce(F.sum("col.n").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"),
        "col.finding", F.right(before, F.lit(BESIDE)).alias("before"), F.left(after, F.lit(BESIDE)).alias("after"),
    ).where("finding is not null")


def _features(dictionary: list[str]) -> dict[str, Column]:
    finding, n = F.col("finding"), F.length("finding")
    before, after = (F.coalesce(F.col(c), F.lit("")) for c in ("before", "after"))
    words = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "$^"
    yes = {"assigned": before.rlike(r"[=:]>?\s*[\"'`]?$"), "asking": before.rlike(ASKING), "naming": before.rlike(NAMING)}
    return {
        "length": n, "changes": F.regexp_count(finding, F.lit(CHANGE)) / n, "digits": F.regexp_count(finding, F.lit("[0-9]")) / n,
        "variety": F.size(F.array_distinct(F.split(finding, ""))) / n,
        "covered": 1 - F.length(F.regexp_replace(F.lower(finding), words, "")) / n,
        "path": (F.regexp_count(finding, F.lit("/")) + before.rlike(r"[/\\.@]$").cast("int") + after.rlike(r"^[/\\.@]\w").cast("int")).cast("double"),
    } | {name: test.cast("double") for name, test in yes.items()}


def train_filter(findings: DataFrame, dictionary: list[str], trees: int = 30, depth: int = 7) -> PipelineModel:
    """A forest fitted to labelled ``findings`` (finding, before, after, label: 1 for a secret), at most ``TRAINING`` of them."""
    drawn = findings.where("finding <> '' and label in (0, 1)").orderBy(F.xxhash64("finding", "before"), "finding").limit(TRAINING)
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=11)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(
        drawn.select(*[c.cast("double").alias(n) for n, c in _features(dictionary).items()], F.col("label").cast("double")))


def find_secrets(docs: DataFrame, findings: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Secrets in ``docs`` (doc_id, text), judged by a forest learned from labelled ``findings``.

    Returns doc_id, start, finding and score for every candidate that scores
    ``threshold`` or more.  Null and empty texts hold none, repeated rows repeat theirs,
    and other columns are ignored."""
    dictionary = common_words(docs)
    model = train_filter(findings, dictionary)
    rated = model.transform(candidates(docs).withColumns({n: c.cast("double") for n, c in _features(dictionary).items()}))
    return rated.withColumn("score", vector_to_array("probability")[1]).where(F.col("score") >= threshold).select(
        "doc_id", "start", "finding", "score")
