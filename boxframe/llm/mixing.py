"""Mixing sources to target weights by entropy balancing.

Each source is to give a set number of words.  Among all ways to repeat or thin
its documents, the one that departs least from the corpus (in relative entropy,
charged to a document by its size plus the source's mean size) has rates
``min(most, exp(tilt * size / (size + mean)))``, with one tilt for each source.
The tilt solves a convex dual in one unknown; safeguarded Newton steps find all
sources' tilts side by side, each step one aggregation over the counts of
documents by source and size.  Short documents hardly change, long ones carry
the correction, and none is ruled out.

Rates become whole copies by systematic rounding along falling size, and single
documents of fitting size then take up what rounding left over."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxframe.llm.common import StoredSteps, stored
from boxframe.operators.ranking import global_row_number

WORD = r"[^\x20\x09-\x0D]+"
ROWS_A_BUCKET = 20_000
STEPS = 40
REPAIRS = 2


def _targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add target: ``share`` of all words dealt by weight, none above ``most`` times
    its source's size; what is cut off is dealt again to the others."""
    cap = most * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, capped, weight = 0.0, 0.0, sources.agg(F.sum("weight")).first()[0]
    while weight and (raised := (share * total - capped) / weight) > level * (1 + 1e-12):
        level = raised
        over = F.col("weight") * level >= cap
        capped, weight = sources.agg(F.sum(F.when(over, cap).otherwise(0.0)), F.sum(F.when(~over, F.col("weight")))).first()
    return sources.withColumn("target", F.least(cap, F.col("weight") * level))


def _rate(most: float):
    reach = F.col("size") / (F.col("size") + F.col("mean"))
    return F.when(F.col("full"), most).otherwise(F.least(F.lit(most), F.exp(F.col("tilt") * reach))), reach


def _tilts(counts: DataFrame, sources: DataFrame, most: float, precision: float = 1e-6) -> DataFrame:
    """Add tilt to ``sources``, by Newton steps on every source's dual at once."""
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))  # a source without words takes none
    state = sources.select(
        "source_no", "target", "mean", (ratio >= most * (1 - 1e-9)).alias("full"),
        F.when(ratio > 0, 2 * F.log(ratio)).otherwise(0.0).alias("tilt"),
        F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    steps = StoredSteps("tilts")
    for _ in range(STEPS):
        rate, reach = _rate(most)
        words = F.col("size") * F.col("n") * rate
        state = steps.store(counts.join(state, "source_no").groupBy("source_no", "target", "mean", "full", "tilt", "low", "high").agg(
            F.sum(words).alias("words"), F.sum(F.when(rate < most, words * reach).otherwise(0.0)).alias("slope")))
        off = F.col("words") - F.col("target")
        if not state.where(~F.col("full") & (F.abs(off) > precision * F.col("target"))).limit(1).count():
            break
        low = F.when(off < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(off < 0, F.col("high")).otherwise(F.col("tilt"))
        newton = F.col("tilt") - F.try_divide(off, F.col("slope"))
        halved = (F.when(high == float("inf"), low + F.abs(low) + 1).when(low == float("-inf"), high - F.abs(high) - 1)
                  .otherwise((low + high) / 2))
        state = state.select("source_no", "target", "mean", "full", F.when((newton > low) & (newton < high), newton)
                             .otherwise(halved).alias("tilt"), low.alias("low"), high.alias("high"))
    return state.select("source_no", "full", "tilt")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """How often the mix takes each of ``docs`` (doc_id, source, size in words).

    Sources in code point order, null last, take ``weights`` in turn and together
    ``share`` of all words.  Returns doc_id, size, source_size, target (the
    source's), copies (0 to ``most``) and taken (copies times size).  Equal
    tables give equal mixes; rows repeated under one doc_id are documents of their
    own; a source without words has target 0.  Other columns are ignored."""
    rows = stored(docs.select(F.col("doc_id").cast("long"), "source", F.col("size").cast("long"),
                              F.monotonically_increasing_id().alias("row")), "mix")
    by_size = rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    sources = by_size.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("docs"))
    numbered = global_row_number(sources, [F.col("source").isNull(), "source"], "source_no", 0)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = stored(_targets(stored(numbered.withColumn("weight", weight), "sources"), share, most)
                     .withColumn("mean", F.greatest(F.col("source_size") / F.col("docs"), F.lit(1.0))), "targets")
    named = sources.select(F.col("source").alias("_source"), "source_no")
    same = F.col("source").eqNullSafe(F.col("_source"))
    counts = stored(by_size.join(named, same).select("source_no", "size", "n"), "counts")
    sources = stored(sources.join(_tilts(counts, sources, most), "source_no", "left")
                     .select(F.col("source").alias("_source"), "source_no", "source_size", "docs", "target", "mean", "full", "tilt"),
                     "rates")

    # Rounding by running sums along falling size errs by half a document at most in each bucket.
    bucket = F.pmod(F.xxhash64("doc_id"), 1 + F.floor(F.col("docs") / ROWS_A_BUCKET))
    along = Window.partitionBy("source_no", "bucket").orderBy(F.desc("size"), "doc_id", "row")
    rated = rows.join(sources, same).withColumns({"rate": _rate(most)[0], "bucket": bucket})
    upto = F.sum("rate").over(along.rowsBetween(Window.unboundedPreceding, 0)) + 0.5
    mix = stored(rated.withColumn("upto", upto).select(
        "doc_id", "row", "source_no", "size", "source_size", "target",
        F.least(F.floor("upto") - F.floor(F.col("upto") - F.col("rate")), F.lit(most)).alias("copies")), "copies")
    for _ in range(REPAIRS):
        mix = stored(_repaired(mix, most), "copies")
    return mix.select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def _repaired(mix: DataFrame, most: int) -> DataFrame:
    """Take one document of each source once more or less, if that brings it closer to its target."""
    short = (mix.groupBy("source_no").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("short")))
    left = F.abs(F.abs("short") - F.col("size"))
    change = F.signum("short").cast("long")
    picks = (mix.join(short, "source_no").where((left < F.abs("short")) & (F.col("copies") + change).between(0, most))
             .groupBy("source_no").agg(F.min(F.struct(left.alias("left"), "doc_id", "row", change.alias("change"))).alias("pick"))
             .select("source_no", "pick.row", "pick.change"))
    return mix.join(picks, ["source_no", "row"], "left").select(
        *[c for c in mix.columns if c != "copies"], (F.col("copies") + F.coalesce("change", F.lit(0))).alias("copies"))


def document_words(docs: DataFrame) -> DataFrame:
    """doc_id, source and size of ``docs``: the number of words in the text (null: 0)."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, source, text and more columns) as often as the mix takes them.

    Rows alike in these three columns are taken alike: the mix sees them as one
    document of their joint size.  Null ids and sources are values of their own."""
    unit = F.xxhash64("doc_id", "source", "text")
    units = (document_words(docs.select(unit.alias("doc_id"), "source", "text"))
             .groupBy("doc_id").agg(F.min("source").alias("source"), F.sum("size").alias("size")))
    copies = mix_sources(units).where("copies > 0").select(F.col("doc_id").alias("unit"), F.col("copies").cast("int"))
    rows = docs.select(F.struct("*").alias("row"), unit.alias("unit")).join(copies, "unit")
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
