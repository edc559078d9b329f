"""Exact de-duplication by a tree merge of sorted digest runs.

Documents are dealt over ``FAN_IN ** ROUNDS`` runs.  A run lists its texts' digests in order,
each with the number of documents that have it and the best one of them.  In every round,
neighbouring runs meet and are merged in one pass; entries become one where digest and text
length agree, and the better document stays.  After the last round, one run is left.

Runs are cut into slices by a hash of the digest, each with a tree of its own, so that no task
holds more than ``SLICE`` digests or so from a run.  A text that a third of the corpus shares is
one entry of each run.  The answer goes back down by way of the first runs' entries, so no join
meets all copies of a text under one key."""

from __future__ import annotations

from heapq import merge
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.llm.common import rows_like, stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
FAN_IN = 4
ROUNDS = 4
SLICE = 20_000
TEXT = ["digest", "n_bytes"]
# Entries of a run in the order that they are compared in: the first of equal texts is the best.
ENTRY = {"digest": pa.binary(), "n_bytes": pa.int64(), "longest": pa.int64(), "no_id": pa.bool_(), "doc_id": pa.int64(),
         "row": pa.int64(), "n": pa.int64()}
ENTRIES = ("array<struct<digest: binary, n_bytes: bigint, longest: bigint, no_id: boolean, doc_id: bigint, "
           "row: bigint, n: bigint>>")


def _normalised(text: str = "text"):
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "")


def _merge_runs(key: tuple, runs: pa.Table) -> pa.Table:
    """One sorted run of the sorted ``runs`` of a slice."""
    lists = []
    for run in runs["entries"].combine_chunks():
        lists.append(zip(*[run.values.field(name).to_pylist() for name in ENTRY]))
    entries = []
    for _, same in groupby(merge(*lists), key=itemgetter(0, 1)):
        *best, n = next(same)
        entries.append((*best, n + sum(other[-1] for other in same)))
    columns = [pa.array(values, kind) for values, kind in zip(zip(*entries), ENTRY.values())]
    merged = pa.ListArray.from_arrays(pa.array([0, len(entries)], pa.int32()), pa.StructArray.from_arrays(columns, list(ENTRY)))
    part, run = (pa.array([k.as_py()], pa.int32()) for k in key)
    return pa.table({"slice": part, "run": run, "entries": merged})


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Which of ``docs`` (doc_id, text) repeat another's text, white space aside.

    Of equal texts, the row with the longest original text stays, then the one
    with the smallest doc_id (null last).  Returns one row per input row: doc_id,
    keep_id, group_size, kept, text_sha256, n_chars.  Null texts count as empty ones; of
    rows repeated under one doc_id, exactly one can stay.  Other columns are
    ignored."""
    plain = _normalised()
    rows = stored(docs.select(
        F.col("doc_id").cast("long"), F.unhex(F.sha2(plain, 256)).alias("digest"), F.octet_length(plain).cast("long").alias("n_bytes"),
        F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), F.monotonically_increasing_id().alias("row")), "digests")
    slices = 1 + rows.count() // SLICE
    rows = rows.withColumn("run", F.pmod(F.xxhash64("row"), F.lit(FAN_IN ** ROUNDS)).cast("int"))
    best = F.struct((-F.col("n_chars")).cast("long").alias("longest"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    first = rows.groupBy(*TEXT, "run").agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("n"))
    runs = first.groupBy(F.pmod(F.xxhash64("digest"), F.lit(slices)).cast("int").alias("slice"), "run").agg(
        F.sort_array(F.collect_list(F.struct(*TEXT, "best.*", "n"))).alias("entries"))
    for _ in range(ROUNDS):
        runs = (runs.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int")).groupBy("slice", "run")
                .applyInArrow(_merge_runs, f"slice int, run int, entries {ENTRIES}"))
    merged = runs.select(F.inline("entries")).select(*TEXT, F.col("doc_id").alias("keep_id"), F.col("row").alias("best"), "n")
    answers = first.select(*TEXT, "run").join(merged, TEXT)
    return rows.join(answers, [*TEXT, "run"]).select(
        "doc_id", "keep_id", F.col("n").alias("group_size"), (F.col("row") == F.col("best")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "n_chars")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one for each text, with all their columns.

    Null texts count as empty ones; of rows that tie, or repeat each other, one stays."""
    original = F.xxhash64("doc_id", "n_chars").alias("original")
    kept = duplicate_groups(docs).where("kept").select("text_sha256", original)
    n_chars = F.coalesce(F.length("text"), F.lit(0))
    return rows_like(docs, kept, text_sha256=F.sha2(_normalised(), 256), original=F.xxhash64("doc_id", n_chars))
