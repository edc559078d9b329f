"""Seeded, repeatable sampling of images and annotation rows.

A sample is the n keys with the smallest md5(seed, key): md5 acts as a
random permutation, so every subset of size n is equally likely, the same
seed and input give the same sample, and DuckDB or any other engine can
reproduce it.  Picking them is a top-n (each task keeps n candidates); the
chosen keys (n rows, a caller's bound) are broadcast back to the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.operators.ranking import global_row_number, seeded_order

# Samples up to this size are picked by a top-n (each task keeps n rows) and
# broadcast back; larger ones are ranked in a distributed pass and joined by
# shuffle, since neither a heap nor a broadcast of that size is safe.
TOP_N_LIMIT = 100_000


def sample_images(annotations: DataFrame, n: int = 20, seed: int = 0, split: str | None = None) -> DataFrame:
    """Every row of min(n, D) distinct images chosen uniformly at random."""
    rows = annotations if split is None else annotations.where(F.col("split") == split)
    if n <= 0:
        return rows.limit(0)
    ids = rows.select("image_id").distinct().withColumn("_k", seeded_order(seed, "image_id"))
    if n <= TOP_N_LIMIT:
        chosen = ids.orderBy("_k", "image_id").limit(n).select("image_id")
        return rows.join(F.broadcast(chosen), "image_id", "left_semi")
    ranked = global_row_number(ids, order=["_k", "image_id"], name="_r")
    return rows.join(ranked.where(F.col("_r") <= n).select("image_id"), "image_id", "left_semi")


def sample_rows(rows: DataFrame, n: int = 8, seed: int = 0, keys=("entry_id", "obj_pos")) -> DataFrame:
    """min(n, M) rows chosen uniformly without replacement."""
    if n <= 0:
        return rows.limit(0)
    keyed = rows.withColumn("_k", seeded_order(seed, *keys))
    if n <= TOP_N_LIMIT:
        return keyed.orderBy("_k", *keys).limit(n).drop("_k")
    ranked = global_row_number(keyed, order=["_k", *keys], name="_r")
    return ranked.where(F.col("_r") <= n).drop("_k", "_r")
