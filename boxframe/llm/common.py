"""Steps that several corpus jobs share: stored intermediate tables and gapless numbers within keys."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxframe.session import ensure_checkpoint_dir


def _write(df: DataFrame, name: str) -> str:
    ensure_checkpoint_dir(df.sparkSession)
    path = f"{df.sparkSession.sparkContext.getCheckpointDir()}/boxframe-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the folder that all executors share and read it back.

    What follows starts from these files, so a lost executor costs no more than
    its own tasks, and several readers see the same rows in the same places."""
    return df.sparkSession.read.schema(df.schema).parquet(_write(df, name))


class StoredSteps:
    """The steps of a loop, stored in turn: each takes the place of the one before,
    whose folder is deleted, so that long loops don't fill the disk."""

    def __init__(self, name: str):
        self.name, self.last = name, None

    def store(self, df: DataFrame) -> DataFrame:
        spark, now = df.sparkSession, _write(df, self.name)
        if self.last is not None:
            folder = spark._jvm.org.apache.hadoop.fs.Path(self.last)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        self.last = now
        return spark.read.schema(df.schema).parquet(now)


def number_within(rows: DataFrame, key: str, order: Sequence[str], buckets: int, name: str) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps, as column ``name``.

    A key may hold most of the table: its rows are dealt over ``buckets`` by a
    hash of ``order``, numbered there, and shifted by what the buckets before
    hold.  ``rows`` must be stored, and ``key`` holds no nulls; rows alike in all
    of ``order`` are numbered in any order."""
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    before = Window.partitionBy("_key").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy(F.col(key).alias("_key"), F.col("_bucket").alias("_of")).agg(F.count(F.lit(1)).alias("_n"))
               .select("_key", "_of", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    local = F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(*order)) - 1
    return (dealt.withColumn("_local", local)
            .join(offsets, (F.col(key) == F.col("_key")) & (F.col("_bucket") == F.col("_of")))
            .withColumn(name, F.col("_local") + F.col("_before"))
            .drop("_bucket", "_key", "_of", "_local", "_before"))


def rows_like(docs: DataFrame, picked: DataFrame, **keys: Column) -> DataFrame:
    """One row of ``docs`` for each row of ``picked`` that it agrees with, with the columns of ``docs``.

    ``keys`` are computed from ``docs`` and compared with the columns of ``picked``
    of the same names; neither side may give nulls.  The row travels as one
    value, so that no column of ``docs`` is mistaken for a key."""
    rows = docs.select(F.struct("*").alias("row"), *[key.alias(name) for name, key in keys.items()])
    return rows.join(picked, list(keys), "left_semi").dropDuplicates(list(keys)).select("row.*")


def held_out(doc_id: str, parts: int, part: int):
    """Whether a row is kept from training: the CRC-32 of its id's text falls in ``part`` of ``parts``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, each: int, most_bytes: int) -> list[tuple[str, int]]:
    """Up to ``each`` distinct texts of either value of ``label``, from texts of up to ``most_bytes``.

    ``labels`` (doc_id and the label) holds the rows that may be learned from; which
    of them are drawn hangs on a hash of their ids, so reruns draw the same."""
    picks = None
    for value in (0, 1):
        some = (labels.where(F.col(label) == value).select(F.col("doc_id").alias("_id"), F.lit(value).alias("_label"))
                .orderBy(F.xxhash64("_id"), "_id").limit(each))
        picks = some if picks is None else picks.union(some)
    rows = (docs.where(F.octet_length("text").between(1, most_bytes))
            .join(F.broadcast(picks), F.col("doc_id") == F.col("_id")).select("_id", "text", "_label").collect())
    return sorted({(r.text, r["_label"]) for r in rows})
