"""Row numbers and running totals over an order, without a single-task window.

A window with no (or a skewed) ``partitionBy`` pulls a whole group into one
task.  Here the data is range-partitioned on (group, order) instead, each
partition numbers its own rows and sums its own values, and a small table of
per-partition totals (at most partitions + groups rows) supplies the offsets
that turn local numbers into global ones.  The order must be total (end it
with a key) so that reruns after a lost executor give the same numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxframe.session import ensure_checkpoint_dir


def _order_exprs(order: Sequence) -> list:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def running_totals(df: DataFrame, order: Sequence, group: Sequence[str] = (), sums: Sequence[str] = (),
                   rank_col: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` (1-based row number within ``group`` in ``order``) and,
    for each column ``c`` of ``sums``, ``cum_c``: the sum of ``c`` over the
    rows up to and including this one.

    ``order`` holds column names or sort expressions; it must be a total order
    within each group."""
    group = list(group)
    sums = list(sums)
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_exprs = [F.col(g) for g in group] + _order_exprs(order)
    key_cols = [f"_g{i}" for i in range(len(group))]

    # Range boundaries are sampled anew for every shuffle, and the totals and
    # the numbered rows must see the same ones: a reliable checkpoint deals the
    # rows out once, and keeps each row's place for retries.
    ensure_checkpoint_dir(spark)
    placed = (df.repartitionByRange(num_partitions, *sort_exprs)
              .sortWithinPartitions(*sort_exprs)
              .withColumns({"_pid": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()})
              .withColumns({k: F.col(g) for k, g in zip(key_cols, group)})
              .checkpoint(eager=True))

    # One row per (partition, group) piece; bounded by partitions + groups.
    pieces = placed.groupBy("_pid", *key_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"),
        *[F.sum(F.col(c).cast("double")).alias(f"_s_{c}") for c in sums])
    before = Window.partitionBy(*key_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        "_pid", *key_cols, "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_rank"),
        *[F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0.0)).alias(f"_off_{c}") for c in sums])

    # A group's rows are contiguous within a sorted partition, so a row's place
    # less the group's first place there is its local number.
    result = _join_offsets(placed, offsets, key_cols).withColumn(
        rank_col, (F.col("_pos") - F.col("_first") + 1 + F.col("_off_rank")).cast("long"))
    up_to = Window.partitionBy("_pid", *key_cols).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    for c in sums:
        local = F.coalesce(F.sum(F.col(c).cast("double")).over(up_to), F.lit(0.0))
        result = result.withColumn(f"cum_{c}", local + F.col(f"_off_{c}"))
    return result.drop("_pid", "_pos", "_first", "_off_rank", *key_cols, *[f"_off_{c}" for c in sums])


def _join_offsets(local: DataFrame, offsets: DataFrame, key_cols: list[str]) -> DataFrame:
    """Attach each piece's offsets; a null group key is a group of its own.
    The offsets table has at most partitions + groups rows; AQE broadcasts
    it from its measured size."""
    o = offsets.select(*[F.col(c).alias(f"_o{c}") for c in offsets.columns])
    cond = F.col("_pid") == F.col("_o_pid")
    for k in key_cols:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_o{k}"))
    joined = local.join(o, cond, "left")
    for c in offsets.columns:
        if c not in ("_pid", *key_cols):
            joined = joined.withColumnRenamed(f"_o{c}", c)
    return joined.drop(*[f"_o{c}" for c in ("_pid", *key_cols)])


def global_row_number(df: DataFrame, order: Sequence, name: str = "row_number", start: int = 1,
                      group: Sequence[str] = ()) -> DataFrame:
    """Consecutive numbers from ``start`` in ``order`` (within ``group``)."""
    out = running_totals(df, order, group=group, rank_col="_rank1")
    return out.withColumn(name, F.col("_rank1") + (start - 1)).drop("_rank1")


def seeded_order(seed: int, *keys) -> "F.Column":
    """A repeatable pseudo-random order key: md5 of the seed and the keys."""
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(k).cast("string"), F.lit("\u0000")) for k in keys]
    return F.md5(F.concat_ws("\u0001", *parts))

