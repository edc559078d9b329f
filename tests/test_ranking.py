"""Global row numbers and running totals over rows that carry other columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from boxframe.operators.ranking import global_row_number, running_totals


def test_numbers_are_consecutive_when_a_payload_is_read_later(spark):
    n = 1_000_000
    rows = spark.range(n).select(F.xxhash64("id").alias("key"), F.md5(F.col("id").cast("string")).alias("payload"))
    numbered = global_row_number(rows, order=["key"], name="n").where(F.length("payload") == 32)
    got = numbered.agg(F.count_distinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(got) == (n, 1, n)


def test_running_sums_by_group_match_a_plain_loop(spark):
    data = [(None if i % 5 == 0 else f"g{i % 3}", i, float(i % 7)) for i in range(500)]
    df = spark.createDataFrame(data, "g string, i long, v double")
    got = {(r.g, r.i): (r["rank"], r.cum_v) for r in running_totals(df, [F.desc("i")], ["g"], ["v"]).collect()}
    count, total = {}, {}
    for g, i, v in sorted(data, key=lambda r: -r[1]):
        count[g], total[g] = count.get(g, 0) + 1, total.get(g, 0.0) + v
        assert got[g, i] == (count[g], total[g])
