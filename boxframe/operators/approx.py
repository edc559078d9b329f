"""Approximate statistics for very large tables.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles use Greenwald-Khanna summaries (``percentile_approx``); both are
fixed-size aggregation buffers that merge map-side, so a huge group costs a
sketch, not its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 1% keeps the
# estimate within 5% at 95% confidence with a wide margin.
DISTINCT_RSD = 0.01
# Groups whose estimate is below this are counted exactly instead; a true
# count under 100 cannot be estimated this high at the sketch's accuracy.
EXACT_BELOW = 1000
# percentile_approx accuracy: rank error at most group size / accuracy.
QUANTILE_ACCURACY = 1000


def approx_distinct_with_exact_tail(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Estimated distinct ``value`` per ``keys``; groups whose estimate is
    small are recounted exactly from their (few) rows.  The list of small
    groups is one row per group; AQE broadcasts it when it is small."""
    est = rows.groupBy(*keys).agg(F.approx_count_distinct(value, DISTINCT_RSD).alias("_est"))
    small = est.where(F.col("_est") < EXACT_BELOW).select(*keys)
    exact = (rows.join(small, keys, "left_semi")
             .groupBy(*keys).agg(F.countDistinct(value).alias("_exact")))
    return est.join(exact, keys, "left").select(
        *keys, F.coalesce("_exact", "_est").cast("long").alias(name))


def approx_images_per_attribute(label_docs: DataFrame) -> DataFrame:
    """Estimated distinct images per (attribute, value, split) for weather,
    scene and time of day, over entries that yield annotation rows.

    Attributes are per entry, so the entries are read directly instead of
    their exploded boxes."""
    docs = label_docs.where(F.col("labels").isNull() | (F.size("labels") > 0))
    rows = docs.select("split", F.col("name").alias("image_id"), F.expr(
        "stack(3, 'weather', attributes.weather, 'scene', attributes.scene, "
        "'timeofday', attributes.timeofday) as (attribute, value)"))
    rows = rows.where(F.col("value").isNotNull())
    out = approx_distinct_with_exact_tail(rows, ["attribute", "value", "split"], "image_id", "images")
    return out.select("attribute", "value", "split", "images")


AREA_QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]
DECILES = [i / 10 for i in range(1, 10)]


def approx_box_area_quantiles(enriched: DataFrame) -> DataFrame:
    """p01, p25, p50, p75, p99 of signed box area per class and split."""
    rows = enriched.where(F.col("category").isNotNull() & F.col("width").isNotNull() & F.col("height").isNotNull())
    q = rows.groupBy("category", "split").agg(
        F.percentile_approx(F.col("width") * F.col("height"), AREA_QUANTILES, QUANTILE_ACCURACY).alias("q"))
    names = ["p01", "p25", "p50", "p75", "p99"]
    return q.select("category", "split", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_confidence_quantiles(preds: DataFrame) -> DataFrame:
    """Prediction count and confidence deciles per run and predicted class."""
    return preds.groupBy("run", "category").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.percentile_approx("pred_conf", DECILES, QUANTILE_ACCURACY).alias("deciles"))
