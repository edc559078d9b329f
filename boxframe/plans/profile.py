"""Profiling jobs over a table folder: distributions, summaries and extremes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxframe.operators import annotations as ann
from boxframe.operators import approx, quality, sampling
from boxframe.operators import distributions as dist
from boxframe.operators.extremes import extreme_boxes as _extreme_boxes
from boxframe.plans.common import ENTRY_COLUMNS, annotations, enriched, entries, with_annotations
from boxframe.session import work_dir
from boxframe.sources.tables import read_table


def image_distribution(spark: SparkSession, folder: str, column: str = "weather") -> DataFrame:
    """Distinct images per value of ``column`` and split, with shares and label text.

    An entry-level column is counted over the entries themselves: the
    distinct count does not depend on how many boxes repeat the value."""
    source = entries(spark, folder) if column in ENTRY_COLUMNS else annotations(spark, folder)
    return dist.image_distribution(source, column)


def _attribute_distribution(spark: SparkSession, folder: str, column: str) -> DataFrame:
    return image_distribution(spark, folder, column).withColumnRenamed("value", column)


def weather_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each split's images per weather value."""
    return _attribute_distribution(spark, folder, "weather")


def scene_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each split's images per scene value."""
    return _attribute_distribution(spark, folder, "scene")


def timeofday_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each split's images per time of day."""
    return _attribute_distribution(spark, folder, "timeofday")


def column_distribution(spark: SparkSession, folder: str, column: str = "traffic_light_color") -> DataFrame:
    """Rows per value of ``column`` and split, with the share of non-null rows."""
    return dist.column_distribution(annotations(spark, folder), column)


def category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Boxes per class and split."""
    return dist.category_distribution(annotations(spark, folder))


def cooccurrence(spark: SparkSession, folder: str, col1: str = "category", col2: str = "weather") -> DataFrame:
    """Dense crosstab of two annotation columns."""
    return dist.cooccurrence(annotations(spark, folder), col1, col2)


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Samples per class over both splits, largest first."""
    return dist.category_summary(annotations(spark, folder))


def occlusion_truncation(spark: SparkSession, folder: str) -> DataFrame:
    """Occluded and truncated combinations within class and split."""
    return dist.occlusion_truncation(annotations(spark, folder))


def multi_attribute_distribution(spark: SparkSession, folder: str, category_column: str = "category",
                                 attribute_col_1: str = "weather", attribute_col_2: str = "timeofday",
                                 split_column: str = "split") -> DataFrame:
    """Pairs of two attribute values within class and split."""
    return dist.multi_attribute_distribution(annotations(spark, folder), category_column, attribute_col_1,
                                             attribute_col_2, split_column)


def class_balance_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train against val class shares."""
    return dist.class_balance_by_split(annotations(spark, folder))


def top_classes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most frequent val classes."""
    return dist.top_classes(annotations(spark, folder), "val", k)


def boxes_per_image_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Entries per number of boxes, per split."""
    return dist.boxes_per_image_stats(read_table(spark, folder, "label_docs"))


def box_size_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Box size statistics and size buckets per class and split."""
    return dist.box_size_by_class(enriched(spark, folder))


def box_center_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Box centres on a 10 x 10 grid per class and split."""
    return dist.box_center_heatmap(enriched(spark, folder))


def extreme_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest box per class."""
    return _extreme_boxes(annotations(spark, folder))


def unlabeled_images(spark: SparkSession, folder: str) -> DataFrame:
    """Images with a row of no class, in order of first appearance."""
    return ann.unlabeled_images(annotations(spark, folder))


def class_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Train classes numbered alphabetically from 0."""
    return ann.class_vocabulary(annotations(spark, folder))


def enrich_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Annotation rows with geometry and class index."""
    e = enriched(spark, folder)
    return e.select("entry_id", "obj_pos", "split", "image_id", "category", "center_x", "center_y", "width",
                    "height", "center_x_norm", "center_y_norm", "width_norm", "height_norm", "category_idx")


def filter_by(spark: SparkSession, folder: str, conditions: dict | None = None) -> DataFrame:
    """Annotation rows matching all column equalities."""
    if conditions is None:
        conditions = {"split": "val", "weather": "rainy", "category": "pedestrian"}
    return ann.filter_by(annotations(spark, folder), conditions).select(
        "entry_id", "obj_pos", "split", "image_id", "weather", "category",
        "bbox_x1", "bbox_y1", "bbox_x2", "bbox_y2")


def take_rows(spark: SparkSession, folder: str, split: str = "train", indices=range(8)) -> DataFrame:
    """Rows of one split at given positions."""
    return ann.take_rows(annotations(spark, folder), split, indices)


def head_images(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The first n entries of each split, flattened."""
    docs = ann.head_entries(read_table(spark, folder, "label_docs"), n)
    return ann.flatten_annotations(docs).select("entry_id", "obj_pos", "split", "image_id", "category")


def validate_label_docs(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Boxes that break a well-formedness rule, with the first reason.

    One pass writes every box under ``out_dir/boxes``: the bad ones with their
    reason in ``quarantined=true``, the others unchanged in
    ``quarantined=false``, where later jobs read them."""
    path = os.path.join(out_dir or work_dir(spark, "validate_label_docs"), "boxes")
    checked = ann.validate_boxes(annotations(spark, folder)).withColumn("quarantined", F.col("reason").isNotNull())
    checked.write.partitionBy("quarantined").parquet(path)
    return spark.read.schema(checked.schema).parquet(path).where("quarantined").select(
        "entry_id", "obj_pos", "split", "image_id", "category", "reason")


def sample_images(spark: SparkSession, folder: str, n: int = 20, seed: int = 0, split: str | None = None) -> DataFrame:
    """All rows of a seeded random sample of n images."""
    return sampling.sample_images(annotations(spark, folder), n, seed, split).select(
        "entry_id", "obj_pos", "split", "image_id", "category")


def sample_boxes(spark: SparkSession, folder: str, n: int = 8, seed: int = 0,
                 conditions: dict | None = None) -> DataFrame:
    """A seeded random sample of n annotation rows, optionally filtered first."""
    rows = ann.filter_by(annotations(spark, folder), conditions or {})
    return sampling.sample_rows(rows, n, seed).select("entry_id", "obj_pos", "split", "image_id", "category")


def duplicate_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Names listed in more than one label entry."""
    return quality.duplicate_entries(read_table(spark, folder, "label_docs"))


def overlapping_boxes(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Strongly overlapping box pairs within one label entry."""
    return quality.overlapping_boxes(annotations(spark, folder), threshold)


def approx_images_per_attribute(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct images per weather, scene and time of day value and split."""
    return approx.approx_images_per_attribute(read_table(spark, folder, "label_docs"))


def approx_box_area_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate box area quantiles per class and split."""
    return approx.approx_box_area_quantiles(enriched(spark, folder))


# ---------------------------------------------------------------- DuckDB check SQL

def _distribution_sql(column: str) -> str:
    return with_annotations(f"""
, c AS (SELECT {column} AS value, split, count(DISTINCT image_id) AS count
        FROM ann WHERE {column} IS NOT NULL GROUP BY 1, 2)
SELECT value AS {column}, split, count,
       count * 100.0 / sum(count) OVER (PARTITION BY split) AS percentage
FROM c""")


WEATHER_DISTRIBUTION_SQL = _distribution_sql("weather")
SCENE_DISTRIBUTION_SQL = _distribution_sql("scene")
TIMEOFDAY_DISTRIBUTION_SQL = _distribution_sql("timeofday")

CATEGORY_DISTRIBUTION_SQL = with_annotations("""
, c AS (SELECT category, split, count(*) AS count FROM ann WHERE category IS NOT NULL GROUP BY 1, 2)
SELECT category, split, count, count * 100.0 / sum(count) OVER (PARTITION BY split) AS percentage FROM c""")

CATEGORY_SUMMARY_SQL = with_annotations("""
SELECT category, count(*) AS number_of_samples,
       round_even(count(*) * 100.0 / (SELECT count(*) FROM ann), 3) AS percentage_of_samples
FROM ann WHERE category IS NOT NULL GROUP BY 1""")

CLASS_VOCABULARY_SQL = with_annotations("""
SELECT category, CAST(row_number() OVER (ORDER BY category COLLATE "binary") - 1 AS INTEGER) AS category_idx
FROM (SELECT DISTINCT category FROM ann WHERE split = 'train' AND category IS NOT NULL)""")

BOXES_PER_IMAGE_STATS_SQL = """
SELECT split, CAST(coalesce(len(labels), 0) AS INTEGER) AS boxes, count(*) AS images
FROM label_docs GROUP BY 1, 2"""

TOP_CLASSES_SQL = with_annotations("""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INTEGER) AS rank, category, count(*) AS count
FROM ann WHERE split = 'val' AND obj_pos IS NOT NULL AND category IS NOT NULL
GROUP BY category ORDER BY count DESC, category LIMIT 10""")

EXTREME_BOXES_SQL = with_annotations("""
, b AS (SELECT category, split, entry_id, obj_pos, image_id,
               (bbox_x2 - bbox_x1) * (bbox_y2 - bbox_y1) AS bbox_area,
               CASE WHEN split = 'train' THEN 0 ELSE 1 END AS s
        FROM ann WHERE category IS NOT NULL AND bbox_x1 IS NOT NULL AND bbox_y1 IS NOT NULL
          AND bbox_x2 IS NOT NULL AND bbox_y2 IS NOT NULL)
SELECT category, 'min' AS area_type, split, entry_id, obj_pos, image_id, bbox_area FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY bbox_area, s, entry_id, obj_pos) AS r FROM b) WHERE r = 1
UNION ALL
SELECT category, 'max', split, entry_id, obj_pos, image_id, bbox_area FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY bbox_area DESC, s, entry_id, obj_pos) AS r FROM b) WHERE r = 1""")

UNLABELED_IMAGES_SQL = with_annotations("""
, f AS (SELECT image_id, arg_min(split, (CASE WHEN split = 'train' THEN 0 ELSE 1 END, entry_id)) AS first_split,
               min_by(entry_id, (CASE WHEN split = 'train' THEN 0 ELSE 1 END, entry_id)) AS first_entry_id,
               min((CASE WHEN split = 'train' THEN 0 ELSE 1 END, entry_id)) AS k
        FROM ann WHERE category IS NULL GROUP BY image_id)
SELECT image_id, first_split, first_entry_id, row_number() OVER (ORDER BY k, image_id) AS position FROM f""")

OCCLUSION_TRUNCATION_SQL = with_annotations("""
, c AS (SELECT category, split, occluded, truncated, count(*) AS count FROM ann
        WHERE category IS NOT NULL AND occluded IS NOT NULL AND truncated IS NOT NULL GROUP BY ALL)
SELECT *, count * 100.0 / sum(count) OVER (PARTITION BY category, split) AS percentage FROM c""")

MULTI_ATTRIBUTE_DISTRIBUTION_SQL = with_annotations("""
, c AS (SELECT category, split, weather AS attribute_1, timeofday AS attribute_2, count(*) AS count FROM ann
        WHERE category IS NOT NULL AND weather IS NOT NULL AND timeofday IS NOT NULL GROUP BY ALL)
SELECT *, count * 100.0 / sum(count) OVER (PARTITION BY category, split) AS percentage FROM c""")

COOCCURRENCE_SQL = with_annotations("""
, a AS (SELECT category AS c1, weather AS c2 FROM ann WHERE category IS NOT NULL),
  d1 AS (SELECT DISTINCT c1 FROM a),
  d2 AS (SELECT DISTINCT c2 FROM a WHERE c2 IS NOT NULL),
  p AS (SELECT c1, c2, count(*) AS n FROM a WHERE c2 IS NOT NULL GROUP BY ALL),
  rt AS (SELECT c1, count(*) AS row_total FROM a GROUP BY c1),
  bt AS (SELECT count(*) AS both_total FROM a WHERE c2 IS NOT NULL)
SELECT d1.c1 AS col1_value, d2.c2 AS col2_value, coalesce(p.n, 0) AS count,
       coalesce(p.n, 0) * 100.0 / rt.row_total AS row_percentage,
       coalesce(p.n, 0) * 100.0 / bt.both_total AS share_of_total
FROM d1 CROSS JOIN d2 CROSS JOIN bt JOIN rt ON rt.c1 = d1.c1
LEFT JOIN p ON p.c1 = d1.c1 AND p.c2 = d2.c2""")

BOX_CENTER_HEATMAP_SQL = with_annotations("""
, e AS (SELECT category, split, (bbox_x1 + bbox_x2) / 2 / 1280 AS cx, (bbox_y1 + bbox_y2) / 2 / 720 AS cy FROM ann
        WHERE category IS NOT NULL AND bbox_x1 IS NOT NULL AND bbox_x2 IS NOT NULL
          AND bbox_y1 IS NOT NULL AND bbox_y2 IS NOT NULL)
SELECT category, split, CAST(least(greatest(floor(cx * 10), 0), 9) AS INTEGER) AS gx,
       CAST(least(greatest(floor(cy * 10), 0), 9) AS INTEGER) AS gy, count(*) AS boxes
FROM e GROUP BY ALL""")

VALIDATE_LABEL_DOCS_SQL = with_annotations("""
SELECT * FROM (
  SELECT entry_id, obj_pos, split, image_id, category,
    CASE WHEN category IS NULL THEN 'null_category'
         WHEN category NOT IN ('bicycle', 'bus', 'car', 'motorcycle', 'other person', 'other vehicle',
              'pedestrian', 'rider', 'traffic light', 'traffic sign', 'trailer', 'train', 'truck')
           THEN 'unknown_category'
         WHEN bbox_x1 IS NULL OR bbox_y1 IS NULL OR bbox_x2 IS NULL OR bbox_y2 IS NULL THEN 'null_box'
         WHEN bbox_x2 < bbox_x1 OR bbox_y2 < bbox_y1 THEN 'inverted'
         WHEN bbox_x2 = bbox_x1 OR bbox_y2 = bbox_y1 THEN 'zero_area'
         WHEN bbox_x1 < 0 OR bbox_y1 < 0 OR bbox_x2 > 1280 OR bbox_y2 > 720 THEN 'outside_frame'
    END AS reason
  FROM ann WHERE obj_pos IS NOT NULL) WHERE reason IS NOT NULL""")

COLUMN_DISTRIBUTION_SQL = with_annotations("""
, c AS (SELECT traffic_light_color AS value, split, count(*) AS count FROM ann
        WHERE traffic_light_color IS NOT NULL GROUP BY 1, 2)
SELECT value, split, count, count * 100.0 / sum(count) OVER (PARTITION BY split) AS percentage FROM c""")

ENRICH_ANNOTATIONS_SQL = with_annotations("""
, v AS (SELECT category, CAST(row_number() OVER (ORDER BY category COLLATE "binary") - 1 AS INTEGER) AS category_idx
        FROM (SELECT DISTINCT category FROM ann WHERE split = 'train' AND category IS NOT NULL))
SELECT a.entry_id, a.obj_pos, a.split, a.image_id, a.category,
       (bbox_x1 + bbox_x2) / 2 AS center_x, (bbox_y1 + bbox_y2) / 2 AS center_y,
       bbox_x2 - bbox_x1 AS width, bbox_y2 - bbox_y1 AS height,
       (bbox_x1 + bbox_x2) / 2 / 1280 AS center_x_norm, (bbox_y1 + bbox_y2) / 2 / 720 AS center_y_norm,
       (bbox_x2 - bbox_x1) / 1280 AS width_norm, (bbox_y2 - bbox_y1) / 720 AS height_norm, v.category_idx
FROM ann a LEFT JOIN v ON v.category = a.category""")

FILTER_BY_SQL = with_annotations("""
SELECT entry_id, obj_pos, split, image_id, weather, category, bbox_x1, bbox_y1, bbox_x2, bbox_y2 FROM ann
WHERE split = 'val' AND weather = 'rainy' AND category = 'pedestrian'""")

HEAD_IMAGES_SQL = with_annotations("""
SELECT entry_id, obj_pos, split, image_id, category FROM ann
WHERE entry_id IN (SELECT entry_id FROM (
  SELECT entry_id, row_number() OVER (PARTITION BY split ORDER BY entry_id) AS r FROM label_docs) WHERE r <= 100)""")

TAKE_ROWS_SQL = with_annotations("""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY entry_id, obj_pos NULLS FIRST) - 1 AS position, entry_id, obj_pos, image_id, category
  FROM ann WHERE split = 'train') WHERE position < 8""")

BOX_SIZE_BY_CLASS_SQL = with_annotations("""
, b AS (SELECT category, split, bbox_x2 - bbox_x1 AS w, bbox_y2 - bbox_y1 AS h,
               (bbox_x2 - bbox_x1) * (bbox_y2 - bbox_y1) AS area FROM ann
        WHERE category IS NOT NULL AND bbox_x1 IS NOT NULL AND bbox_x2 IS NOT NULL
          AND bbox_y1 IS NOT NULL AND bbox_y2 IS NOT NULL)
SELECT category, split, count(*) AS boxes, avg(w) AS mean_width, avg(h) AS mean_height, avg(area) AS mean_area,
       min(area) AS min_area, max(area) AS max_area, quantile_disc(area, 0.5) AS median_area,
       count(*) FILTER (WHERE area < 1024) AS small,
       count(*) FILTER (WHERE area >= 1024 AND area < 9216) AS medium,
       count(*) FILTER (WHERE area >= 9216) AS large
FROM b GROUP BY ALL""")

OVERLAPPING_BOXES_SQL = with_annotations("""
, b AS (SELECT * FROM ann WHERE obj_pos IS NOT NULL AND bbox_x1 IS NOT NULL AND bbox_y1 IS NOT NULL
          AND bbox_x2 IS NOT NULL AND bbox_y2 IS NOT NULL),
  p AS (SELECT a.entry_id, a.obj_pos AS obj_pos_a, b.obj_pos AS obj_pos_b, a.image_id, a.category AS category_a,
               b.category AS category_b,
               greatest(least(a.bbox_x2, b.bbox_x2) - greatest(a.bbox_x1, b.bbox_x1), 0)
                 * greatest(least(a.bbox_y2, b.bbox_y2) - greatest(a.bbox_y1, b.bbox_y1), 0) AS inter,
               (a.bbox_x2 - a.bbox_x1) * (a.bbox_y2 - a.bbox_y1) + (b.bbox_x2 - b.bbox_x1) * (b.bbox_y2 - b.bbox_y1)
                 AS area_sum
        FROM b a JOIN b b ON a.entry_id = b.entry_id AND a.obj_pos < b.obj_pos)
SELECT entry_id, obj_pos_a, obj_pos_b, image_id, category_a, category_b,
       CASE WHEN area_sum - inter > 0 THEN inter / (area_sum - inter) ELSE 0.0 END AS iou
FROM p WHERE CASE WHEN area_sum - inter > 0 THEN inter / (area_sum - inter) ELSE 0.0 END >= 0.7""")

DUPLICATE_ENTRIES_SQL = """
SELECT name AS image_id, count(*) FILTER (WHERE split = 'train') AS train_entries,
       count(*) FILTER (WHERE split = 'val') AS val_entries,
       count(DISTINCT to_json({'t': timestamp, 'a': attributes, 'l': labels})) = 1 AS identical
FROM label_docs GROUP BY name HAVING count(*) > 1"""

CLASS_BALANCE_BY_SPLIT_SQL = with_annotations("""
, c AS (SELECT category, split, count(*) AS n FROM ann WHERE category IS NOT NULL GROUP BY ALL),
  s AS (SELECT *, n * 100.0 / sum(n) OVER (PARTITION BY split) AS pct FROM c)
SELECT category, coalesce(sum(n) FILTER (WHERE split = 'train'), 0) AS train_count,
       coalesce(sum(n) FILTER (WHERE split = 'val'), 0) AS val_count,
       coalesce(sum(pct) FILTER (WHERE split = 'train'), 0.0) AS train_share,
       coalesce(sum(pct) FILTER (WHERE split = 'val'), 0.0) AS val_share,
       coalesce(sum(pct) FILTER (WHERE split = 'val'), 0.0) - coalesce(sum(pct) FILTER (WHERE split = 'train'), 0.0)
         AS share_difference,
       coalesce(sum(n) FILTER (WHERE split = 'train'), 0) = 0 AS val_only
FROM s GROUP BY category""")
