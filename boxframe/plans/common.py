"""Inputs shared by the jobs: the annotation table and the prediction table of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxframe.config import DATA_ROOT
from boxframe.operators.annotations import enrich_annotations, flatten_annotations
from boxframe.session import ensure_checkpoint_dir
from boxframe.sources.tables import read_table


def annotations(spark: SparkSession, folder: str, root: str = DATA_ROOT) -> DataFrame:
    """The flattened annotation table of ``folder``'s label documents."""
    return flatten_annotations(read_table(spark, folder, "label_docs"), root=root)


# Columns that belong to the whole label entry rather than to one box.
ENTRY_COLUMNS = ("entry_id", "split", "image_id", "weather", "timeofday", "scene", "timestamp")


def entries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per label entry that yields annotation rows, with the
    entry-level columns of the annotation table.  For distinct-image counts
    over entry attributes this gives the same answer as the exploded table
    without reading or shuffling the boxes."""
    docs = read_table(spark, folder, "label_docs")
    docs = docs.where(F.col("labels").isNull() | (F.size("labels") > 0))
    return docs.select("entry_id", "split", F.col("name").alias("image_id"),
                       F.col("attributes.weather").alias("weather"),
                       F.col("attributes.timeofday").alias("timeofday"),
                       F.col("attributes.scene").alias("scene"), "timestamp")


def reused(df: DataFrame) -> DataFrame:
    """Materialise an input that a job reads several times (parsed
    predictions feed the pair join, the final outcome join and the misses):
    a reliable checkpoint in the shared checkpoint folder computes it once
    and cuts its lineage, so retries after a lost executor start from it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_annotations(annotations(spark, folder))


# DuckDB SQL of the annotation table over the ``label_docs`` table: one row per
# box, a placeholder row for an entry with no labels, none for an empty array.
ANNOTATIONS_SQL = """
WITH boxes AS (
  SELECT d.entry_id, d.split, d.name, d.timestamp, d.attributes, g.i - 1 AS obj_pos, d.labels[g.i] AS obj
  FROM label_docs d, LATERAL (SELECT unnest(range(1, len(d.labels) + 1)) AS i) g
  WHERE d.labels IS NOT NULL
  UNION ALL
  SELECT entry_id, split, name, timestamp, attributes, NULL, NULL
  FROM label_docs WHERE labels IS NULL
)
SELECT entry_id, CAST(obj_pos AS INTEGER) AS obj_pos, split, name AS image_id,
       attributes.weather AS weather, attributes.timeofday AS timeofday, attributes.scene AS scene,
       timestamp, obj.id AS label_id, obj.category AS category,
       obj.attributes.trafficLightColor AS traffic_light_color,
       obj.attributes.occluded AS occluded, obj.attributes.truncated AS truncated,
       CASE WHEN isnan(obj.box2d.x1) THEN NULL ELSE obj.box2d.x1 END AS bbox_x1,
       CASE WHEN isnan(obj.box2d.y1) THEN NULL ELSE obj.box2d.y1 END AS bbox_y1,
       CASE WHEN isnan(obj.box2d.x2) THEN NULL ELSE obj.box2d.x2 END AS bbox_x2,
       CASE WHEN isnan(obj.box2d.y2) THEN NULL ELSE obj.box2d.y2 END AS bbox_y2,
       '/data/roadcam/images/all/' || split AS image_path, 1280 AS img_width, 720 AS img_height
FROM boxes
"""


def with_annotations(sql: str) -> str:
    """Prefix a DuckDB query with the annotation table as CTE ``ann``."""
    return f"WITH ann AS ({ANNOTATIONS_SQL})\n{sql}"
