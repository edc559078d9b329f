"""Jobs over the COCO-layout data set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxframe.sources.coco import COCO_COLUMNS, class_profile, coco_boxes
from boxframe.sources.tables import read_table


def _boxes(spark: SparkSession, folder: str):
    return coco_boxes(read_table(spark, folder, "coco_images"), read_table(spark, folder, "coco_annotations"),
                      read_table(spark, folder, "coco_categories"))


def read_coco(spark: SparkSession, folder: str) -> DataFrame:
    """COCO annotations as box rows with class names and pixel corners."""
    return _boxes(spark, folder).boxes.select(*COCO_COLUMNS)


def coco_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """COCO annotations with no image or a malformed bbox, with the reason."""
    return _boxes(spark, folder).quarantine


def coco_class_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per COCO class: boxes, images, crowd boxes and mean sizes."""
    return class_profile(_boxes(spark, folder).boxes)


# DuckDB check SQL of the COCO box rows.
READ_COCO_SQL = """
SELECT a.id, a.image_id, i.file_name, i.width, i.height, a.category_id, c.name AS category,
       a.bbox[1] AS x1, a.bbox[2] AS y1, a.bbox[1] + a.bbox[3] AS x2, a.bbox[2] + a.bbox[4] AS y2,
       a.area, a.iscrowd
FROM coco_annotations a JOIN coco_images i ON i.id = a.image_id
LEFT JOIN coco_categories c ON c.id = a.category_id
WHERE len(a.bbox) = 4 AND list_bool_and(list_transform(a.bbox, lambda v: v IS NOT NULL))"""

COCO_CLASS_PROFILE_SQL = f"""
SELECT category_id, any_value(category) AS category, count(*) AS boxes, count(DISTINCT image_id) AS images,
       count(*) FILTER (WHERE iscrowd = 1) AS crowd_boxes,
       avg(bw * bh / (width * height)) AS mean_rel_area, avg(area) AS mean_area
FROM (SELECT r.*, a.bbox[3] AS bw, a.bbox[4] AS bh FROM ({READ_COCO_SQL}) r JOIN coco_annotations a ON a.id = r.id)
GROUP BY category_id"""
