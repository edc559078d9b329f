"""Smallest and largest box of each class, as whole rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.functions.geometry import box_area
from boxframe.operators.annotations import small_dimension


def extreme_boxes(annotations: DataFrame) -> DataFrame:
    """Per class, the row of the smallest and of the largest signed area,
    tagged ``min`` and ``max``; ties go to train before val, then the lowest
    (entry_id, obj_pos).  A one-box class yields that box twice.

    The smallest and largest areas come first, from plain numbers that a hash
    aggregate combines map-side; only the boxes that have one of them are
    compared as whole rows."""
    rows = annotations.where(
        F.col("category").isNotNull() & F.col("bbox_x1").isNotNull() & F.col("bbox_y1").isNotNull()
        & F.col("bbox_x2").isNotNull() & F.col("bbox_y2").isNotNull()
    ).select(
        "category", "split", "entry_id", "obj_pos", "image_id",
        box_area("bbox_x1", "bbox_y1", "bbox_x2", "bbox_y2").alias("bbox_area"),
        F.when(F.col("split") == "train", 0).otherwise(1).alias("split_rank"))
    payload = ["split_rank", "entry_id", "obj_pos", "split", "image_id", "bbox_area"]
    limits = small_dimension(rows.groupBy("category").agg(F.min("bbox_area").alias("_min"), F.max("bbox_area").alias("_max")))
    ties = rows.join(limits, "category").where(F.col("bbox_area").isin(F.col("_min"), F.col("_max")))
    picked = ties.groupBy("category").agg(
        F.min(F.struct(F.col("bbox_area").alias("k"), *payload)).alias("lo"),
        F.min(F.struct((-F.col("bbox_area")).alias("k"), *payload)).alias("hi"))
    both = picked.select("category", F.explode(F.array(
        F.struct(F.lit("min").alias("area_type"), F.col("lo").alias("r")),
        F.struct(F.lit("max").alias("area_type"), F.col("hi").alias("r")))).alias("x"))
    return both.select("category", F.col("x.area_type").alias("area_type"), F.col("x.r.split").alias("split"),
                       F.col("x.r.entry_id").alias("entry_id"), F.col("x.r.obj_pos").alias("obj_pos"),
                       F.col("x.r.image_id").alias("image_id"), F.col("x.r.bbox_area").alias("bbox_area"))
