"""Data-quality checks of label documents: repeated entries and overlapping boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.operators.spatial import overlap_pairs


def duplicate_entries(label_docs: DataFrame) -> DataFrame:
    """Names in more than one entry: entries per split, and whether all of
    them carry equal timestamp, attributes and labels.

    An entry's content is compared by its SHA-256 digest, so only names and
    digests are shuffled; equality is min == max, two aggregates that combine
    map-side, so a name repeated many times never gathers in one task."""
    text = F.to_json(F.struct("timestamp", "attributes", "labels"))
    # The two zeros are equal numbers.
    content = F.sha2(F.regexp_replace(text, r"(?<=:)-0\.0(?=[,}])", "0.0"), 256)
    per_name = label_docs.groupBy(F.col("name").alias("image_id")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("split") == "train").alias("train_entries"),
        F.count_if(F.col("split") == "val").alias("val_entries"),
        F.min(content).alias("_lo"), F.max(content).alias("_hi"))
    return per_name.where(F.col("_n") > 1).select(
        "image_id", "train_entries", "val_entries", (F.col("_lo") == F.col("_hi")).alias("identical"))


def overlapping_boxes(annotations: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Unordered pairs of boxes of one entry, any classes, with IoU >= threshold."""
    boxes = annotations.where(F.col("obj_pos").isNotNull() & F.col("bbox_x1").isNotNull()
                              & F.col("bbox_y1").isNotNull() & F.col("bbox_x2").isNotNull()
                              & F.col("bbox_y2").isNotNull())
    a = boxes.select("entry_id", F.col("obj_pos").alias("obj_pos_a"), "image_id",
                     F.col("category").alias("category_a"),
                     F.col("bbox_x1").alias("lx1"), F.col("bbox_y1").alias("ly1"),
                     F.col("bbox_x2").alias("lx2"), F.col("bbox_y2").alias("ly2"))
    b = boxes.select("entry_id", F.col("obj_pos").alias("obj_pos_b"), F.col("category").alias("category_b"),
                     F.col("bbox_x1").alias("rx1"), F.col("bbox_y1").alias("ry1"),
                     F.col("bbox_x2").alias("rx2"), F.col("bbox_y2").alias("ry2"))
    pairs = overlap_pairs(a, b, ["entry_id"], threshold,
                          extra_condition=F.col("l.obj_pos_a") < F.col("r.obj_pos_b"))
    return pairs.select("entry_id", "obj_pos_a", "obj_pos_b", "image_id", "category_a", "category_b", "iou")
