"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema keeps column pruning exact (``ReadSchema`` in
the plan lists only what a job touches) and fails fast on drift."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOX2D = T.StructType([
    T.StructField("x1", T.DoubleType()), T.StructField("y1", T.DoubleType()),
    T.StructField("x2", T.DoubleType()), T.StructField("y2", T.DoubleType()),
])

LABEL = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("attributes", T.StructType([
        T.StructField("occluded", T.BooleanType()),
        T.StructField("truncated", T.BooleanType()),
        T.StructField("trafficLightColor", T.StringType()),
    ])),
    T.StructField("box2d", BOX2D),
])

LABEL_DOCS = T.StructType([
    T.StructField("entry_id", T.LongType(), False),
    T.StructField("split", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("timestamp", T.LongType()),
    T.StructField("attributes", T.StructType([
        T.StructField("weather", T.StringType()),
        T.StructField("timeofday", T.StringType()),
        T.StructField("scene", T.StringType()),
    ])),
    T.StructField("labels", T.ArrayType(LABEL)),
])

PREDICTION_LINES = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
    T.StructField("modified_at", T.TimestampType(), False),
])

IMAGE_FILES = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modified_at", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), False),
])

YOLO_LABEL_FILES = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modified_at", T.TimestampType(), False),
    T.StructField("content", T.StringType(), False),
])

CLASS_NAMES = T.StructType([
    T.StructField("class_id", T.IntegerType(), False),
    T.StructField("name", T.StringType(), False),
])

COCO_IMAGES = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("width", T.IntegerType(), False),
    T.StructField("height", T.IntegerType(), False),
])

COCO_ANNOTATIONS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("image_id", T.LongType(), False),
    T.StructField("category_id", T.IntegerType(), False),
    T.StructField("bbox", T.ArrayType(T.DoubleType())),
    T.StructField("area", T.DoubleType(), False),
    T.StructField("iscrowd", T.IntegerType(), False),
])

COCO_CATEGORIES = T.StructType([
    T.StructField("id", T.IntegerType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("supercategory", T.StringType(), False),
])

CAMERA_FRAMES = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("content", T.BinaryType(), False),
])

DETECTOR_MODELS = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("content", T.BinaryType(), False),
])

SCHEMAS = {
    "label_docs": LABEL_DOCS,
    "prediction_lines": PREDICTION_LINES,
    "image_files": IMAGE_FILES,
    "yolo_label_files": YOLO_LABEL_FILES,
    "class_names": CLASS_NAMES,
    "coco_images": COCO_IMAGES,
    "coco_annotations": COCO_ANNOTATIONS,
    "coco_categories": COCO_CATEGORIES,
    "camera_frames": CAMERA_FRAMES,
    "detector_models": DETECTOR_MODELS,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


# Tables that grow with the data set; the class manifests are a few rows and
# are only ever broadcast.
GROWING_TABLES = {"label_docs", "prediction_lines", "image_files", "yolo_label_files", "coco_images",
                  "coco_annotations", "camera_frames"}


def read_table(spark: SparkSession, folder: str, name: str, spread: bool | None = None) -> DataFrame:
    """Read table ``name`` of a table folder with its declared schema.

    A table stored as a few large row groups scans as fewer tasks than the
    cluster has cores, which serialises the per-row work that follows
    (parsing, flattening, decoding).  With ``spread`` such a scan is
    round-robin repartitioned to the default parallelism; a table that
    already scans as enough tasks is left as it is, so at scale this costs
    nothing.  Filters and column pruning still reach the Parquet scan."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    if spread is None:
        spread = name in GROWING_TABLES
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df
