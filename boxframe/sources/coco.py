"""COCO-layout data sets: images, annotations with [x, y, w, h] boxes, categories."""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COCO_COLUMNS = ["id", "image_id", "file_name", "width", "height", "category_id", "category",
                "x1", "y1", "x2", "y2", "area", "iscrowd"]


class CocoBoxes(NamedTuple):
    boxes: DataFrame
    quarantine: DataFrame


def coco_boxes(images: DataFrame, annotations: DataFrame, categories: DataFrame) -> CocoBoxes:
    """Box rows with the image's file name and size, the class name and
    corner coordinates (the original ``bbox`` is kept last); annotations with no image or a bbox that is not four
    numbers are quarantined with ``reason`` no_image or bad_bbox.

    The image table grows with the data set and is joined by shuffle; the
    category list is a short manifest and is broadcast."""
    imgs = images.select(F.col("id").alias("image_id"), "file_name", "width", "height")
    joined = annotations.join(imgs, "image_id", "left")
    bbox_ok = (F.size("bbox") == 4) & F.forall("bbox", lambda v: v.isNotNull())
    reason = F.when(F.col("file_name").isNull(), "no_image").when(F.col("bbox").isNull() | ~bbox_ok, "bad_bbox")
    staged = joined.withColumn("reason", reason)
    quarantine = staged.where(F.col("reason").isNotNull()).select("id", "image_id", "category_id", "bbox", "reason")
    good = staged.where(F.col("reason").isNull())
    cats = F.broadcast(categories.select(F.col("id").alias("category_id"), F.col("name").alias("category")))
    b = F.col("bbox")
    boxes = good.join(cats, "category_id", "left").select(
        "id", "image_id", "file_name", "width", "height", "category_id", "category",
        F.get(b, 0).alias("x1"), F.get(b, 1).alias("y1"),
        (F.get(b, 0) + F.get(b, 2)).alias("x2"), (F.get(b, 1) + F.get(b, 3)).alias("y2"),
        "area", "iscrowd", "bbox")
    return CocoBoxes(boxes, quarantine)


COCO_IMAGE = "id bigint, file_name string, width int, height int"
COCO_ANNOTATION = "id bigint, image_id bigint, category_id int, bbox array<double>, area double, iscrowd int"

COCO_CATEGORY = "id int, name string, supercategory string"


def read_coco_json(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """A COCO annotation JSON file as its (images, annotations, categories)
    tables; what the file leaves out is null.  The file is one JSON document and is
    parsed by one task; store the three tables as Parquet once and read those at scale."""
    schema = (f"images array<struct<{_fields(COCO_IMAGE)}>>, annotations array<struct<{_fields(COCO_ANNOTATION)}>>, "
              f"categories array<struct<{_fields(COCO_CATEGORY)}>>")
    doc = spark.read.schema(schema).option("multiLine", True).json(path)
    return tuple(doc.select(F.explode(name).alias("item")).select("item.*") for name in ("images", "annotations", "categories"))


def _fields(columns: str) -> str:
    """``id bigint, ...`` as the fields of a struct type, ``id: bigint, ...``."""
    return ", ".join(c.replace(" ", ": ", 1) for c in columns.split(", "))


def write_coco_document(images: DataFrame, annotations: DataFrame, categories: list[dict], path: str) -> None:
    """Write one COCO document with an image or annotation on each line.

    Executors write the lines of both lists as part files beside ``path``; these
    are then appended to each other as streams of bytes, through Hadoop's file
    system, so that any storage will do and no list is ever held in memory.  The
    document takes its name last; a failed run leaves none of that name."""
    spark = images.sparkSession
    hadoop, conf = spark._jvm.org.apache.hadoop, spark._jsc.hadoopConfiguration()
    parts, target = f"{path}.{uuid.uuid4().hex}.parts", hadoop.fs.Path(path)
    files = target.getFileSystem(conf)
    # Every line but a file's first starts with the comma that parts it from the one before.
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    for name, rows in (("images", images), ("annotations", annotations)):
        rows.select(F.concat(F.when(first, "").otherwise(","), F.to_json(F.struct("*"))).alias("value")).write.text(f"{parts}/{name}")
    whole = hadoop.fs.Path(f"{parts}/document")
    out = files.create(whole)
    try:
        for name, opening in (("images", '{"images": [\n'), ("annotations", '],\n"annotations": [\n')):
            out.write(bytearray(opening.encode()))
            written = sorted((s.getPath().getName(), s.getLen()) for s in files.listStatus(hadoop.fs.Path(f"{parts}/{name}")))
            filled = [part for part, size in written if part.startswith("part-") and size]
            for i, part in enumerate(filled):
                if i:
                    out.write(bytearray(b","))
                source = files.open(hadoop.fs.Path(f"{parts}/{name}/{part}"))
                hadoop.io.IOUtils.copyBytes(source, out, conf, False)
                source.close()
        out.write(bytearray(f'],\n"categories": {json.dumps(categories)}}}\n'.encode()))
    finally:
        out.close()
    files.delete(target, False)
    files.rename(whole, target)
    files.delete(hadoop.fs.Path(parts), True)


def read_coco_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The images or the annotations (``COCO_IMAGE`` or ``COCO_ANNOTATION``) of a document that
    ``write_coco_document`` wrote.  It has one on each line, so many tasks read it side by side."""
    kind = '"image_id":' if schema == COCO_ANNOTATION else '"file_name":'
    lines = spark.read.text(path).where(F.col("value").rlike(r'^,*\{"id":\d+,' + kind))
    return lines.select(F.from_json(F.regexp_replace("value", "^,+", ""), schema).alias("item")).select("item.*")


def class_profile(boxes: DataFrame) -> DataFrame:
    """Per class: boxes, distinct images, crowd boxes, mean box area relative
    to the image and mean of the stored area."""
    rel = (F.get(F.col("bbox"), 2) * F.get(F.col("bbox"), 3)) / (F.col("width").cast("double") * F.col("height"))
    return boxes.groupBy("category_id").agg(
        F.first("category", ignorenulls=True).alias("category"),
        F.count(F.lit(1)).alias("boxes"), F.countDistinct("image_id").alias("images"),
        F.count_if(F.col("iscrowd") == 1).alias("crowd_boxes"),
        F.avg(rel).alias("mean_rel_area"), F.avg("area").alias("mean_area"))
