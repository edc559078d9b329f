"""Training sets: the fit part of the train split, two data sets in one, and the COCO layout."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxframe.config import DATA_ROOT, IMG_HEIGHT, IMG_WIDTH, SPLITS
from boxframe.functions.geometry import box_area, box_geometry
from boxframe.functions.text import image_file_path
from boxframe.operators import images as img
from boxframe.operators.annotations import real_boxes, validate_boxes
from boxframe.operators.ranking import global_row_number
from boxframe.plans.coco import read_coco
from boxframe.plans.common import annotations
from boxframe.session import work_dir
from boxframe.sources.coco import COCO_ANNOTATION, COCO_IMAGE, read_coco_lines, write_coco_document
from boxframe.sources.tables import read_table

CORNERS = ["bbox_x1", "bbox_y1", "bbox_x2", "bbox_y2"]


def clean_training_set(spark: SparkSession, folder: str, out_dir: str | None = None, root: str = DATA_ROOT) -> DataFrame:
    """One row per train image: its sound boxes, or the reason why it is left out.

    Of repeated entries the first counts.  An image is left out if val has it
    too, if its file is missing or unreadable, or if it has no sound box.  The
    images to train on are written under ``out_dir/training_set``, the others
    under ``out_dir/left_out``."""
    out_dir = out_dir or work_dir(spark, "clean_training_set")
    docs = read_table(spark, folder, "label_docs").select("entry_id", "split", F.col("name").alias("image_id"))
    names = docs.groupBy("image_id").agg(F.min(F.when(F.col("split") == "train", F.col("entry_id"))).alias("entry_id"),
                                         F.max((F.col("split") == "val").cast("int")).alias("in_val")).where("entry_id is not null")
    sound = validate_boxes(annotations(spark, folder, root).where(F.col("split") == "train")).where("reason is null")
    boxes = sound.groupBy("entry_id").agg(
        F.array_sort(F.collect_list(F.struct("obj_pos", "category", *CORNERS))).alias("boxes"))  # those of one image
    files = img.read_images(read_table(spark, folder, "image_files")).select("path", "valid")
    rows = (names.withColumn("path", image_file_path(F.lit("train"), F.col("image_id"), root))
            .join(files, "path", "left").join(boxes, "entry_id", "left"))
    reason = (F.when(F.col("in_val") == 1, "also_in_val").when(F.col("valid").isNull(), "no_file")
              .when(~F.col("valid"), "unreadable").when(F.col("boxes").isNull(), "no_boxes"))
    rows = rows.select("image_id", "entry_id", reason.alias("reason"), F.when(reason.isNull(), F.col("boxes")).alias("boxes"))
    rows.write.parquet(os.path.join(out_dir, "images"))  # decided once, then written apart
    rows = spark.read.parquet(os.path.join(out_dir, "images"))
    rows.where("reason is null").drop("reason").write.parquet(os.path.join(out_dir, "training_set"))
    rows.where("reason is not null").drop("boxes").write.parquet(os.path.join(out_dir, "left_out"))
    return rows


# Older class names and what they are called now.
RENAMED = {"person": "pedestrian", "bike": "bicycle", "motor": "motorcycle"}


def combine_datasets(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The train boxes and those of the COCO-layout data set with shared classes and
    coordinates as fractions of their image, written under ``out_dir/training_set``.

    Boxes that break a rule of ``validate_label_docs``, with their own image as the
    frame, go to ``out_dir/left_out`` with source and reason."""
    out_dir = out_dir or work_dir(spark, "combine_datasets")
    road = real_boxes(annotations(spark, folder)).where(F.col("split") == "train").select(
        F.lit("road").alias("source"), F.col("entry_id").alias("image_no"), F.col("obj_pos").cast("long").alias("box_no"), "image_id",
        "category", *CORNERS, F.lit(IMG_WIDTH).alias("img_width"), F.lit(IMG_HEIGHT).alias("img_height"))
    coco = read_coco(spark, folder).where("iscrowd = 0").select(
        F.lit("coco").alias("source"), F.col("image_id").alias("image_no"), F.col("id").alias("box_no"), F.col("file_name").alias("image_id"),
        "category", *[F.nanvl(c[-2:], F.lit(None).cast("double")).alias(c) for c in CORNERS],
        F.col("width").alias("img_width"), F.col("height").alias("img_height"))
    current = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in RENAMED.items() for x in pair]), F.col("category")), "category")
    names = read_table(spark, folder, "class_names")
    boxes = road.unionByName(coco).withColumn("category", F.when(F.col("category").isNotNull(), current))
    checked = validate_boxes(boxes.withColumn("obj_pos", F.col("box_no")), img_width=F.col("img_width"), img_height=F.col("img_height"))
    checked.write.parquet(os.path.join(out_dir, "checked"))  # decided once, then written apart
    checked = spark.read.parquet(os.path.join(out_dir, "checked"))
    keys = ["source", "image_no", "box_no", "image_id"]
    checked.where("reason is not null").select(*keys, "category", "reason").write.parquet(os.path.join(out_dir, "left_out"))
    place = box_geometry()
    good = checked.where("reason is null").join(F.broadcast(names.select("class_id", F.col("name").alias("category"))), "category")
    good.select(*keys, F.col("class_id").alias("category_id"), "category", place["center_x_norm"].alias("norm_cx"),
                place["center_y_norm"].alias("norm_cy"), place["width_norm"].alias("norm_w"), place["height_norm"].alias("norm_h")) \
        .write.parquet(os.path.join(out_dir, "training_set"))
    return spark.read.parquet(os.path.join(out_dir, "training_set"))


def export_coco_dataset(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the label documents as one COCO document per split, ``out_dir/<split>.json``, and
    return the annotations read back from them.

    Images and annotations are numbered from 1 within their split; images without boxes are
    kept, boxes without corners or a class of the manifest are not.  The documents' lines are written in parallel."""
    out_dir = out_dir or work_dir(spark, "export_coco_dataset")
    names = read_table(spark, folder, "class_names")
    images = read_table(spark, folder, "label_docs").select("split", F.col("name").alias("file_name")).distinct()
    images = global_row_number(images, ["file_name"], name="id", group=["split"])
    classes = F.broadcast(names.select(F.col("class_id").alias("category_id"), F.col("name").alias("category")))
    boxes = annotations(spark, folder).dropna(subset=CORNERS).join(classes, "category")
    boxes = global_row_number(boxes.select("split", F.col("image_id").alias("file_name"), "entry_id", "obj_pos", "category_id", *CORNERS),
                              ["entry_id", "obj_pos"], name="id", group=["split"])
    x1, y1, x2, y2 = map(F.col, CORNERS)
    boxes = boxes.join(images.withColumnRenamed("id", "image_id"), ["split", "file_name"]).select(
        "split", "id", "image_id", "category_id", F.array(x1, y1, x2 - x1, y2 - y1).alias("bbox"),
        box_area(*CORNERS).alias("area"), F.lit(0).alias("iscrowd"))
    images = images.select("split", "id", "file_name", F.lit(IMG_WIDTH).alias("width"), F.lit(IMG_HEIGHT).alias("height"))
    categories = [{"id": r.class_id, "name": r.name} for r in names.orderBy("class_id").collect()]
    found = None
    for split in SPLITS:
        path = os.path.join(out_dir, f"{split}.json")
        write_coco_document(images.where(F.col("split") == split).drop("split"), boxes.where(F.col("split") == split).drop("split"),
                            categories, path)
        rows = read_coco_lines(spark, path, COCO_ANNOTATION).join(
            read_coco_lines(spark, path, COCO_IMAGE).select(F.col("id").alias("image_id"), "file_name"), "image_id").select(
            F.lit(split).alias("split"), "id", "image_id", "file_name", "category_id", "bbox", "area", "iscrowd")
        found = rows if found is None else found.unionByName(rows)
    return found
