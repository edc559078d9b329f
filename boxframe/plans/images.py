"""Image jobs: decoding, sizes, brightness, drawing, sheets and training examples."""

from __future__ import annotations

import io
import os
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxframe.config import DATA_ROOT
from boxframe.functions.draw import add_boxes, tile
from boxframe.functions.png import decode_image, decode_png, encode_png, to_rgb
from boxframe.functions.text import file_name, image_file_path
from boxframe.operators import images as img
from boxframe.operators.evaluation import truth_boxes
from boxframe.operators.ranking import global_row_number, seeded_order
from boxframe.plans.common import annotations, enriched, reused, with_annotations
from boxframe.plans.evaluate import DEFAULT_RUN, PREDICTIONS_SQL, predictions
from boxframe.session import work_dir
from boxframe.sources.files import write_named_files
from boxframe.sources.tables import read_table


def read_images(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every image file: validity, size and channels per distinct path."""
    return img.read_images(read_table(spark, folder, "image_files"))


def image_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Image sizes found in storage per folder, unreadable files as null sizes."""
    return img.image_size_distribution(read_images(spark, folder))


def add_image_dimensions(spark: SparkSession, folder: str, root: str = DATA_ROOT) -> DataFrame:
    """Annotation rows with the measured image size in place of 1280 x 720."""
    rows = img.add_image_dimensions(annotations(spark, folder, root), read_images(spark, folder), root)
    return rows.select("entry_id", "obj_pos", "image_id", "img_width", "img_height")


def missing_images(spark: SparkSession, folder: str, root: str = DATA_ROOT) -> DataFrame:
    """Entries without a file, files without an entry, unreadable files."""
    files = read_table(spark, folder, "image_files")
    return img.missing_images(read_table(spark, folder, "label_docs"), files, img.read_images(files), root)


def image_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Each annotated image's file found by name at any depth."""
    return img.image_catalog(annotations(spark, folder), read_table(spark, folder, "image_files"))


def image_brightness(spark: SparkSession, folder: str) -> DataFrame:
    """Mean image brightness per split and time of day."""
    return img.image_brightness(read_table(spark, folder, "image_files"), read_table(spark, folder, "label_docs"))


# ---------------------------------------------------------------- drawing lists

def overlay_rows(ann: DataFrame, preds: DataFrame, split: str = "val") -> DataFrame:
    """Truth boxes (green) then predictions (red) of each image with an entry
    in ``split``, with integer corners truncated toward zero."""
    truth = truth_boxes(ann, split).where(
        F.col("bbox_x1").isNotNull() & F.col("bbox_y1").isNotNull()
        & F.col("bbox_x2").isNotNull() & F.col("bbox_y2").isNotNull())
    t = truth.select("image_id", F.lit("truth").alias("layer"), F.col("obj_pos").cast("long").alias("seq"),
                     "entry_id", F.lit("green").alias("colour"), "category",
                     *[F.col(f"bbox_{c}").cast("long").alias(c) for c in ("x1", "y1", "x2", "y2")])
    images = ann.where(F.col("split") == split).select("image_id").distinct()
    p = preds.join(images, "image_id", "left_semi").select(
        "image_id", F.lit("prediction").alias("layer"), F.col("line_no").alias("seq"),
        F.lit(None).cast("long").alias("entry_id"), F.lit("red").alias("colour"), "category",
        *[F.col(f"bbox_{c}").cast("long").alias(c) for c in ("x1", "y1", "x2", "y2")])
    return t.unionByName(p)


def overlay_boxes(spark: SparkSession, folder: str, run: str = DEFAULT_RUN, split: str = "val") -> DataFrame:
    """Per val image, its truth boxes then its predictions as a drawing list."""
    return overlay_rows(annotations(spark, folder), predictions(spark, folder, run).valid, split)


_DRAWN = T.StructType([T.StructField("path", T.StringType()), T.StructField("image_id", T.StringType()),
                       T.StructField("boxes", T.IntegerType()), T.StructField("png", T.BinaryType()),
                       T.StructField("error", T.StringType())])


# Finished pictures are handed on once they take this many bytes.
_HELD_BYTES = 16 << 20


def _draw_batches(thickness: int):
    """Rows arrive by path: an image's file first, then its boxes in drawing order.  A task holds
    one batch of rows, the picture being drawn and a few finished ones, however many boxes an
    image has and however large the pictures are."""
    def finished(path, image_id, rgb, error, boxes):
        return path, image_id, boxes, None if rgb is None else encode_png(rgb), error

    def draw(batches):
        path = image_id = rgb = error = None
        boxes = 0
        for pdf in batches:
            out, held, at = [], 0, pdf["path"].to_numpy()
            starts = [0, *(np.flatnonzero(at[1:] != at[:-1]) + 1).tolist(), len(at)]
            contents = pdf["content"].tolist()
            items = list(zip(*[pdf[c].tolist() for c in ("x1", "y1", "x2", "y2", "colour", "category")]))
            for a, b in zip(starts, starts[1:]):
                if at[a] != path:
                    if boxes:
                        out.append(finished(path, image_id, rgb, error, boxes))
                        held += len(out[-1][3] or b"")
                        if held >= _HELD_BYTES:
                            yield pd.DataFrame(out, columns=[f.name for f in _DRAWN.fields])
                            out, held = [], 0
                    path, image_id, rgb, error, boxes = at[a], None, None, None, 0
                if contents[a] is not None:
                    image_id = pdf["image_id"].iloc[a]
                    try:
                        rgb = to_rgb(decode_image(bytes(contents[a]))).copy()
                    except Exception as e:
                        error = str(e)
                    a += 1
                if image_id is None:  # boxes of an image without a file
                    continue
                boxes += b - a
                if rgb is not None:
                    add_boxes(rgb, items[a:b], thickness=thickness)
            if out:
                yield pd.DataFrame(out, columns=[f.name for f in _DRAWN.fields])
        if boxes:
            yield pd.DataFrame([finished(path, image_id, rgb, error, boxes)], columns=[f.name for f in _DRAWN.fields])
    return draw


def drawn_images(drawing: DataFrame, image_files: DataFrame,
                 thickness: int = 2, root: str = DATA_ROOT) -> DataFrame:
    """Each image of a drawing list painted with its boxes and their class
    names, as PNG bytes; an image whose pixels can't be decoded keeps its row,
    with null bytes and the ``error``.

    Truth boxes are drawn before predictions, each in the order of ``seq``.  Files and boxes
    travel as rows of their own to the task of their path, so the image bytes are
    shuffled once and no list of boxes is gathered."""
    corners = ("x1", "y1", "x2", "y2")
    boxes = drawing.select(
        image_file_path(F.col("split"), F.col("image_id"), root).alias("path"), F.lit(None).cast("string").alias("image_id"),
        F.lit(None).cast("binary").alias("content"), F.when(F.col("layer") == "truth", 1).otherwise(2).alias("turn"), "seq",
        *[F.col(c).cast("double").alias(c) for c in corners], "colour", "category")
    files = img.image_bytes_by_path(image_files).where(F.col("valid")).select(
        "path", file_name(F.col("path")).alias("image_id"), "content", F.lit(0).alias("turn"), F.lit(0).cast("long").alias("seq"),
        *[F.lit(None).cast("double").alias(c) for c in corners], *[F.lit(None).cast("string").alias(c) for c in ("colour", "category")])
    rows = files.unionByName(boxes).repartition("path").sortWithinPartitions("path", "turn", "seq", *corners, "category")
    return rows.drop("turn", "seq").mapInPandas(_draw_batches(thickness), _DRAWN)


def _drawing_list(spark: SparkSession, folder: str, run: str, split: str) -> DataFrame:
    return overlay_boxes(spark, folder, run, split).withColumn("split", F.lit(split))


def draw_boxes(spark: SparkSession, folder: str, run: str = DEFAULT_RUN, split: str = "val") -> DataFrame:
    """Each val image with its truth (green) and predicted (red) outlines and class names drawn."""
    return drawn_images(_drawing_list(spark, folder, run, split), read_table(spark, folder, "image_files"))


def write_images(spark: SparkSession, folder: str, run: str = DEFAULT_RUN, split: str = "val",
                 out_dir: str | None = None, suffix: str | None = "_with_boxes", force: bool = False) -> DataFrame:
    """Save annotated images under their source names, or with ``suffix``
    added to the stem; returns (relative_path, written, error) per file.
    Images that can't be decoded are reported there and not written."""
    if out_dir is None:
        out_dir = work_dir(spark, "write_images")
    drawn = drawn_images(_drawing_list(spark, folder, run, split), read_table(spark, folder, "image_files"))
    name = file_name(F.col("path"))
    if suffix:
        name = F.concat(F.regexp_replace(name, r"\.[^.]*$", ""), F.lit(suffix), F.lit(".png"))
    # Drawn once: the pictures are stored before they are written and reported.
    log_dir = work_dir(spark, "write_images")
    drawn.select(F.concat(F.lit(f"{split}/"), name).alias("relative_path"), F.col("png").alias("content"), "error") \
        .write.parquet(os.path.join(log_dir, "drawn"))
    rows = spark.read.parquet(os.path.join(log_dir, "drawn"))
    write_named_files(rows.where(F.col("error").isNull()), out_dir, force=force) \
        .write.parquet(os.path.join(log_dir, "written"))
    failed = rows.where(F.col("error").isNotNull()).select("relative_path", F.lit(False).alias("written"), "error")
    return spark.read.parquet(os.path.join(log_dir, "written")).unionByName(failed)


_SHEET = T.StructType([T.StructField("split", T.StringType()), T.StructField("group", T.StringType()),
                       T.StructField("sheet", T.LongType()), T.StructField("images", T.IntegerType()),
                       T.StructField("png", T.BinaryType())])


def contact_sheets(spark: SparkSession, folder: str, group_column: str = "timeofday", per_sheet: int = 16,
                   per_row: int = 4) -> DataFrame:
    """Tile annotated images of each group (default: time of day) into grid
    sheets of ``per_sheet`` images, ``per_row`` per row.

    Only paths and groups are numbered and cut into sheets; the images are
    drawn afterwards, once, and a sheet task holds at most ``per_sheet`` of
    them however large the group is.  Images are told apart by path, as both
    splits may use a name."""
    ann = annotations(spark, folder)
    files = read_table(spark, folder, "image_files")
    drawing = truth_boxes(ann, None).where(F.col("bbox_x1").isNotNull()).select(
        "split", "image_id", F.lit("truth").alias("layer"), F.col("obj_pos").cast("long").alias("seq"), "category",
        *[F.col(f"bbox_{c}").alias(c) for c in ("x1", "y1", "x2", "y2")], F.lit("green").alias("colour"))
    groups = ann.groupBy("split", "image_id").agg(
        F.min(F.struct("entry_id", F.col(group_column).alias("g"))).alias("e"), F.count("bbox_x1").alias("boxes"))
    keys = groups.where(F.col("boxes") > 0).select(
        "split", F.coalesce("e.g", F.lit("null")).alias("group"), "image_id",
        image_file_path(F.col("split"), F.col("image_id"), DATA_ROOT).alias("path"))
    keys = keys.join(img.read_images(files).where(F.col("valid")).select("path"), "path", "left_semi")
    numbered = global_row_number(keys, order=["image_id"], name="n", start=0, group=["split", "group"]).select(
        "path", "split", "group", "n", (F.col("n") / per_sheet).cast("long").alias("sheet"))
    pictures = drawn_images(drawing, files).where(F.col("png").isNotNull()).select("path", "png") \
        .join(numbered, "path")

    def make_sheet(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("n")
        pics = [to_rgb(decode_png(bytes(b))) for b in pdf["png"]]
        return pd.DataFrame([(pdf["split"].iloc[0], pdf["group"].iloc[0], int(pdf["sheet"].iloc[0]), len(pics),
                              encode_png(tile(pics, per_row)))], columns=[f.name for f in _SHEET.fields])

    return pictures.groupBy("split", "group", "sheet").applyInPandas(make_sheet, _SHEET)


# ---------------------------------------------------------------- training examples

def _training_boxes(spark: SparkSession, folder: str, split: str, root: str) -> DataFrame:
    """The indexed boxes of ``split`` with the path of their image."""
    rows = enriched(spark, folder).where(
        (F.col("split") == split) & F.col("category_idx").isNotNull() & F.col("bbox_x1").isNotNull()
        & F.col("bbox_y1").isNotNull() & F.col("bbox_x2").isNotNull() & F.col("bbox_y2").isNotNull())
    return rows.select(
        "entry_id", "obj_pos", F.array("bbox_x1", "bbox_y1", "bbox_x2", "bbox_y2").cast("array<float>").alias("box"),
        F.col("category_idx").cast("long").alias("label"),
        image_file_path(F.col("split"), F.col("image_id"), root).alias("path"))


def _with_image(boxes: DataFrame, image_files: DataFrame) -> DataFrame:
    files = img.image_bytes_by_path(image_files).where(F.col("valid")).select("path", F.col("content").alias("image"))
    return boxes.join(files, "path").drop("path")


def training_examples_frame(spark: SparkSession, folder: str, split: str = "train",
                            root: str = DATA_ROOT) -> DataFrame:
    """One example per indexed box of ``split`` whose image is valid: the file
    bytes, float32 corners and class index."""
    return _with_image(_training_boxes(spark, folder, split, root), read_table(spark, folder, "image_files")).select(
        "entry_id", "obj_pos", "image", "box", "label")


def training_examples(spark: SparkSession, folder: str, split: str = "train", out_dir: str | None = None) -> DataFrame:
    """Training examples written as Parquet shards and read back, under
    ``out_dir/examples``."""
    path = os.path.join(out_dir or work_dir(spark, "training_examples"), "examples")
    training_examples_frame(spark, folder, split).write.parquet(path)
    return spark.read.parquet(path)


def batch_assignment(examples: DataFrame, batch_size: int = 16, shuffle: bool = True, seed: int = 0) -> DataFrame:
    """Number examples in order (seeded hash order when shuffling) and cut
    them into batches: batch = n div batch_size, slot = n mod batch_size."""
    keyed = examples.select("entry_id", "obj_pos")
    if shuffle:
        keyed = keyed.withColumn("_order", seeded_order(seed, "entry_id", "obj_pos"))
        order = ["_order", "entry_id", "obj_pos"]
    else:
        order = ["entry_id", "obj_pos"]
    numbered = global_row_number(keyed, order=order, name="n", start=0)
    return numbered.select("entry_id", "obj_pos", (F.col("n") / batch_size).cast("long").alias("batch"),
                           (F.col("n") % batch_size).cast("int").alias("slot"))


_SHARD = T.StructType([T.StructField("relative_path", T.StringType()), T.StructField("content", T.BinaryType())])


def _shard_files(batches):
    """One Parquet file for each run of rows with the same batch; they arrive in order."""
    def file(table: pa.Table) -> tuple[str, bytes]:
        out = io.BytesIO()
        pq.write_table(table, out, use_dictionary=False)  # a dictionary costs more than it saves on a few rows
        return f"batch-{table['batch'][0].as_py():012d}.parquet", out.getvalue()

    rest = None
    for rows in batches:
        table = pa.Table.from_batches([rows])
        table = table if rest is None else pa.concat_tables([rest, table])
        number = table["batch"].to_numpy()
        starts = [0, *(np.flatnonzero(number[1:] != number[:-1]) + 1).tolist()]
        rest = table.slice(starts[-1])
        for some in range(0, len(starts) - 1, 64):
            ends = starts[some:some + 65]
            files = [file(table.slice(a, b - a)) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_pydict({"relative_path": [f[0] for f in files], "content": [f[1] for f in files]})
    if rest is not None and len(rest):
        name, content = file(rest)
        yield pa.RecordBatch.from_pydict({"relative_path": [name], "content": [content]})


def assign_batches(spark: SparkSession, folder: str, batch_size: int = 16, shuffle: bool = True, seed: int = 0,
                   out_dir: str | None = None) -> DataFrame:
    """Batch assignment of the training examples, with one shard file per
    batch written under ``out_dir/shards``.

    Boxes are numbered without their images; the bytes join last.  A batch
    never straddles two tasks, and each task sorts its own by (batch, slot) and
    writes their files itself: Spark's writer commits every file once more from
    the driver, which takes far longer than writing such small ones."""
    if out_dir is None:
        out_dir = work_dir(spark, "assign_batches")
    files = read_table(spark, folder, "image_files")
    boxes = _training_boxes(spark, folder, "train", DATA_ROOT).join(
        img.read_images(files).where(F.col("valid")).select("path"), "path", "left_semi")
    assignment_dir = os.path.join(out_dir, "assignment")
    batch_assignment(boxes, batch_size, shuffle, seed).write.parquet(assignment_dir)
    batches = spark.read.parquet(assignment_dir)
    shards = _with_image(boxes.join(batches, ["entry_id", "obj_pos"]), files)
    shards = shards.repartition("batch").sortWithinPartitions("batch", "slot").mapInArrow(_shard_files, _SHARD)
    write_named_files(shards, os.path.join(out_dir, "shards"), force=True).write.parquet(os.path.join(out_dir, "written"))
    return batches


# ---------------------------------------------------------------- user transforms

_TENSOR = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("tensor", T.BinaryType()), T.StructField("error", T.StringType())])


def to_tensor(rgb: np.ndarray) -> np.ndarray:
    """HWC uint8 to CHW float32 in [0, 1]."""
    return np.ascontiguousarray(rgb.transpose(2, 0, 1).astype(np.float32) / 255.0)


def horizontal_flip(rgb: np.ndarray) -> np.ndarray:
    return rgb[:, ::-1, :]


def transform_image_files(image_files: DataFrame, transform: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Decode each distinct image, apply ``transform`` to its RGB pixels and
    return the CHW float32 tensor bytes and shape, or the ``error`` of an
    image whose pixels can't be decoded.  Boxes are not touched."""
    files = img.image_bytes_by_path(image_files).where(F.col("valid")).select("path", "content")

    def apply(batches):
        for pdf in img.few_rows(batches):
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    rgb = to_rgb(decode_image(bytes(content)))
                except Exception as e:
                    out.append((path, None, None, str(e)))
                    continue
                t = to_tensor(np.asarray(rgb if transform is None else transform(rgb)))
                out.append((path, list(t.shape), t.tobytes(), None))
            yield pd.DataFrame(out, columns=[f.name for f in _TENSOR.fields])

    return files.mapInPandas(apply, _TENSOR)


def transform_images(spark: SparkSession, folder: str,
                     transform: Callable[[np.ndarray], np.ndarray] | None = horizontal_flip) -> DataFrame:
    """Training tensors of every image after a user transform (default: a
    horizontal flip)."""
    return transform_image_files(read_table(spark, folder, "image_files"), transform)


# ---------------------------------------------------------------- inference and profile

def detect_objects(spark: SparkSession, folder: str, model_factory: Callable | None = None,
                   conf: float = 0.25, flip: bool = True, out_dir: str | None = None) -> DataFrame:
    """Run a detector over every valid image file (one copy per path),
    with horizontal-flip test-time augmentation, the confidence threshold and
    non-maximum suppression.  The model runs once per image: its raw output is
    stored under ``out_dir/raw``, where images that can't be decoded have a row
    with the error.  A model finds hundreds of boxes below the threshold on every image;
    without an ``out_dir`` nobody reads them, and they aren't stored.  The default model is
    the trained one of the folder's ``detector_models``; pass ``model_factory`` for another."""
    from boxframe.operators.inference import kept_detections, raw_detections, stored_detector

    if model_factory is None:
        model_factory = stored_detector(read_table(spark, folder, "detector_models"))
    raw_dir = os.path.join(out_dir or work_dir(spark, "detect_objects"), "raw")
    files = img.image_bytes_by_path(read_table(spark, folder, "image_files")).where(F.col("valid"))
    raw_detections(files, model_factory, flip, None if out_dir else conf).write.parquet(raw_dir)
    return kept_detections(spark.read.parquet(raw_dir), read_table(spark, folder, "class_names"), conf=conf)


FRAME_SIZE = (128, 72)


def validate_detector(spark: SparkSession, folder: str, split: str = "val", report_conf: float = 0.25,
                      model_factory: Callable | None = None, out_dir: str | None = None) -> DataFrame:
    """Score a trained detector on the camera frames of ``split``: one row per
    class with its images, boxes, precision and recall at ``report_conf``, and average
    precision, and a row ``all``.  The table is written under ``out_dir/metrics``.

    Every frame that decodes to ``FRAME_SIZE`` counts, with the truth boxes of all
    label entries of its name; detections from a confidence of 0.001 on are ranked."""
    from boxframe.operators import evaluation as ev
    from boxframe.operators.inference import kept_detections, raw_detections, stored_detector
    from boxframe.plans.evaluate import precision_by_class

    out_dir = out_dir or work_dir(spark, "validate_detector")
    model_factory = model_factory or stored_detector(read_table(spark, folder, "detector_models"))
    names = read_table(spark, folder, "class_names")
    prefix, info = f"{DATA_ROOT}/frames/{split}/", img.image_info_udf("content")
    frames = read_table(spark, folder, "camera_frames").where(
        F.col("path").startswith(prefix) & (F.concat(F.lit(prefix), file_name("path")) == F.col("path")))
    sized = frames.withColumn("info", info).where(
        F.col("info.valid") & (F.col("info.width") == FRAME_SIZE[0]) & (F.col("info.height") == FRAME_SIZE[1]))
    images = reused(sized.select(file_name("path").alias("image_id")).distinct())
    raw_dir = os.path.join(out_dir, "raw")
    raw_detections(sized, model_factory).write.parquet(raw_dir)
    preds = reused(kept_detections(spark.read.parquet(raw_dir), names, conf=0.001).select(
        "image_id", "line_no", "category", "pred_conf", "bbox_x1", "bbox_y1", "bbox_x2", "bbox_y2"))
    truth = truth_boxes(annotations(spark, folder), split).dropna(subset=["bbox_x1", "bbox_y1", "bbox_x2", "bbox_y2"]) \
        .join(F.broadcast(names.select(F.col("name").alias("category"))), "category", "left_semi") \
        .join(images, "image_id", "left_semi")
    held = truth.groupBy("category").agg(F.countDistinct("image_id").alias("images"))
    matched = ev.match_greedy(preds.where(F.col("pred_conf") >= report_conf), truth).groupBy("category").agg(
        F.count_if("tp").alias("tp"), F.count(F.lit(1)).alias("found"))
    per_class = precision_by_class(preds, truth).join(held, "category").join(matched, "category", "left").fillna(0).select(
        "category", "images", F.col("npos").alias("instances"),
        ev.safe_ratio(F.col("tp"), F.col("found")).alias("precision"), ev.safe_ratio(F.col("tp"), F.col("npos")).alias("recall"),
        "ap50", "ap50_95")
    overall = per_class.agg(
        F.lit("all").alias("category"), F.lit(images.count()).alias("images"), F.coalesce(F.sum("instances"), F.lit(0)).alias("instances"),
        *[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in ("precision", "recall", "ap50", "ap50_95")])
    metrics = os.path.join(out_dir, "metrics")
    per_class.select(*[F.col(c).cast("long") if c in ("images", "instances") else c for c in overall.columns]) \
        .unionByName(overall.withColumn("images", F.col("images").cast("long"))).write.parquet(metrics)
    return spark.read.parquet(metrics)


def _section(df: DataFrame, section: str, split, key, metrics: list[str]) -> DataFrame:
    stack = "stack({n}, {items}) as (metric, value)".format(
        n=len(metrics), items=", ".join(f"'{m}', cast(`{m}` as double)" for m in metrics))
    return df.select(F.lit(section).alias("section"), split.cast("string").alias("split"),
                     key.cast("string").alias("key"), F.expr(stack))


def dataset_profile(spark: SparkSession, folder: str, overlap_iou: float = 0.7) -> DataFrame:
    """The train and val profile report as one long table (section, split,
    key, metric, value): boxes per image, box sizes per class, centre heat
    map, strongly overlapping boxes, image sizes and brightness."""
    from boxframe.operators import distributions as dist
    from boxframe.operators.quality import overlapping_boxes

    docs = read_table(spark, folder, "label_docs")
    ann = annotations(spark, folder)
    enr = enriched(spark, folder)
    files = read_table(spark, folder, "image_files")
    per_image = dist.boxes_per_image_stats(docs)
    sizes = dist.box_size_by_class(enr)
    heat = dist.box_center_heatmap(enr)
    overlaps = overlapping_boxes(ann, overlap_iou).join(ann.select("entry_id", "split").distinct(), "entry_id") \
        .groupBy("split").agg(F.count(F.lit(1)).alias("pairs"), F.countDistinct("entry_id").alias("entries"))
    image_sizes = img.image_size_distribution(img.read_images(files))
    bright = img.image_brightness(files, docs)
    parts = [
        _section(per_image, "boxes_per_image", F.col("split"), F.col("boxes"), ["images"]),
        _section(sizes, "box_size", F.col("split"), F.col("category"),
                 ["boxes", "mean_width", "mean_height", "mean_area", "median_area", "small", "medium", "large"]),
        _section(heat, "centre_heatmap", F.col("split"),
                 F.concat_ws("/", "category", F.col("gx").cast("string"), F.col("gy").cast("string")), ["boxes"]),
        _section(overlaps, "overlapping_boxes", F.col("split"), F.lit(f"iou>={overlap_iou}"), ["pairs", "entries"]),
        _section(image_sizes, "image_size", F.regexp_extract("folder", r"([^/]*)$", 1),
                 F.concat_ws("x", F.col("width").cast("string"), F.col("height").cast("string")), ["files"]),
        _section(bright, "brightness", F.col("split"), F.coalesce("timeofday", F.lit("null")),
                 ["images", "mean_brightness"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB check SQL of the catalog: the smallest path whose file name is the image id.
IMAGE_CATALOG_SQL = with_annotations("""
, f AS (SELECT regexp_extract(path, '([^/]*)$', 1) AS image_id, min(path) AS path, count(DISTINCT path) AS copies
        FROM image_files GROUP BY 1)
SELECT i.image_id, f.path, coalesce(f.copies, 0) AS copies
FROM (SELECT DISTINCT image_id FROM ann) i LEFT JOIN f ON f.image_id = i.image_id""")

OVERLAY_BOXES_SQL = with_annotations(f"""
, preds AS (SELECT * FROM ({PREDICTIONS_SQL}) WHERE run = 'val_best')
SELECT image_id, 'truth' AS layer, CAST(obj_pos AS BIGINT) AS seq, entry_id, 'green' AS colour, category,
       CAST(trunc(bbox_x1) AS BIGINT) AS x1, CAST(trunc(bbox_y1) AS BIGINT) AS y1,
       CAST(trunc(bbox_x2) AS BIGINT) AS x2, CAST(trunc(bbox_y2) AS BIGINT) AS y2
FROM ann WHERE split = 'val' AND obj_pos IS NOT NULL AND bbox_x1 IS NOT NULL AND bbox_y1 IS NOT NULL
  AND bbox_x2 IS NOT NULL AND bbox_y2 IS NOT NULL
UNION ALL
SELECT image_id, 'prediction', line_no, NULL, 'red', category,
       CAST(trunc(bbox_x1) AS BIGINT), CAST(trunc(bbox_y1) AS BIGINT),
       CAST(trunc(bbox_x2) AS BIGINT), CAST(trunc(bbox_y2) AS BIGINT)
FROM preds WHERE image_id IN (SELECT image_id FROM ann WHERE split = 'val')""")
