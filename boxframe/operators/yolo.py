"""YOLO label folders: composing, exporting, reading back and auditing.

A label file holds one line 'class cx cy w h' per box, normalised to the
frame; its path is the image path with every 'images' replaced by 'labels'
and '.jpg' by '.txt'."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.config import DATA_ROOT, IMG_HEIGHT, IMG_WIDTH, UNKNOWN_CLASS
from boxframe.functions.geometry import subtract_first_corners
from boxframe.functions.text import image_file_path, label_path_for, plain_decimal
from boxframe.sources.predictions import all_finite, numeric_fields, parse_stage, stage_marker, stripped

NORM_COLUMNS = ("center_x_norm", "center_y_norm", "width_norm", "height_norm")


def indexed_boxes(enriched: DataFrame) -> DataFrame:
    """Boxes that make a label line: a class index and complete geometry."""
    cond = F.col("category_idx").isNotNull()
    for c in NORM_COLUMNS:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return enriched.where(cond)


def yolo_label_text(enriched: DataFrame) -> DataFrame:
    """One row per (split, image_id) with at least one indexed box: the label
    text (lines in (entry_id, obj_pos) order, newline-joined, none at the
    end, numbers in plain decimal) and its line count.

    The lines of one image are one file's content; they are gathered per
    image, which is bounded by the image's label document."""
    boxes = indexed_boxes(enriched)
    line = F.concat_ws(" ", F.col("category_idx").cast("string"), *[plain_decimal(c) for c in NORM_COLUMNS])
    grouped = boxes.groupBy("split", "image_id").agg(
        F.array_sort(F.collect_list(F.struct("entry_id", "obj_pos", line.alias("line")))).alias("lines"))
    return grouped.select("split", "image_id",
                          F.array_join(F.transform("lines", lambda x: x["line"]), "\n").alias("text"),
                          F.size("lines").cast("int").alias("line_count"))


def with_label_path(df: DataFrame, root: str = DATA_ROOT) -> DataFrame:
    return df.withColumn("label_path", label_path_for(image_file_path(F.col("split"), F.col("image_id"), root)))


def pending_label_files(label_text: DataFrame, existing: DataFrame, root: str = DATA_ROOT) -> DataFrame:
    """Images whose label file is not in ``existing`` (a listing with ``path``);
    any existing file counts, empty, cut or stale."""
    return with_label_path(label_text, root).join(
        existing.select(F.col("path").alias("label_path")), "label_path", "left_anti")


def manifest_rows(vocabulary: DataFrame, root: str = DATA_ROOT) -> DataFrame:
    """The dataset manifest as rows: class index and name plus the root and
    the split folders relative to it."""
    train_folder = f"{root}/images/all/train"
    cut = train_folder.find("images")
    base = train_folder[:cut].rstrip("/") if cut >= 0 else root
    rel_train = train_folder[cut:] if cut >= 0 else train_folder
    val_folder = f"{root}/images/all/val"
    rel_val = val_folder[cut:] if cut >= 0 else val_folder
    return vocabulary.select(
        "category_idx", "category", F.lit(base).alias("path"), F.lit(rel_train).alias("train"),
        F.lit(rel_val).alias("val"), F.lit(None).cast("string").alias("test"))


def manifest_yaml(rows: list) -> str:
    """YAML text of a manifest from its collected rows (one per class)."""
    rows = sorted(rows, key=lambda r: r["category_idx"])
    first = rows[0] if rows else None

    def q(v):
        return "null" if v is None else '"' + str(v).replace("\\", "\\\\").replace('"', '\\"') + '"'

    lines = [f"path: {q(first['path'] if first else None)}",
             f"train: {q(first['train'] if first else None)}",
             f"val: {q(first['val'] if first else None)}",
             "test: null",
             "names:"]
    lines += [f"  {r['category_idx']}: {q(r['category'])}" for r in rows]
    return "\n".join(lines) + "\n"


def label_lines(files: DataFrame, content_col: str = "content") -> DataFrame:
    """(path, line_no, text) for every line of every file; line numbers from 1."""
    return files.select("path", F.posexplode(F.split(F.col(content_col), "\n")).alias("pos", "raw")) \
        .select("path", (F.col("pos") + 1).cast("int").alias("line_no"), stripped(F.col("raw")).alias("text"))


def read_yolo_labels(files: DataFrame, class_names: DataFrame, img_width: int = IMG_WIDTH,
                     img_height: int = IMG_HEIGHT):
    """Parse label files (path, content) into boxes with integer pixel corners
    (subtract first, then scale and truncate toward zero).  Returns (boxes,
    quarantine); blank lines are skipped, lines that are not five finite
    numbers are quarantined."""
    lines = label_lines(files).where(F.col("text") != "")
    lines = parse_stage(lines.withColumn("_n", numeric_fields(F.col("text"))))
    ok_cond = ((F.size("_n") == 5) & all_finite(F.col("_n")) & (F.abs(F.get(F.col("_n"), 0)) < F.lit(2147483648.0))
               & stage_marker())
    quarantine = lines.where(~ok_cond & stage_marker()).select("path", "line_no", F.col("text").alias("line"))

    def n(i):
        return F.get(F.col("_n"), i)

    good = lines.where(ok_cond).select(
        "path", "line_no", n(0).cast("int").alias("class_id"),
        n(1).alias("cx"), n(2).alias("cy"), n(3).alias("w"), n(4).alias("h"))
    good = good.withColumns(subtract_first_corners(img_w=img_width, img_h=img_height))
    names = F.broadcast(class_names.select(F.col("class_id"), F.col("name").alias("_name")))
    boxes = good.join(names, "class_id", "left").select(
        "path", "line_no", "class_id", F.coalesce("_name", F.lit(UNKNOWN_CLASS)).alias("category"),
        "x1", "y1", "x2", "y2")
    return boxes, quarantine


def audit_export(enriched: DataFrame, label_files: DataFrame, image_paths: DataFrame,
                 root: str = DATA_ROOT, img_width: int = IMG_WIDTH, img_height: int = IMG_HEIGHT) -> DataFrame:
    """Per (split, image_id) that should have a label file: status (missing_label,
    missing_image, unreadable, count_mismatch or ok), stored and expected line
    counts, and for ok rows the largest corner difference in pixels.

    An image's boxes and its file's lines meet once, as two lists in order."""
    def corners(cx, cy, w, h):
        return F.array(*subtract_first_corners(cx, cy, w, h, img_width, img_height).values())

    boxes = indexed_boxes(enriched).groupBy("split", "image_id").agg(
        F.sort_array(F.collect_list(F.struct("entry_id", "obj_pos", corners(*NORM_COLUMNS).alias("corners")))).alias("boxes"))
    expected = with_label_path(boxes, root).withColumn("image_path", image_file_path(F.col("split"), F.col("image_id"), root))
    texts = F.filter(F.transform(F.split(F.coalesce("content", F.lit("")), "\n"), stripped), lambda line: line != "")
    files = label_files.select(F.col("path").alias("label_path"), "content").dropDuplicates(["label_path"]).select(
        "label_path", F.transform(texts, numeric_fields).alias("lines"))
    images = image_paths.select(F.col("path").alias("image_path"), F.lit(True).alias("found")).distinct()
    status = (F.when(F.col("lines").isNull(), "missing_label")
              .when(F.col("found").isNull(), "missing_image")
              .when(~F.forall("lines", lambda n: (F.size(n) == 5) & all_finite(n)), "unreadable")
              .when(F.size("lines") != F.size("boxes"), "count_mismatch")
              .otherwise("ok"))
    errors = F.zip_with("lines", "boxes", lambda n, box: F.array_max(F.zip_with(
        corners(*[F.get(n, F.lit(i)) for i in range(1, 5)]), box["corners"], lambda a, b: F.abs(a - b))))
    audited = expected.join(files, "label_path", "left").join(images, "image_path", "left").withColumn("status", status)
    return audited.select(
        "split", "image_id", "status", F.when(F.col("lines").isNotNull(), F.size("lines")).alias("label_lines"),
        F.size("boxes").alias("expected_lines"), F.when(F.col("status") == "ok", F.array_max(errors)).alias("max_pixel_error"))
