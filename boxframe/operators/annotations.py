"""The annotation table: one row per box of the label documents.

Every profile, export and evaluation job starts from ``flatten_annotations``.
It is a narrow transformation (``posexplode_outer`` plus projections), so it
runs map-side with no shuffle and keeps the file order as
``(entry_id, obj_pos)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxframe.config import CURRENT_CLASSES, DATA_ROOT, IMG_HEIGHT, IMG_WIDTH, SPLITS
from boxframe.functions.geometry import box_geometry, nan_to_null
from boxframe.functions.text import image_folder

ANNOTATION_COLUMNS = [
    "entry_id", "obj_pos", "split", "image_id", "weather", "timeofday", "scene", "timestamp",
    "label_id", "category", "traffic_light_color", "occluded", "truncated",
    "bbox_x1", "bbox_y1", "bbox_x2", "bbox_y2", "image_path", "img_width", "img_height",
]

# The 17 columns of the headed CSV export, in their published order.
CSV_COLUMNS = [
    "image_id", "weather", "timeofday", "scene", "timestamp", "category", "traffic_light_color",
    "occluded", "truncated", "bbox_x1", "bbox_y1", "bbox_x2", "bbox_y2", "split", "image_path",
    "img_width", "img_height",
]


def flatten_annotations(label_docs: DataFrame, root: str = DATA_ROOT, img_width: int = IMG_WIDTH,
                        img_height: int = IMG_HEIGHT, keep_empty: bool = False) -> DataFrame:
    """One row per element of ``labels``; an entry without labels (null) gives
    one placeholder row with null object fields, an empty array gives none
    unless ``keep_empty``.  NaN corners become null.  ``image_path`` is the
    split's image folder and the frame size is the assumed one."""
    docs = label_docs
    if not keep_empty:
        docs = docs.where(F.col("labels").isNull() | (F.size("labels") > 0))
    exploded = docs.select(
        "entry_id", "split", "name", "timestamp", "attributes",
        F.posexplode_outer("labels").alias("obj_pos", "obj"),
    )
    box = F.col("obj.box2d")
    return exploded.select(
        F.col("entry_id"),
        F.col("obj_pos").cast("int").alias("obj_pos"),
        F.col("split"),
        F.col("name").alias("image_id"),
        F.col("attributes.weather").alias("weather"),
        F.col("attributes.timeofday").alias("timeofday"),
        F.col("attributes.scene").alias("scene"),
        F.col("timestamp"),
        F.col("obj.id").alias("label_id"),
        F.col("obj.category").alias("category"),
        F.col("obj.attributes.trafficLightColor").alias("traffic_light_color"),
        F.col("obj.attributes.occluded").alias("occluded"),
        F.col("obj.attributes.truncated").alias("truncated"),
        nan_to_null(box.x1).alias("bbox_x1"),
        nan_to_null(box.y1).alias("bbox_y1"),
        nan_to_null(box.x2).alias("bbox_x2"),
        nan_to_null(box.y2).alias("bbox_y2"),
        image_folder(F.col("split"), root).alias("image_path"),
        F.lit(img_width).cast("int").alias("img_width"),
        F.lit(img_height).cast("int").alias("img_height"),
    )


# Up to this many rows per group, Spark trims a ranking window map-side
# (window group limit), so each task keeps n rows per split before the shuffle.
WINDOW_GROUP_LIMIT = 1000


def tag_split(rows: DataFrame, split: str, root: str = DATA_ROOT, img_width: int = IMG_WIDTH,
              img_height: int = IMG_HEIGHT) -> DataFrame:
    """Add ``split``, the split's ``image_path`` and the assumed frame size to
    rows that came from one split's label document."""
    return rows.withColumns({
        "split": F.lit(split), "image_path": F.lit(f"{root}/images/all/{split}"),
        "img_width": F.lit(img_width).cast("int"), "img_height": F.lit(img_height).cast("int")})


def head_entries(label_docs: DataFrame, n: int) -> DataFrame:
    """The first ``n`` entries of each split by ``entry_id``, before flattening;
    ``n <= 0`` keeps all.  Small n is a per-split top-n trimmed map-side;
    larger n uses the distributed numbering, as a split can be most of the data."""
    if n <= 0:
        return label_docs
    if n <= WINDOW_GROUP_LIMIT:
        w = Window.partitionBy("split").orderBy("entry_id")
        return (label_docs.withColumn("_rank", F.row_number().over(w))
                .where(F.col("_rank") <= n).drop("_rank"))
    from boxframe.operators.ranking import global_row_number

    ranked = global_row_number(label_docs, order=["entry_id"], name="_rank", group=["split"])
    return ranked.where(F.col("_rank") <= n).drop("_rank")


def require_columns(df: DataFrame, *names: str) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {', '.join(missing)}")


def real_boxes(annotations: DataFrame) -> DataFrame:
    """Drop placeholder rows (entries without labels)."""
    return annotations.where(F.col("obj_pos").isNotNull())


def class_vocabulary(annotations: DataFrame, split: str = "train") -> DataFrame:
    """Distinct non-null classes of ``split``, in code-point order, numbered from 0.

    The distinct set is tiny (tens of names), so the global ordering window
    runs over an already aggregated relation."""
    names = (annotations.where((F.col("split") == split) & F.col("category").isNotNull())
             .select("category").distinct())
    # Binary collation: a plain string sort is code-point order.
    w = Window.orderBy("category")
    return names.select("category", (F.row_number().over(w) - 1).cast("int").alias("category_idx"))


# Largest dimension table (class names, run names) that is collected and
# broadcast; beyond it the join shuffles.
MAX_BROADCAST_ROWS = 10_000


def small_dimension(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` as a broadcast local table when it has at most ``max_rows``
    rows (checked by collecting at most max_rows + 1 of them), else ``df``
    unchanged, so a derived dimension is broadcast only with a proven size."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def encode_categories(annotations: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``category_idx``; null for a null class or one missing from the vocabulary.

    The vocabulary is derived from the data: it is broadcast once its size
    is checked, and joined by shuffle if dirty data ever makes it large."""
    return annotations.join(small_dimension(vocabulary), "category", "left")


def enrich_annotations(annotations: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Add centre, size, normalised forms and the train class index."""
    if vocabulary is None:
        vocabulary = class_vocabulary(annotations)
    return encode_categories(annotations.withColumns(box_geometry()), vocabulary)


def filter_by(annotations: DataFrame, conditions: dict) -> DataFrame:
    """AND of exact column equalities; a null cell or a null value matches
    nothing.  Unknown columns raise ``ValueError``."""
    require_columns(annotations, *conditions)
    out = annotations
    for column, value in conditions.items():
        if value is None:
            out = out.where(F.lit(False))
        else:
            out = out.where(F.col(column) == F.lit(value))
    return out


def take_rows(annotations: DataFrame, split: str, indices) -> DataFrame:
    """Rows of one split at the given positions of the (entry_id, obj_pos)
    order, placeholders first within their entry.

    Only rows up to the largest requested position are ranked: a global
    top-k (``TakeOrderedAndProject``) keeps max(indices)+1 rows per task;
    far positions are found by a distributed ranking instead."""
    if split not in SPLITS:
        raise ValueError(f"split must be one of {SPLITS}, got {split!r}")
    wanted = sorted({int(i) for i in indices if int(i) >= 0})
    if not wanted:
        return annotations.limit(0).select(F.lit(0).cast("long").alias("position"), "entry_id", "obj_pos",
                                           "image_id", "category")
    from boxframe.operators.ranking import global_row_number
    from boxframe.operators.sampling import TOP_N_LIMIT

    order = [F.col("entry_id"), F.col("obj_pos").asc_nulls_first()]
    split_rows = annotations.where(F.col("split") == split)
    if wanted[-1] < TOP_N_LIMIT:
        rows = split_rows.orderBy(*order).limit(wanted[-1] + 1)
        ranked = rows.withColumn("position", (F.row_number().over(Window.orderBy(*order)) - 1).cast("long"))
    else:
        ranked = global_row_number(split_rows, order=order, name="position", start=0)
    return ranked.where(F.col("position").isin(wanted)).select(
        "position", "entry_id", "obj_pos", "image_id", "category")


def unlabeled_images(annotations: DataFrame) -> DataFrame:
    """Images carrying a row with no class; first appearance (train before val,
    then lowest entry_id) and a 1-based position in that order."""
    first = (annotations.where(F.col("category").isNull())
             .groupBy("image_id")
             .agg(F.min(F.struct(F.when(F.col("split") == "train", 0).otherwise(1).alias("s"),
                                 F.col("split"), F.col("entry_id"))).alias("f")))
    from boxframe.operators.ranking import global_row_number

    rows = first.select("image_id", F.col("f.s").alias("_s"), F.col("f.split").alias("first_split"),
                        F.col("f.entry_id").alias("first_entry_id"))
    ranked = global_row_number(rows, order=["_s", "first_entry_id", "image_id"], name="position")
    return ranked.select("image_id", "first_split", "first_entry_id", "position")


def validate_boxes(annotations: DataFrame, known_classes=CURRENT_CLASSES,
                   img_width: int = IMG_WIDTH, img_height: int = IMG_HEIGHT,
                   raw_boxes: DataFrame | None = None) -> DataFrame:
    """Add ``reason``: the first rule a non-placeholder box breaks, or null.

    Rules in order: null_category, unknown_category, null_box (a null or NaN
    corner), inverted, zero_area, outside_frame."""
    x1, y1, x2, y2 = (F.col(c) for c in ("bbox_x1", "bbox_y1", "bbox_x2", "bbox_y2"))
    reason = (F.when(F.col("category").isNull(), "null_category")
              .when(~F.col("category").isin(list(known_classes)), "unknown_category")
              .when(x1.isNull() | y1.isNull() | x2.isNull() | y2.isNull(), "null_box")
              .when((x2 < x1) | (y2 < y1), "inverted")
              .when((x2 == x1) | (y2 == y1), "zero_area")
              .when((x1 < 0) | (y1 < 0) | (x2 > img_width) | (y2 > img_height), "outside_frame"))
    return real_boxes(annotations).withColumn("reason", reason)
