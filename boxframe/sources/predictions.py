"""Detector output files: one text file per image, lines 'class cx cy w h conf'.

The parser works on (path, line_no, line) rows, whether they come from a
storage listing table or from ``read_text_lines`` over a folder of files, and
returns the valid predictions and a quarantine of malformed lines."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxframe.config import IMG_HEIGHT, IMG_WIDTH, UNKNOWN_CLASS
from boxframe.functions.geometry import scale_first_corners
from boxframe.functions.text import file_name

PREDICTION_COLUMNS = [
    "run", "image_id", "line_no", "category_id", "category", "norm_cx", "norm_cy", "norm_w", "norm_h",
    "bbox_x1", "bbox_y1", "bbox_x2", "bbox_y2", "pred_conf",
]


NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


class Parsed(NamedTuple):
    valid: DataFrame
    quarantine: DataFrame


def parse_stage(df: DataFrame) -> DataFrame:
    """Mark a projection as the place where parsing happens.

    Catalyst pushes deterministic filters through projections and
    repartitions down to the scan; a filter on parsed fields would then be
    evaluated (and the parse done) inside the scan tasks, before any spreading
    exchange.  A nondeterministic column in the projection, referenced by
    the filters that follow (``stage_marker``), keeps the parse where it is
    written; filters applied before it still reach the scan."""
    return df.withColumn("_stage", F.spark_partition_id())


def stage_marker() -> Column:
    return F.col("_stage") >= 0


def stripped(line) -> Column:
    """Remove leading and trailing white space, carriage returns included."""
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def numeric_fields(text: Column) -> Column:
    """Split on runs of white space and read each field as a double (null when
    it is not a decimal number; a cast alone would take 1d or 0x1p3)."""
    return F.transform(F.split(text, r"\s+"), lambda x: F.when(x.rlike(NUMBER), x.try_cast("double")))


def all_finite(values: Column) -> Column:
    return F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))


def run_of(path) -> Column:
    """The run folder: the part between 'detect/' and '/labels'."""
    return F.regexp_extract(path, r"detect/(.*)/labels", 1)


def image_id_of(path) -> Column:
    """The label file's name with its final '.txt' replaced by '.jpg'."""
    return F.regexp_replace(file_name(path), r"\.txt$", ".jpg")


def class_lookup(class_names: DataFrame) -> DataFrame:
    """(class_id, name) of the class manifest; a handful of rows, broadcast."""
    return F.broadcast(class_names.select(F.col("class_id").alias("category_id"), F.col("name").alias("_name")))


def parse_prediction_lines(lines: DataFrame, class_names: DataFrame, img_width: int = IMG_WIDTH,
                           img_height: int = IMG_HEIGHT, fields: int = 6) -> Parsed:
    """Parse (path, line_no, line) rows.

    A line is valid when, trimmed, it splits into exactly ``fields`` finite
    numbers; the class is the first number truncated toward zero.  Blank lines
    are dropped; other lines go to the quarantine with a reason."""
    text = stripped(F.col("line"))
    nums = numeric_fields(text)
    staged = parse_stage(lines.select("path", "line_no", text.alias("_text"), nums.alias("_n")))
    staged = staged.where((F.col("_text") != "") & stage_marker())
    class_ok = F.abs(F.get(F.col("_n"), 0)) < F.lit(2147483648.0)
    reason = (F.when(F.size("_n") != fields, F.lit("field_count"))
              .when(~all_finite(F.col("_n")), F.lit("not_a_number"))
              .when(~class_ok, F.lit("bad_class")))
    staged = staged.withColumn("_reason", reason)
    quarantine = staged.where(F.col("_reason").isNotNull()).select(
        "path", "line_no", F.col("_text").alias("line"), F.col("_reason").alias("reason"))
    ok = staged.where(F.col("_reason").isNull())
    # get() is null-safe: the optimizer may evaluate these before the validity filter.
    def n(i):
        return F.get(F.col("_n"), i)

    parsed = ok.select(
        run_of(F.col("path")).alias("run"),
        image_id_of(F.col("path")).alias("image_id"),
        F.col("line_no").cast("long").alias("line_no"),
        F.when(F.abs(n(0)) < F.lit(2147483648.0), n(0).cast("int")).alias("category_id"),
        n(1).alias("norm_cx"), n(2).alias("norm_cy"), n(3).alias("norm_w"), n(4).alias("norm_h"),
        *([n(5).alias("pred_conf")] if fields == 6 else []),
    )
    parsed = parsed.withColumns(scale_first_corners(img_w=img_width, img_h=img_height))
    named = parsed.join(class_lookup(class_names), "category_id", "left").withColumn(
        "category", F.coalesce(F.col("_name"), F.lit(UNKNOWN_CLASS))).drop("_name")
    cols = PREDICTION_COLUMNS if fields == 6 else [c for c in PREDICTION_COLUMNS if c != "pred_conf"]
    return Parsed(named.select(*cols), quarantine)


def read_text_lines(spark: SparkSession, folder: str, glob: str = "*.txt") -> DataFrame:
    """Every line of every matching file under ``folder`` as (path, line_no, line).

    Each file is read whole (one row per file) and split into numbered lines,
    so line numbers are exact; files are per image and small."""
    files = (spark.read.text(folder, wholetext=True, pathGlobFilter=glob, recursiveFileLookup=True)
             .select(uri_to_path(F.col("_metadata.file_path")).alias("path"), F.col("value")))
    lines = files.select("path", F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"))
    # A trailing newline ends the last line rather than starting an empty one.
    return lines.select("path", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def uri_to_path(uri) -> Column:
    """A listed file URI as a plain path: %XX escapes decoded (a literal '+'
    kept) and a local 'file:' scheme dropped."""
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, r"^file:", "")


def run_filter(lines: DataFrame, run: str | None) -> DataFrame:
    """Keep the lines of one run folder; the substring test reaches the Parquet scan."""
    if run is None:
        return lines
    return lines.where(F.col("path").contains(f"/detect/{run}/labels/"))
