"""Jobs that store tables or files: the annotation table and its cache, the
headed CSV export, and prediction writers."""

from __future__ import annotations

import hashlib
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxframe.config import DATA_ROOT
from boxframe.operators.annotations import ANNOTATION_COLUMNS, CSV_COLUMNS, flatten_annotations, head_entries
from boxframe.operators.detections import coco_results, yolo_prediction_text
from boxframe.plans.common import ANNOTATIONS_SQL, annotations, with_annotations
from boxframe.plans.evaluate import DEFAULT_RUN, predictions
from boxframe.session import shared_dir, work_dir
from boxframe.sources.files import Folder, full_name, write_named_files
from boxframe.sources.tables import read_table, table_path


def write_annotation_table(annotations_df: DataFrame, out_dir: str) -> None:
    """Store the annotation table as Parquet, one folder per split, so later
    jobs prune to the split they read."""
    annotations_df.select(*ANNOTATION_COLUMNS).write.mode("overwrite").partitionBy("split").parquet(out_dir)


def read_annotation_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*ANNOTATION_COLUMNS)


def prepare_annotations(spark: SparkSession, folder: str, out_dir: str | None = None,
                        root: str = DATA_ROOT) -> DataFrame:
    """Flatten the label documents and store the annotation table; returns the stored table."""
    if out_dir is None:
        out_dir = work_dir(spark, "prepare_annotations")
    write_annotation_table(annotations(spark, folder, root), out_dir)
    return read_annotation_table(spark, out_dir)


def input_state(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of all files under ``path``: another one
    means that the input has changed.  No data is read."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    listed, state = root.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(root, True), []
    while listed.hasNext():
        file = listed.next()
        state.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(state)).encode("utf-8")).hexdigest()


def _build_matches(store: Folder, build: str, params: dict) -> bool:
    marker = store.read(f"{build}/_BUILD.json")
    return marker is not None and store.read(f"{build}/_SUCCESS") is not None and json.loads(marker) == params


def load_or_build_annotations(spark: SparkSession, folder: str, num_samples: int = -1, store: str | None = None,
                              root: str = DATA_ROOT) -> DataFrame:
    """The stored annotation table when a complete build with the same
    parameters, from label documents that have not changed since, exists under
    ``store``, else a fresh build.

    Each build goes to its own folder; its parameters are written after the
    data, and the ``CURRENT`` pointer is switched by an atomic rename last, so
    a stopped build is never picked up.  ``num_samples > 0`` keeps the first
    entries of each split before flattening."""
    params = {"source": full_name(folder), "num_samples": int(num_samples) if num_samples > 0 else -1,
              "root": root, "layout": 1, "input": input_state(spark, table_path(folder, "label_docs"))}
    if store is None:
        key = hashlib.sha1(params["source"].encode("utf-8")).hexdigest()[:16]
        store = shared_dir(spark, f"annotation_store/{key}")
    files = Folder(store)
    current = files.read("CURRENT")
    if current is not None:
        build = f"builds/{current.decode('utf-8').strip()}"
        if _build_matches(files, build, params):
            return read_annotation_table(spark, os.path.join(store, build))
    build_id = uuid.uuid4().hex
    build = f"builds/{build_id}"
    docs = head_entries(read_table(spark, folder, "label_docs"), num_samples)
    write_annotation_table(flatten_annotations(docs, root=root), os.path.join(store, build))
    files.write(f"{build}/_BUILD.json", json.dumps(params).encode("utf-8"))
    files.write("CURRENT", build_id.encode("utf-8"))
    return read_annotation_table(spark, os.path.join(store, build))


CSV_SCHEMA = T.StructType([
    T.StructField("image_id", T.StringType()), T.StructField("weather", T.StringType()),
    T.StructField("timeofday", T.StringType()), T.StructField("scene", T.StringType()),
    T.StructField("timestamp", T.LongType()), T.StructField("category", T.StringType()),
    T.StructField("traffic_light_color", T.StringType()), T.StructField("occluded", T.BooleanType()),
    T.StructField("truncated", T.BooleanType()), T.StructField("bbox_x1", T.DoubleType()),
    T.StructField("bbox_y1", T.DoubleType()), T.StructField("bbox_x2", T.DoubleType()),
    T.StructField("bbox_y2", T.DoubleType()), T.StructField("split", T.StringType()),
    T.StructField("image_path", T.StringType()), T.StructField("img_width", T.IntegerType()),
    T.StructField("img_height", T.IntegerType()),
])

# Null is an unquoted empty field and empty text a quoted one; quotes inside
# values are doubled and white space is kept, so any text survives,
# including the text NA and a leading space.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"',
               "encoding": "UTF-8", "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def write_annotations_csv(annotations_df: DataFrame, out_dir: str) -> None:
    """Headed CSV of the 17 published columns, one folder per split
    (``split_dir=<split>``), creating the folders."""
    rows = annotations_df.select(*CSV_COLUMNS).withColumn("split_dir", F.col("split"))
    writer = rows.write.mode("overwrite").partitionBy("split_dir")
    for k, v in CSV_OPTIONS.items():
        if v is not None and k != "multiLine":
            writer = writer.option(k, v)
    writer.csv(out_dir)


# On read, an unquoted empty field is null and a quoted empty one is empty
# text; the latter is read as this marker first, since Spark's reader would
# otherwise turn both into null.
_EMPTY_MARK = "\u0000"


def read_annotations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the headed CSV back with the declared schema."""
    reader = spark.read.schema(CSV_SCHEMA).option("emptyValue", _EMPTY_MARK)
    for k, v in CSV_OPTIONS.items():
        if v is not None:
            reader = reader.option(k, v)
    df = reader.csv(path)
    text = {f.name for f in CSV_SCHEMA.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) if c in text
                       else F.col(c) for c in CSV_COLUMNS])


def annotations_csv_roundtrip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the annotation table as headed CSV per split and read it back."""
    if out_dir is None:
        out_dir = work_dir(spark, "annotations_csv")
    write_annotations_csv(annotations(spark, folder), out_dir)
    return read_annotations_csv(spark, out_dir)


COCO_RESULT_SCHEMA = T.StructType([
    T.StructField("image_id", T.StringType()), T.StructField("category_id", T.IntegerType()),
    T.StructField("bbox", T.ArrayType(T.DoubleType())), T.StructField("score", T.DoubleType()),
])


def write_predictions_json(spark: SparkSession, folder: str, run: str = DEFAULT_RUN,
                           out_dir: str | None = None) -> DataFrame:
    """Write one run's predictions as COCO-style JSON lines and read them back."""
    if out_dir is None:
        out_dir = work_dir(spark, "predictions_json")
    coco_results(predictions(spark, folder, run).valid).write.mode("overwrite").json(out_dir)
    return spark.read.schema(COCO_RESULT_SCHEMA).json(out_dir)


def write_yolo_predictions(spark: SparkSession, folder: str, run: str = DEFAULT_RUN, out_dir: str | None = None,
                           force: bool = True) -> DataFrame:
    """Write one YOLO text file per image with confidence under
    ``out_dir/runs/detect/<run>/labels/``, readable by the prediction reader;
    returns (image_id, lines, text) per file."""
    if out_dir is None:
        out_dir = work_dir(spark, "yolo_predictions")
    texts = yolo_prediction_text(predictions(spark, folder, run).valid)
    stem = F.regexp_replace(F.col("image_id"), r"\.jpg$", "")
    rows = texts.select(F.concat(F.lit("runs/detect/"), F.col("run"), F.lit("/labels/"), stem, F.lit(".txt"))
                        .alias("relative_path"), F.col("text").alias("content"), "image_id", "lines", "text")
    log_dir = os.path.join(out_dir, "_written")
    write_named_files(rows, out_dir, force=force).write.mode("overwrite").parquet(log_dir)
    return rows.select("image_id", "lines", "text")


# DuckDB check SQL: the stored annotation table, and its CSV columns.
PREPARE_ANNOTATIONS_SQL = ANNOTATIONS_SQL
LOAD_OR_BUILD_ANNOTATIONS_SQL = ANNOTATIONS_SQL
ANNOTATIONS_CSV_ROUNDTRIP_SQL = with_annotations(f"SELECT {', '.join(CSV_COLUMNS)} FROM ann")
