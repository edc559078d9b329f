"""YOLO export jobs: label text, resumable export with manifest, audit, read-back."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxframe.config import DATA_ROOT
from boxframe.functions.text import label_path_for
from boxframe.operators import yolo
from boxframe.operators.annotations import class_vocabulary
from boxframe.plans.common import annotations, enriched
from boxframe.session import work_dir
from boxframe.sources.files import Folder, full_name, write_named_files
from boxframe.sources.tables import read_table


def yolo_label_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each image's YOLO label text and line count."""
    return yolo.yolo_label_text(enriched(spark, folder))


def pending_label_files(spark: SparkSession, folder: str, root: str = DATA_ROOT) -> DataFrame:
    """Images whose label file is not yet in the export folder."""
    text = yolo.yolo_label_text(enriched(spark, folder))
    existing = read_table(spark, folder, "yolo_label_files")
    return yolo.pending_label_files(text, existing, root).select("split", "image_id", "label_path")


def yolo_manifest(spark: SparkSession, folder: str, root: str = DATA_ROOT, out_dir: str | None = None,
                  force: bool = False) -> DataFrame:
    """The dataset manifest rows: class index and name, root and split folders.
    They are also written as ``dataset.yaml`` in ``out_dir``, the folder of the
    labels, where an existing one is kept unless ``force``."""
    rows = yolo.manifest_rows(class_vocabulary(annotations(spark, folder, root)), root)
    write_manifest(rows, out_dir or work_dir(spark, "yolo_manifest"), force)
    return rows


def list_written_labels(spark: SparkSession, out_dir: str, root: str = DATA_ROOT) -> DataFrame:
    """Label files already under ``out_dir`` as (path, content), with ``path``
    mapped back to its name under ``root``.  Read with ``binaryFile`` so that
    empty files are listed too."""
    if not Folder(out_dir).names("labels"):
        return spark.createDataFrame([], "path string, content string")
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.txt")
             .option("recursiveFileLookup", True).load(os.path.join(out_dir, "labels")))
    prefix = full_name(out_dir)
    rel = F.when(F.col("path").startswith(prefix), F.substring(F.col("path"), len(prefix) + 1, 1 << 20))
    # Listed paths are URIs: decode %XX escapes but keep a literal '+'.
    decoded = F.url_decode(F.replace(rel, F.lit("+"), F.lit("%2B")))
    return files.select(F.concat(F.lit(root), decoded).alias("path"),
                        F.col("content").cast("string").alias("content"))


def export_labels(label_text: DataFrame, existing: DataFrame, out_dir: str, root: str = DATA_ROOT,
                  force: bool = False) -> DataFrame:
    """Write one label file per image of ``label_text`` whose file is not in
    ``existing`` (all of them when ``force``) under ``out_dir``, mirroring the
    folders below ``root``.  Returns the label folder after the run:
    (label_path, content, written)."""
    texts = yolo.with_label_path(label_text, root).select("label_path", F.col("text").alias("content"))
    existing = existing.select(F.col("path").alias("label_path"), "content").dropDuplicates(["label_path"])
    targets = texts if force else texts.join(existing.select("label_path"), "label_path", "left_anti")
    rel = F.when(F.col("label_path").startswith(root), F.expr(f"substring(label_path, {len(root) + 1})")) \
        .otherwise(F.col("label_path"))
    to_write = targets.select(rel.alias("relative_path"), "content", "label_path")
    results = write_named_files(to_write, out_dir, force=force)
    # Run the writes once, recording each file's outcome in this run's log.
    log_dir = os.path.join(out_dir, "_export_log", uuid.uuid4().hex)
    results.write.parquet(log_dir)
    log = results.sparkSession.read.parquet(log_dir)
    errors = log.where(F.col("error").isNotNull()).limit(1).collect()
    if errors:
        raise ValueError(f"label name escapes the output folder: {errors[0]['relative_path']}")
    written = (log.where(F.col("written")).select("relative_path")
               .join(to_write, "relative_path").select("label_path", "content")
               .withColumn("written", F.lit(True)))
    kept = existing.join(written.select("label_path"), "label_path", "left_anti").withColumn("written", F.lit(False))
    return written.unionByName(kept)


def write_manifest(manifest: DataFrame, out_dir: str, force: bool = False) -> str:
    """Write ``dataset.yaml`` beside the labels; an existing one is kept unless
    ``force``.  The manifest has one row per class, so it is collected."""
    out, name = Folder(out_dir), "dataset.yaml"
    if force or out.read(name) is None:
        out.write(name, yolo.manifest_yaml([r.asDict() for r in manifest.collect()]).encode("utf-8"))
    return os.path.join(out_dir, name)


def export_yolo_dataset(spark: SparkSession, folder: str, force: bool = False, out_dir: str | None = None,
                        root: str = DATA_ROOT) -> DataFrame:
    """Export label files and the manifest, keeping existing files unless
    forced.  The folder already holds the files listed in ``yolo_label_files``
    plus whatever an earlier run into ``out_dir`` wrote."""
    if out_dir is None:
        out_dir = work_dir(spark, "export_yolo_dataset")
    vocab = class_vocabulary(annotations(spark, folder, root))
    text = yolo.yolo_label_text(enriched(spark, folder))
    existing = read_table(spark, folder, "yolo_label_files").select("path", "content").unionByName(
        list_written_labels(spark, out_dir, root))
    folder_after = export_labels(text, existing, out_dir, root, force)
    write_manifest(yolo.manifest_rows(vocab, root), out_dir, force)
    return folder_after


def audit_yolo_export(spark: SparkSession, folder: str, root: str = DATA_ROOT) -> DataFrame:
    """Per image: missing image or label files, unreadable files, line count
    mismatches and the pixel error of the stored labels."""
    return yolo.audit_export(enriched(spark, folder), read_table(spark, folder, "yolo_label_files"),
                             read_table(spark, folder, "image_files"), root)


def read_yolo_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Boxes of the label files in the export folder; ``yolo_label_quarantine``
    has the lines that are none."""
    boxes, _ = yolo.read_yolo_labels(read_table(spark, folder, "yolo_label_files"),
                                     read_table(spark, folder, "class_names"))
    return boxes


def yolo_label_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed or cut lines of the label files: path, line number and text."""
    _, quarantine = yolo.read_yolo_labels(read_table(spark, folder, "yolo_label_files"),
                                          read_table(spark, folder, "class_names"))
    return quarantine


def read_yolo_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Images of the export with their ground truth boxes, tagged by split."""
    images = read_table(spark, folder, "image_files").select("path").distinct()
    split = F.regexp_extract(F.col("path"), r"/images/all/([^/]+)/[^/]*$", 1)
    images = images.withColumn("split", split).where(F.col("split") != "")
    images = images.withColumn("label_path", label_path_for("path"))
    files = read_table(spark, folder, "yolo_label_files")
    boxes, _ = yolo.read_yolo_labels(files, read_table(spark, folder, "class_names"))
    grouped = boxes.groupBy(F.col("path").alias("label_path")).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "category", "x1", "y1", "x2", "y2"))).alias("b"))
    present = files.select(F.col("path").alias("label_path")).distinct().join(grouped, "label_path", "left")
    present = present.select("label_path", F.coalesce(
        F.transform("b", lambda x: F.struct(x["category"].alias("category"), x["x1"].alias("x1"),
                                            x["y1"].alias("y1"), x["x2"].alias("x2"), x["y2"].alias("y2"))),
        F.array().cast("array<struct<category:string,x1:bigint,y1:bigint,x2:bigint,y2:bigint>>")).alias("boxes"))
    return images.join(present, "label_path", "left").select("path", "split", "label_path", "boxes")


# DuckDB check SQL of the label reader: five finite numbers per non-blank
# line, corners subtracted first, scaled, then truncated toward zero.
READ_YOLO_LABELS_SQL = r"""
WITH lines AS (
  SELECT path, CAST(i AS INTEGER) AS line_no,
         regexp_replace(string_split(content, chr(10))[i], '^\s+|\s+$', '', 'g') AS t
  FROM yolo_label_files, LATERAL (SELECT unnest(range(1, len(string_split(content, chr(10))) + 1)) AS i)),
  nums AS (SELECT path, line_no, list_transform(regexp_split_to_array(t, '\s+'), lambda x: TRY_CAST(x AS DOUBLE)) AS v
           FROM lines WHERE t <> ''),
  ok AS (SELECT * FROM nums WHERE len(v) = 5
           AND list_bool_and(list_transform(v, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x))))
SELECT path, line_no, CAST(trunc(v[1]) AS INTEGER) AS class_id, coalesce(c.name, 'Unknown') AS category,
       CAST(trunc((v[2] - v[4] / 2) * 1280) AS BIGINT) AS x1, CAST(trunc((v[3] - v[5] / 2) * 720) AS BIGINT) AS y1,
       CAST(trunc((v[2] + v[4] / 2) * 1280) AS BIGINT) AS x2, CAST(trunc((v[3] + v[5] / 2) * 720) AS BIGINT) AS y2
FROM ok LEFT JOIN class_names c ON c.class_id = CAST(trunc(v[1]) AS INTEGER)"""

YOLO_MANIFEST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY category COLLATE "binary") - 1 AS INTEGER) AS category_idx, category,
       '/data/roadcam' AS path, 'images/all/train' AS train, 'images/all/val' AS val, CAST(NULL AS VARCHAR) AS test
FROM (SELECT DISTINCT l.category FROM label_docs d, unnest(d.labels) AS t(l)
      WHERE d.split = 'train' AND l.category IS NOT NULL)"""
