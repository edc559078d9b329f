"""Streaming YOLO label export: label files for label entries as they arrive.

Entries land as Parquet files of label-document rows.  The class index is
the fixed class manifest (the vocabulary of a whole train split cannot wait
for the stream to end).  Each micro-batch stores its entries in its own
``batch=<id>`` folder, recomposes the label text of every (split, image)
it touched from all entries stored so far (a repeated entry of an image may
arrive later), and writes those files.  Files that were in the label folder
before the stream started are never written; files the stream wrote itself
are rewritten only when a later entry of the same image changes them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxframe.config import DATA_ROOT
from boxframe.operators import yolo
from boxframe.operators.annotations import enrich_annotations, flatten_annotations
from boxframe.sources.files import WRITE_RESULT, Folder, read_named_files, write_named_files
from boxframe.sources.tables import LABEL_DOCS
from boxframe.streaming.predictions import bucket_of, touched_buckets


_LANDED = T.StructType(LABEL_DOCS.fields + [T.StructField("bucket", T.IntegerType())])


def label_doc_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(LABEL_DOCS).option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", "36500d").parquet(landing))


def manifest_vocabulary(class_names: DataFrame) -> DataFrame:
    """(category, category_idx) from the class manifest."""
    return class_names.select(F.col("name").alias("category"), F.col("class_id").cast("int").alias("category_idx"))


def export_labels_incrementally(spark: SparkSession, landing: str, class_names: DataFrame, existing: DataFrame,
                                out_dir: str, checkpoint: str, root: str = DATA_ROOT,
                                files_per_batch: int = 1) -> None:
    """Run the export over everything landed so far; call again to resume."""
    vocab = manifest_vocabulary(class_names).cache()
    pre_existing = existing.select(F.col("path").alias("label_path")).distinct().cache()
    entries_root = os.path.join(out_dir, "_entries")
    log_root = os.path.join(out_dir, "_written")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        here = os.path.join(entries_root, f"batch={batch_id}")
        # One file for each bucket: every later batch opens them all again.
        batch.withColumn("bucket", bucket_of("split", "name")).repartition(spark.sparkContext.defaultParallelism, "bucket") \
            .write.mode("overwrite").partitionBy("bucket").parquet(here)
        landed = spark.read.schema(_LANDED).parquet(here)
        touched = landed.select("split", F.col("name").alias("image_id")).distinct()
        buckets = touched_buckets(landed.select("split", "name"), "split", "name")
        if not buckets:
            return
        stored = (spark.read.parquet(entries_root)
                  .where((F.col("batch") <= batch_id) & F.col("bucket").isin(buckets))
                  .drop("batch", "bucket"))
        docs = stored.join(touched.withColumnRenamed("image_id", "name"), ["split", "name"], "left_semi")
        text = yolo.yolo_label_text(enrich_annotations(flatten_annotations(docs, root=root), vocab))
        targets = yolo.with_label_path(text, root).join(pre_existing, "label_path", "left_anti")
        rel = F.expr(f"substring(label_path, {len(root) + 1})")
        rows = targets.select(rel.alias("relative_path"), F.col("text").alias("content"))
        write_named_files(rows, out_dir, force=True).withColumn("batch_id", F.lit(batch_id)) \
            .write.mode("overwrite").parquet(os.path.join(log_root, f"batch={batch_id}"))

    (label_doc_stream(spark, landing, files_per_batch).writeStream.foreachBatch(write_batch)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def label_folder(spark: SparkSession, out_dir: str, existing: DataFrame, root: str = DATA_ROOT) -> DataFrame:
    """The label folder after the export: pre-existing files unchanged
    (written false) and the stream's files with their current content."""
    log = os.path.join(out_dir, "_written")
    written = spark.createDataFrame([], "label_path string, content string, written boolean")
    names = written.select("label_path")
    if Folder(out_dir).names("_written"):
        files = spark.read.schema(WRITE_RESULT).parquet(log).where("written").select("relative_path").distinct()
        label_path = F.concat(F.lit(root), F.col("relative_path"))
        names = files.select(label_path.alias("label_path"))
        written = read_named_files(files, out_dir).select(label_path.alias("label_path"), "content", F.lit(True).alias("written"))
    kept = existing.select(F.col("path").alias("label_path"), "content").dropDuplicates(["label_path"]) \
        .join(names, "label_path", "left_anti").withColumn("written", F.lit(False))
    return written.unionByName(kept)
