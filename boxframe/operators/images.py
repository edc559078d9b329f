"""Image files: decoding, sizes, brightness, catalog and reconciliation.

Pixels are decoded in Arrow-batched pandas UDFs next to the scan.  Only the
small per-file results (size, channels, brightness) are shuffled; the image
bytes are never moved to another task except where a job needs them beside
annotation rows, and then only one copy per distinct file."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from boxframe.config import DATA_ROOT
from boxframe.functions.png import decode_image, image_info
from boxframe.functions.text import file_name, image_file_path, parent_dir

INFO = T.StructType([
    T.StructField("valid", T.BooleanType()), T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()), T.StructField("channels", T.IntegerType()),
])


def few_rows(batches: Iterable[pd.DataFrame], rows: int = 16) -> Iterator[pd.DataFrame]:
    """Arrow batches cut into frames of a few rows, so that a task holds the
    pixels of a few images only."""
    for pdf in batches:
        for start in range(0, len(pdf), rows):
            yield pdf.iloc[start:start + rows]


@pandas_udf(INFO)
def image_info_udf(content: pd.Series) -> pd.DataFrame:
    rows = [image_info(b) for b in content]
    return pd.DataFrame(rows, columns=["valid", "width", "height", "channels"]).astype(
        {"width": "Int32", "height": "Int32", "channels": "Int32"})


@pandas_udf(T.DoubleType())
def brightness_udf(content: pd.Series) -> pd.Series:
    """Mean of all channel values of all pixels, null when not decodable."""
    out = []
    for b in content:
        try:
            out.append(float(decode_image(bytes(b)).mean()) if b else None)
        except Exception:
            out.append(None)
    return pd.Series(out, dtype="float64")


def read_images(image_files: DataFrame) -> DataFrame:
    """One row per distinct path: valid, width, height, channels.

    Every listed row is decoded where it is read; a path listed more than
    once takes its current version (latest ``modified_at``, then a decodable
    copy), chosen afterwards on the small result."""
    info = image_files.select("path", "modified_at", image_info_udf(F.col("content")).alias("i"))
    merged = info.groupBy("path").agg(F.max(F.struct(
        "modified_at", F.col("i.valid").alias("valid"), F.col("i.width"), F.col("i.height"),
        F.col("i.channels"))).alias("m"))
    return merged.select("path", F.col("m.valid").alias("valid"),
                         F.col("m.width").alias("width"), F.col("m.height").alias("height"),
                         F.col("m.channels").alias("channels"))


def image_size_distribution(images: DataFrame) -> DataFrame:
    """Files per (folder, width, height); unreadable files have null sizes."""
    return images.groupBy(parent_dir(F.col("path")).alias("folder"), "width", "height").agg(
        F.count(F.lit(1)).alias("files"))


def split_image_paths(image_files: DataFrame) -> DataFrame:
    """Paths under .../images/all/<split>/ with their split and file name."""
    split = F.regexp_extract(F.col("path"), r"/images/all/([^/]+)/[^/]*$", 1)
    return image_files.withColumn("split", split).where(F.col("split") != "") \
        .withColumn("name", file_name(F.col("path")))


def add_image_dimensions(annotations: DataFrame, images: DataFrame, root: str = DATA_ROOT) -> DataFrame:
    """Real width and height of each row's image file, null when the file is
    missing or not decodable.  ``images`` is one row per path (read_images)."""
    sizes = images.where(F.col("valid")).select(
        F.col("path").alias("_path"), F.col("width").alias("img_width"), F.col("height").alias("img_height"))
    rows = annotations.drop("img_width", "img_height").withColumn(
        "_path", image_file_path(F.col("split"), F.col("image_id"), root))
    return rows.join(sizes, "_path", "left").drop("_path")


def image_catalog(annotations: DataFrame, image_files: DataFrame) -> DataFrame:
    """Per distinct image_id: the smallest path whose file name equals it, and
    how many distinct paths carry that name."""
    by_name = image_files.select(file_name(F.col("path")).alias("image_id"), "path").groupBy("image_id").agg(
        F.min("path").alias("path"), F.countDistinct("path").alias("copies"))
    ids = annotations.select("image_id").distinct()
    return ids.join(by_name, "image_id", "left").select(
        "image_id", "path", F.coalesce("copies", F.lit(0)).cast("long").alias("copies"))


def missing_images(label_docs: DataFrame, image_files: DataFrame, images: DataFrame,
                   root: str = DATA_ROOT) -> DataFrame:
    """Problems between label entries and image files: no_file, no_entry, unreadable."""
    expected = label_docs.select(image_file_path(F.col("split"), F.col("name"), root).alias("path")).distinct()
    listed = image_files.select("path").distinct()
    no_file = expected.join(listed, "path", "left_anti").select(F.lit("no_file").alias("kind"), "path")
    under_split = split_image_paths(listed).select("path")
    no_entry = under_split.join(expected, "path", "left_anti").select(F.lit("no_entry").alias("kind"), "path")
    unreadable = expected.join(images.where(~F.col("valid")).select("path"), "path", "left_semi") \
        .select(F.lit("unreadable").alias("kind"), "path")
    return no_file.unionByName(no_entry).unionByName(unreadable)


def image_brightness(image_files: DataFrame, label_docs: DataFrame) -> DataFrame:
    """Mean brightness of decodable images per (split, timeofday); each image
    takes the time of day of its first entry (by entry_id) in its split."""
    per_file = split_image_paths(image_files).select(
        "path", "split", "name", "modified_at", brightness_udf(F.col("content")).alias("brightness"))
    # The current version of each path (latest modification, decodable first).
    per_path = per_file.groupBy("path", "split", "name").agg(F.max(F.struct(
        "modified_at", F.col("brightness").isNotNull().alias("ok"), "brightness")).alias("v")) \
        .select("path", "split", "name", F.col("v.brightness").alias("brightness")) \
        .where(F.col("brightness").isNotNull())
    first = label_docs.groupBy("split", F.col("name")).agg(
        F.min(F.struct("entry_id", F.col("attributes.timeofday").alias("timeofday"))).alias("e")).select(
        "split", "name", F.col("e.timeofday").alias("timeofday"))
    matched = per_path.join(first, ["split", "name"])
    return matched.groupBy("split", "timeofday").agg(
        F.count(F.lit(1)).alias("images"), F.avg("brightness").alias("mean_brightness"))


def _shuffled_current_versions(image_files: DataFrame) -> DataFrame:
    info = image_files.select("path", "content", "modified_at", image_info_udf(F.col("content")).alias("i"))
    order = F.struct("modified_at", F.col("i.valid"))
    return info.groupBy("path").agg(F.max_by("content", order).alias("content"),
                                    F.max_by(F.col("i.valid"), order).alias("valid"))


def image_bytes_by_path(image_files: DataFrame) -> DataFrame:
    """One (path, content, valid) row per distinct path: its current version
    (latest ``modified_at``, then a decodable copy); a listing may hold the
    same path twice.

    The paths listed more than once come from a path-only aggregation and,
    after a size check, are broadcast: rows of every other path are kept
    where they are read, and only the duplicated paths' rows are shuffled to
    pick one version each.  With more duplicated paths than the check
    allows, every row takes the shuffle."""
    from boxframe.operators.annotations import MAX_BROADCAST_ROWS

    dup_paths = image_files.groupBy("path").count().where(F.col("count") > 1).select("path")
    listed = dup_paths.limit(MAX_BROADCAST_ROWS + 1).collect()
    if len(listed) > MAX_BROADCAST_ROWS:
        return _shuffled_current_versions(image_files)
    rows = image_files.select("path", "content", image_info_udf(F.col("content")).alias("i"))
    single = rows.select("path", "content", F.col("i.valid").alias("valid"))
    if not listed:
        return single
    dups = F.broadcast(image_files.sparkSession.createDataFrame(listed, "path string"))
    kept = single.join(dups, "path", "left_anti")
    chosen = _shuffled_current_versions(image_files.join(dups, "path", "left_semi"))
    return kept.unionByName(chosen)
