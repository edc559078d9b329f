"""Profiles of the annotation table: shares per value, crosstabs, summaries.

Each one is a grouped count (partial aggregation map-side, then one shuffle
of already-aggregated rows) followed by a window over that small result to
divide by a group total.  Null grouping keys are dropped before grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxframe.functions.text import percent_label, share_percent
from boxframe.operators.annotations import real_boxes, require_columns


def image_distribution(annotations: DataFrame, column: str = "weather") -> DataFrame:
    """Distinct images per (value, split) with the share of the split's summed
    counts and a label text.  Columns: value, split, count, percentage, text."""
    require_columns(annotations, column, "split", "image_id")
    counts = (annotations.where(F.col(column).isNotNull())
              .groupBy(F.col(column).cast("string").alias("value"), "split")
              .agg(F.countDistinct("image_id").alias("count")))
    total = F.sum("count").over(Window.partitionBy("split"))
    return counts.select("value", "split", "count",
                         share_percent(F.col("count"), total).alias("percentage")) \
        .withColumn("text", percent_label("count", "percentage"))


def column_distribution(annotations: DataFrame, column: str = "traffic_light_color") -> DataFrame:
    """Rows per (value, split) with the share of the split's non-null rows."""
    require_columns(annotations, column, "split")
    counts = (annotations.where(F.col(column).isNotNull())
              .groupBy(F.col(column).cast("string").alias("value"), "split")
              .agg(F.count(F.lit(1)).alias("count")))
    total = F.sum("count").over(Window.partitionBy("split"))
    return counts.select("value", "split", "count", share_percent(F.col("count"), total).alias("percentage"))


def category_distribution(annotations: DataFrame) -> DataFrame:
    """Boxes per class and split with share of the split's classed boxes and a label."""
    d = column_distribution(annotations, "category")
    return d.select(F.col("value").alias("category"), "split", "count", "percentage",
                    percent_label("count", "percentage").alias("text"))


def cooccurrence(annotations: DataFrame, col1: str = "category", col2: str = "weather") -> DataFrame:
    """Dense crosstab of two columns over both splits, zero-filled.

    row_percentage divides by all rows with that col1 value (col2 null
    included); share_of_total by rows with both values non-null.  The grid is
    every col1 value with every col2 value, joined to the pair counts."""
    require_columns(annotations, col1, col2)
    a = annotations.select(F.col(col1).cast("string").alias("c1"), F.col(col2).cast("string").alias("c2")) \
        .where(F.col("c1").isNotNull())
    pairs = a.groupBy("c1", "c2").agg(F.count(F.lit(1)).alias("n"))
    both = pairs.where(F.col("c2").isNotNull())
    row_totals = pairs.groupBy("c1").agg(F.sum("n").alias("row_total"))
    grid = (row_totals.withColumn("domain", both.agg(F.collect_set("c2")).scalar())
            .select("c1", "row_total", F.explode("domain").alias("c2"))
            .withColumn("both_total", both.agg(F.sum("n")).scalar()))
    count = F.coalesce("n", F.lit(0)).cast("long")
    return grid.join(both, ["c1", "c2"], "left").select(
        F.col("c1").alias("col1_value"), F.col("c2").alias("col2_value"), count.alias("count"),
        share_percent(count, F.col("row_total")).alias("row_percentage"),
        share_percent(count, F.col("both_total")).alias("share_of_total"))


def category_summary(annotations: DataFrame) -> DataFrame:
    """Rows per class over both splits; the share divides by all rows, so
    placeholders and unclassed boxes pull the column sum under 100."""
    per_class = annotations.groupBy("category").agg(F.count(F.lit(1)).alias("number_of_samples"))
    total = F.sum("number_of_samples").over(Window.partitionBy())
    with_share = per_class.select(
        "category", "number_of_samples",
        F.bround(share_percent(F.col("number_of_samples"), total), 3).alias("percentage_of_samples"))
    return with_share.where(F.col("category").isNotNull()).orderBy(F.desc("number_of_samples"), "category")


def multi_attribute_distribution(annotations: DataFrame, category_column: str = "category",
                                 attribute_col_1: str = "weather", attribute_col_2: str = "timeofday",
                                 split_column: str = "split") -> DataFrame:
    """Share of each (attribute_1, attribute_2) pair within (category, split)."""
    require_columns(annotations, category_column, attribute_col_1, attribute_col_2, split_column)
    rows = annotations.select(
        F.col(category_column).cast("string").alias("category"),
        F.col(split_column).cast("string").alias("split"),
        F.col(attribute_col_1).alias("attribute_1"),
        F.col(attribute_col_2).alias("attribute_2"))
    rows = rows.dropna(subset=["category", "split", "attribute_1", "attribute_2"])
    counts = rows.groupBy("category", "split", "attribute_1", "attribute_2").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("category", "split"))
    return counts.withColumn("percentage", share_percent(F.col("count"), total))


def occlusion_truncation(annotations: DataFrame) -> DataFrame:
    """Share of each (occluded, truncated) combination within class and split."""
    d = multi_attribute_distribution(annotations, "category", "occluded", "truncated", "split")
    return d.select("category", "split", F.col("attribute_1").alias("occluded"),
                    F.col("attribute_2").alias("truncated"), "count", "percentage")


def class_balance_by_split(annotations: DataFrame) -> DataFrame:
    """Each class's count and share in train against val, and val-only classes."""
    d = category_distribution(annotations)
    wide = d.groupBy("category").agg(
        F.sum(F.when(F.col("split") == "train", F.col("count"))).alias("train_count"),
        F.sum(F.when(F.col("split") == "val", F.col("count"))).alias("val_count"),
        F.sum(F.when(F.col("split") == "train", F.col("percentage"))).alias("train_share"),
        F.sum(F.when(F.col("split") == "val", F.col("percentage"))).alias("val_share"))
    wide = wide.fillna(0, subset=["train_count", "val_count"]).fillna(0.0, subset=["train_share", "val_share"])
    return wide.select(
        "category", F.col("train_count").cast("long").alias("train_count"),
        F.col("val_count").cast("long").alias("val_count"), "train_share", "val_share",
        (F.col("val_share") - F.col("train_share")).alias("share_difference"),
        (F.col("train_count") == 0).alias("val_only"))


def top_classes(annotations: DataFrame, split: str = "val", k: int = 10) -> DataFrame:
    """The k most frequent classes of a split, ties by name; rank 1..k.

    The global order runs over at most one row per class."""
    counts = (real_boxes(annotations).where((F.col("split") == split) & F.col("category").isNotNull())
              .groupBy("category").agg(F.count(F.lit(1)).alias("count")))
    top = counts.orderBy(F.desc("count"), "category").limit(k)
    w = Window.orderBy(F.desc("count"), "category")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "category", "count")


def boxes_per_image_stats(label_docs: DataFrame) -> DataFrame:
    """Entries per (split, number of boxes); null and empty labels count 0."""
    boxes = F.coalesce(F.size("labels"), F.lit(0))
    per_entry = label_docs.select("split", F.when(F.col("labels").isNull(), 0).otherwise(boxes)
                                  .cast("int").alias("boxes"))
    return per_entry.groupBy("split", "boxes").agg(F.count(F.lit(1)).alias("images"))


SMALL_AREA = 32 * 32
MEDIUM_AREA = 96 * 96


def box_size_by_class(enriched: DataFrame) -> DataFrame:
    """Width, height and area statistics per class and split, with small,
    medium and large counts (area < 32^2, < 96^2, else).  The median is the
    lower middle value, an exact ``percentile_disc``-style pick."""
    rows = enriched.where(F.col("category").isNotNull() & F.col("width").isNotNull() & F.col("height").isNotNull()) \
        .withColumn("area", F.col("width") * F.col("height"))
    stats = rows.groupBy("category", "split").agg(
        F.count(F.lit(1)).alias("boxes"),
        F.avg("width").alias("mean_width"), F.avg("height").alias("mean_height"),
        F.avg("area").alias("mean_area"), F.min("area").alias("min_area"), F.max("area").alias("max_area"),
        F.count_if(F.col("area") < SMALL_AREA).alias("small"),
        F.count_if((F.col("area") >= SMALL_AREA) & (F.col("area") < MEDIUM_AREA)).alias("medium"),
        F.count_if(F.col("area") >= MEDIUM_AREA).alias("large"))
    medians = lower_median(rows, ["category", "split"], "area", "median_area")
    return stats.join(medians, ["category", "split"]).select(
        "category", "split", "boxes", "mean_width", "mean_height", "mean_area", "min_area", "max_area",
        "median_area", "small", "medium", "large")


def lower_median(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Exact lower median per group: the value at rank ceil(n / 2).

    Ranks come from the range-partitioned running count, so a class holding
    most rows is spread over many tasks instead of one window partition."""
    from boxframe.operators.ranking import running_totals

    ranked = running_totals(rows.select(*keys, value, F.monotonically_increasing_id().alias("_tie")),
                            order=[value, "_tie"], group=keys, rank_col="_r")
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return (ranked.join(sizes, keys)
            .where(F.col("_r") == F.ceil(F.col("_n") / 2))
            .select(*keys, F.col(value).alias(name)))


def box_center_heatmap(enriched: DataFrame, cells: int = 10) -> DataFrame:
    """Boxes per cell of a cells x cells grid of the frame, per class and split;
    centres outside the frame fall into the edge cells."""
    rows = enriched.where(F.col("category").isNotNull() & F.col("center_x_norm").isNotNull()
                          & F.col("center_y_norm").isNotNull())

    def cell(c):
        return F.least(F.greatest(F.floor(F.col(c) * cells), F.lit(0)), F.lit(cells - 1)).cast("int")

    return rows.groupBy("category", "split", cell("center_x_norm").alias("gx"), cell("center_y_norm").alias("gy")) \
        .agg(F.count(F.lit(1)).alias("boxes"))
