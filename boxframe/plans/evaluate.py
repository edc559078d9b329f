"""Prediction and evaluation jobs over a table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxframe.operators import evaluation as ev
from boxframe.operators.annotations import small_dimension
from boxframe.operators.ranking import running_totals
from boxframe.plans.common import annotations, reused, with_annotations
from boxframe.session import work_dir
from boxframe.sources.predictions import image_id_of, parse_prediction_lines, run_filter, run_of
from boxframe.sources.tables import read_table

DEFAULT_RUN = "val_best"


def predictions(spark: SparkSession, folder: str, run: str | None = None):
    """Parsed predictions (and quarantine) of one run, or of all runs."""
    lines = run_filter(read_table(spark, folder, "prediction_lines"), run)
    parsed = parse_prediction_lines(lines, read_table(spark, folder, "class_names"))
    if run is None:
        return parsed
    return type(parsed)(parsed.valid.where(F.col("run") == run), parsed.quarantine)


def read_yolo_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid detector output line of every run, with pixel corners."""
    return predictions(spark, folder).valid


def prediction_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed detector output lines with their path, line number and reason."""
    return predictions(spark, folder).quarantine


def filter_confidence(spark: SparkSession, folder: str, threshold: float = 0.25) -> DataFrame:
    """Predictions at or above a confidence threshold."""
    p = predictions(spark, folder).valid
    return p.where(F.col("pred_conf") >= threshold).select(
        "run", "image_id", "line_no", "category", "bbox_x1", "bbox_y1", "bbox_x2", "bbox_y2", "pred_conf")


def decode_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Each predicted class index with its name (or Unknown) and prediction count."""
    p = predictions(spark, folder).valid
    return p.groupBy("category_id", "category").agg(F.count(F.lit(1)).alias("predictions"))


def _inputs(spark, folder, run, split):
    preds = reused(predictions(spark, folder, run).valid)
    truth = ev.truth_boxes(annotations(spark, folder), split)
    return preds, truth


def pairwise_iou(spark: SparkSession, folder: str, run: str = DEFAULT_RUN, split: str = "val") -> DataFrame:
    """IoU of every prediction with every same-image, same-class truth box."""
    preds, truth = _inputs(spark, folder, run, split)
    return ev.pairwise_iou(preds, truth)


def match_predictions(spark: SparkSession, folder: str, run: str = DEFAULT_RUN, split: str = "val",
                      threshold: float = 0.5) -> DataFrame:
    """True and false positives by the file-order rule."""
    preds, truth = _inputs(spark, folder, run, split)
    return ev.match_predictions(preds, truth, threshold)


def missed_ground_truth(spark: SparkSession, folder: str, run: str = DEFAULT_RUN, split: str = "val",
                        threshold: float = 0.5, count_unpredicted_images: bool = False) -> DataFrame:
    """Truth boxes no prediction matched."""
    preds, truth = _inputs(spark, folder, run, split)
    matches = ev.match_predictions(preds, truth, threshold)
    return ev.missed_ground_truth(preds, truth, matches, count_unpredicted_images)


def evaluation_tables(preds: DataFrame, truth: DataFrame, threshold: float = 0.5,
                      count_unpredicted_images: bool = False):
    matches = ev.match_predictions(preds, truth, threshold)
    missed = ev.missed_ground_truth(preds, truth, matches, count_unpredicted_images)
    metrics = ev.detection_metrics(matches, missed, truth)
    return matches, missed, metrics


def evaluate_detections(spark: SparkSession, folder: str, run: str = DEFAULT_RUN, split: str = "val",
                        threshold: float = 0.5, count_unpredicted_images: bool = False,
                        output: str | None = None) -> DataFrame:
    """Whole evaluation job: quarantine bad lines, match, and write the
    per-prediction outcomes and the per-class metrics under ``output``.

    The outcomes are written once and the metrics are computed from the
    written table, so the match is not recomputed and lineage is cut."""
    if output is None:
        output = work_dir(spark, "evaluate_detections")
    parsed = predictions(spark, folder, run)
    parsed.quarantine.write.mode("overwrite").parquet(os.path.join(output, "quarantine"))
    preds = parsed.valid
    truth = ev.truth_boxes(annotations(spark, folder), split)
    matches = ev.match_predictions(preds, truth, threshold)
    matches.write.mode("overwrite").parquet(os.path.join(output, "outcomes"))
    matches = spark.read.parquet(os.path.join(output, "outcomes"))
    missed = ev.missed_ground_truth(preds, truth, matches, count_unpredicted_images)
    metrics = ev.detection_metrics(matches, missed, truth)
    metrics.write.mode("overwrite").parquet(os.path.join(output, "metrics"))
    return spark.read.parquet(os.path.join(output, "metrics")).select(
        "category", "tp", "fp", "fn", "precision", "recall", "f1")


def compare_runs(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Per-class metrics of every run, each against its split (train runs
    against train, others against val), side by side.

    All runs are matched in one job: the run is a scope column of the match,
    so each run claims truth boxes independently, and its split is derived
    from its name."""
    out = work_dir(spark, "compare_runs")
    parsed_dir, matches_dir = os.path.join(out, "predictions"), os.path.join(out, "matches")
    # The match reads the parsed predictions twice; they are written once to the
    # shared work folder and scanned from there.
    split = F.when(F.col("run").startswith("train"), "train").otherwise("val")
    predictions(spark, folder).valid.select(
        "run", split.alias("split"), "image_id", "line_no", "category", "bbox_x1", "bbox_y1", "bbox_x2", "bbox_y2", "pred_conf") \
        .write.mode("overwrite").parquet(parsed_dir)
    preds = spark.read.parquet(parsed_dir)
    ann = ev.truth_boxes(annotations(spark, folder), None)
    # A run counts even if none of its lines is valid.
    runs = (read_table(spark, folder, "prediction_lines").select(run_of(F.col("path")).alias("run")).distinct()
            .withColumn("split", split))
    # Matching shares the truth among runs.  The misses need a row for each run
    # evaluated against a split; the run list is derived from the data and
    # broadcast only after its size is checked.
    truth = ann.join(small_dimension(runs), "split")
    # The misses, the counts and the class list all read the outcomes, one for each prediction.
    ev.match_predictions(preds, ann, threshold, scope=["run", "split"]).select(
        "run", "image_id", "category", "tp", "matched_entry_id", "matched_obj_pos").write.mode("overwrite").parquet(matches_dir)
    matches = spark.read.parquet(matches_dir)
    missed = ev.missed_ground_truth(matches, truth, matches, False, scope=["run"])
    metrics = ev.detection_metrics(matches, missed, truth, keys=("run", "category"))
    return metrics.select("run", "category", "tp", "fp", "fn", "precision", "recall", "f1")


def metrics_by_condition(spark: SparkSession, folder: str, run: str = DEFAULT_RUN, split: str = "val",
                         threshold: float = 0.5) -> DataFrame:
    """Precision and recall per (weather, timeofday) of the image."""
    preds, truth = _inputs(spark, folder, run, split)
    matches, missed, _ = evaluation_tables(preds, truth, threshold)
    # Every label entry counts here, also one whose labels are empty.
    docs = read_table(spark, folder, "label_docs").where(F.col("split") == split)
    first = docs.groupBy(F.col("name").alias("image_id")).agg(
        F.min(F.struct("entry_id", F.col("attributes.weather").alias("weather"),
                       F.col("attributes.timeofday").alias("timeofday"))).alias("e")).select(
        "image_id", F.col("e.weather").alias("weather"), F.col("e.timeofday").alias("timeofday"))
    m = matches.join(first, "image_id", "left").groupBy("weather", "timeofday").agg(
        F.count_if(F.col("tp")).alias("tp"), F.count_if(~F.col("tp")).alias("fp"))
    f = missed.join(first, "image_id", "left").groupBy("weather", "timeofday").agg(F.count(F.lit(1)).alias("fn"))
    # Null weather or time of day is a group of its own, so join null-safely.
    counts = m.alias("m").join(f.alias("f"), F.col("m.weather").eqNullSafe(F.col("f.weather"))
                               & F.col("m.timeofday").eqNullSafe(F.col("f.timeofday")), "full_outer").select(
        F.coalesce("m.weather", "f.weather").alias("weather"),
        F.coalesce("m.timeofday", "f.timeofday").alias("timeofday"), "tp", "fp", "fn")
    counts = counts.fillna(0, subset=["tp", "fp", "fn"]).select(
        "weather", "timeofday", *(F.col(c).cast("long").alias(c) for c in ("tp", "fp", "fn")))
    return ev.with_scores(counts).drop("f1")


def per_image_errors(spark: SparkSession, folder: str, run: str = DEFAULT_RUN, split: str = "val",
                     threshold: float = 0.5) -> DataFrame:
    """Per image TP, FP, misses and truth boxes, to find the worst images."""
    preds, truth = _inputs(spark, folder, run, split)
    matches, missed, _ = evaluation_tables(preds, truth, threshold, count_unpredicted_images=True)
    m = matches.groupBy("image_id").agg(F.count_if(F.col("tp")).alias("tp"), F.count_if(~F.col("tp")).alias("fp"))
    classed = truth.where(F.col("category").isNotNull())
    f = missed.groupBy("image_id").agg(F.count(F.lit(1)).alias("fn"))
    t = classed.groupBy("image_id").agg(F.count(F.lit(1)).alias("truth_boxes"))
    out = m.join(f, "image_id", "full_outer").join(t, "image_id", "full_outer")
    return out.fillna(0, subset=["tp", "fp", "fn", "truth_boxes"]).select(
        "image_id", *(F.col(c).cast("long").alias(c) for c in ("tp", "fp", "fn", "truth_boxes")))


def match_by_confidence(spark: SparkSession, folder: str, run: str = DEFAULT_RUN, split: str = "val",
                        threshold: float = 0.5) -> DataFrame:
    """Standard greedy matching by falling confidence."""
    preds, truth = _inputs(spark, folder, run, split)
    return ev.match_greedy(preds, truth, threshold).drop("truth_category")


def confusion_matrix(spark: SparkSession, folder: str, run: str = DEFAULT_RUN, split: str = "val",
                     threshold: float = 0.5) -> DataFrame:
    """True against predicted class, with a background class."""
    preds, truth = _inputs(spark, folder, run, split)
    truth = truth.where(F.col("category").isNotNull())
    matched = ev.match_greedy(preds, truth, threshold, by_class=False)
    pred_rows = matched.select(F.coalesce("truth_category", F.lit("background")).alias("true_class"),
                               F.col("category").alias("predicted_class"))
    taken = matched.where(F.col("tp")).select(F.col("matched_entry_id").alias("entry_id"),
                                              F.col("matched_obj_pos").alias("obj_pos"))
    unmatched_truth = (truth.join(preds.select("image_id").distinct(), "image_id", "left_semi")
                       .join(taken, ["entry_id", "obj_pos"], "left_anti")
                       .select(F.col("category").alias("true_class"), F.lit("background").alias("predicted_class")))
    return pred_rows.unionByName(unmatched_truth).groupBy("true_class", "predicted_class").agg(
        F.count(F.lit(1)).alias("count"))


def _curve(preds: DataFrame, truth: DataFrame, thresholds) -> DataFrame:
    """Running precision and recall per (threshold, category) by falling confidence."""
    matched = ev.greedy_matches(preds, truth, thresholds).select("threshold", "image_id", "line_no",
                                                                  F.lit(1).alias("_hit"))
    ts = F.array(*[F.lit(float(t)) for t in sorted(set(thresholds))])
    rows = preds.select("image_id", "line_no", "category", "pred_conf", F.explode(ts).alias("threshold"))
    rows = rows.join(matched, ["threshold", "image_id", "line_no"], "left").withColumn(
        "tp", F.coalesce(F.col("_hit"), F.lit(0))).drop("_hit")
    ranked = running_totals(rows, order=[F.desc("pred_conf"), "image_id", "line_no"],
                            group=["threshold", "category"], sums=["tp"], rank_col="rank")
    npos = truth.groupBy("category").agg(F.count(F.lit(1)).alias("npos"))
    ranked = ranked.join(npos, "category", "left").fillna(0, subset=["npos"])
    cum_tp = F.col("cum_tp").cast("long")
    return ranked.select(
        "threshold", "category", "rank", "image_id", "line_no", "pred_conf",
        cum_tp.alias("cum_tp"), (F.col("rank") - cum_tp).alias("cum_fp"),
        (cum_tp / F.col("rank")).alias("precision"),
        F.when(F.col("npos") > 0, cum_tp / F.col("npos")).alias("recall"),
        "npos")


def precision_recall_curve(spark: SparkSession, folder: str, run: str = DEFAULT_RUN, split: str = "val",
                           threshold: float = 0.5) -> DataFrame:
    """Running precision and recall per class as the confidence threshold falls."""
    preds, truth = _inputs(spark, folder, run, split)
    c = _curve(preds, truth, [threshold])
    return c.select("category", "rank", "image_id", "line_no", "pred_conf", "cum_tp", "cum_fp", "precision", "recall")


IOU_THRESHOLDS = [0.5 + 0.05 * i for i in range(10)]
RECALL_POINTS = 101


def average_precision(spark: SparkSession, folder: str, run: str = DEFAULT_RUN, split: str = "val") -> DataFrame:
    """101-point interpolated AP per class at IoU 0.5 and averaged over 0.50:0.95,
    with an ``all`` row: the sum of the truth boxes and the class means."""
    per_class = precision_by_class(*_inputs(spark, folder, run, split))
    overall = per_class.agg(F.lit("all").alias("category"), F.coalesce(F.sum("npos"), F.lit(0)).alias("npos"),
                            F.avg("ap50").alias("ap50"), F.avg("ap50_95").alias("ap50_95"))
    return per_class.unionByName(overall)


def precision_by_class(preds: DataFrame, truth: DataFrame) -> DataFrame:
    """(category, npos, ap50, ap50_95) of every class with truth boxes.

    Within a class and threshold, a false positive never has a higher
    precision than the true positive before it at the same cumulative count,
    so the best precision at each recall point is reached at true positives.
    A true positive's precision is c / k: k its rank among the class's
    predictions by falling confidence (the same for every threshold) and c
    its rank among the threshold's true positives.  Both are distributed row
    numbers.  Recall point i is reached when 100 * c >= i * npos (an exact
    integer test); the interpolated precision is a suffix max over at most
    101 points."""
    from boxframe.operators.ranking import global_row_number

    thresholds = [round(t, 2) for t in IOU_THRESHOLDS]
    npos = truth.where(F.col("category").isNotNull()).groupBy("category").agg(F.count(F.lit(1)).alias("npos"))
    ranked = global_row_number(preds.select("image_id", "line_no", "category", "pred_conf"),
                               order=[F.desc("pred_conf"), "image_id", "line_no"], name="k", group=["category"])
    hits = ev.greedy_matches(preds, truth, thresholds).select("threshold", "image_id", "line_no")
    tp = hits.join(ranked, ["image_id", "line_no"]).select("threshold", "category", "k")
    tp = global_row_number(tp, order=["k"], name="c", group=["threshold", "category"])
    tp = tp.join(npos, "category")
    reach = F.floor(F.col("c") * (RECALL_POINTS - 1) / F.col("npos")).cast("int")
    best = tp.groupBy("threshold", "category", reach.alias("i")).agg(F.max(F.col("c") / F.col("k")).alias("p"))
    suffix = Window.partitionBy("threshold", "category").orderBy(F.desc("i")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    best = best.withColumn("interp", F.max("p").over(suffix))
    # interp at point i is the interp of the smallest reached index >= i; sum
    # it as interp(i_k) * (i_k - i_{k-1}) over consecutive reached indices.
    prev = Window.partitionBy("threshold", "category").orderBy("i")
    best = best.withColumn("span", F.col("i") - F.coalesce(F.lag("i").over(prev), F.lit(-1)))
    ap = best.groupBy("threshold", "category").agg(
        (F.sum(F.col("interp") * F.col("span")) / RECALL_POINTS).alias("ap"))
    grid = npos.select("category", "npos", F.explode(F.array(*[F.lit(float(t)) for t in thresholds]))
                       .alias("threshold"))
    per = grid.join(ap, ["threshold", "category"], "left").fillna(0.0, subset=["ap"])
    per_class = per.groupBy("category", "npos").agg(
        F.max(F.when(F.col("threshold") == thresholds[0], F.col("ap"))).alias("ap50"),
        F.avg("ap").alias("ap50_95"))
    return per_class.select("category", F.col("npos").cast("long").alias("npos"), "ap50", "ap50_95")


def classification_report(spark: SparkSession, folder: str, run: str = DEFAULT_RUN, split: str = "val",
                          threshold: float = 0.5, k: int = 10) -> DataFrame:
    """Precision, recall, F1 and support of the k most frequent classes, plus
    micro, macro and weighted averages."""
    from boxframe.operators.distributions import top_classes

    preds, truth = _inputs(spark, folder, run, split)
    ann = annotations(spark, folder)
    top = top_classes(ann, split, k).select("category")
    matched = ev.match_greedy(preds, truth, threshold)
    counts = matched.groupBy("category").agg(F.count_if(F.col("tp")).alias("tp"),
                                             F.count_if(~F.col("tp")).alias("fp"))
    support = truth.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("support"))
    per = (top.join(counts, "category", "left").join(support, "category", "left")
           .fillna(0, subset=["tp", "fp", "support"]))
    per = per.withColumn("fn", F.col("support") - F.col("tp"))
    scored = ev.with_scores(per.select("category", *(F.col(c).cast("long").alias(c)
                                                     for c in ("tp", "fp", "fn", "support"))))
    micro = ev.with_scores(scored.agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"),
                                      F.sum("support").alias("support"))).select(
        F.lit("micro avg").alias("category"), "precision", "recall", "f1", "support")
    macro = scored.agg(F.lit("macro avg").alias("category"), F.avg("precision").alias("precision"),
                       F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), F.sum("support").alias("support"))
    sw = F.sum("support")
    weighted = scored.agg(
        F.lit("weighted avg").alias("category"),
        F.when(sw > 0, F.sum(F.col("precision") * F.col("support")) / sw).otherwise(0.0).alias("precision"),
        F.when(sw > 0, F.sum(F.col("recall") * F.col("support")) / sw).otherwise(0.0).alias("recall"),
        F.when(sw > 0, F.sum(F.col("f1") * F.col("support")) / sw).otherwise(0.0).alias("f1"),
        sw.alias("support"))
    cols = ["category", "precision", "recall", "f1", "support"]
    return scored.select(*cols).unionByName(micro.select(*cols)).unionByName(macro.select(*cols)) \
        .unionByName(weighted.select(*cols)).withColumn("support", F.col("support").cast("long"))



def approx_confidence_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction count and approximate confidence deciles per run and class."""
    from boxframe.operators.approx import approx_confidence_quantiles as deciles

    return deciles(predictions(spark, folder).valid)


def attach_predictions(spark: SparkSession, folder: str, run: str = DEFAULT_RUN, split: str = "val") -> DataFrame:
    """Each val image's truth boxes and predictions as one nested row."""
    from boxframe.operators.detections import attach_predictions as attach

    return attach(annotations(spark, folder), predictions(spark, folder, run).valid, split)


def suppress_overlaps(spark: SparkSession, folder: str, run: str = DEFAULT_RUN, iou: float = 0.7) -> DataFrame:
    """Greedy non-maximum suppression of one run's detections."""
    from boxframe.operators.detections import suppress_overlaps as nms

    kept = nms(reused(predictions(spark, folder, run).valid), iou)
    return kept.select("run", "image_id", "line_no", "category_id", "bbox_x1", "bbox_y1", "bbox_x2", "bbox_y2",
                       "pred_conf")



def prediction_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, images whose split has a label entry but no prediction file
    (kind no_predictions) and prediction files for images without an entry
    in the run's split (kind no_entry).  Train runs cover train, the others
    val.  Both sides are anti joins on (run, image)."""
    lines = read_table(spark, folder, "prediction_lines").select(
        run_of(F.col("path")).alias("run"), image_id_of(F.col("path")).alias("image_id")).distinct()
    lines = lines.withColumn("split", F.when(F.col("run").startswith("train"), "train").otherwise("val"))
    runs = lines.select("run", "split").distinct()
    docs = read_table(spark, folder, "label_docs").select("split", F.col("name").alias("image_id")).distinct()
    expected = docs.join(small_dimension(runs), "split")
    no_predictions = expected.join(lines, ["run", "image_id"], "left_anti").select(
        "run", F.lit("no_predictions").alias("kind"), "image_id")
    no_entry = lines.join(docs, ["split", "image_id"], "left_anti").select(
        "run", F.lit("no_entry").alias("kind"), "image_id")
    return no_predictions.unionByName(no_entry)


# ---------------------------------------------------------------- DuckDB check SQL

# Valid prediction lines of every run, parsed as the reader does.
PREDICTIONS_SQL = r"""
SELECT regexp_extract(path, 'detect/(.*)/labels', 1) AS run,
       regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.txt$', '.jpg') AS image_id,
       line_no, CAST(trunc(v[1]) AS INTEGER) AS category_id, coalesce(c.name, 'Unknown') AS category,
       v[2] AS norm_cx, v[3] AS norm_cy, v[4] AS norm_w, v[5] AS norm_h,
       v[2] * 1280 - (v[4] * 1280) / 2 AS bbox_x1, v[3] * 720 - (v[5] * 720) / 2 AS bbox_y1,
       v[2] * 1280 + (v[4] * 1280) / 2 AS bbox_x2, v[3] * 720 + (v[5] * 720) / 2 AS bbox_y2,
       v[6] AS pred_conf
FROM (
  SELECT path, line_no, list_transform(parts, lambda x: TRY_CAST(x AS DOUBLE)) AS v
  FROM (SELECT path, line_no, regexp_split_to_array(t, '\s+') AS parts
        FROM (SELECT path, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM prediction_lines)
        WHERE t <> '')
  WHERE len(parts) = 6
) ok
LEFT JOIN class_names c ON c.class_id = CAST(trunc(v[1]) AS INTEGER)
WHERE list_bool_and(list_transform(v, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
"""

READ_YOLO_PREDICTIONS_SQL = PREDICTIONS_SQL


def _match_ctes(run: str = DEFAULT_RUN, split: str = "val", threshold: float = 0.5) -> str:
    return with_annotations(f"""
, preds AS (SELECT * FROM ({PREDICTIONS_SQL}) WHERE run = '{run}'),
  truth AS (SELECT * FROM ann WHERE split = '{split}' AND obj_pos IS NOT NULL),
  pairs AS (
    SELECT p.image_id, p.line_no, t.entry_id, t.obj_pos,
      CASE WHEN p.bbox_x1 IS NULL OR t.bbox_x1 IS NULL OR t.bbox_y1 IS NULL OR t.bbox_x2 IS NULL
                OR t.bbox_y2 IS NULL THEN NULL
           WHEN (p.bbox_x2 - p.bbox_x1) * (p.bbox_y2 - p.bbox_y1) + (t.bbox_x2 - t.bbox_x1) * (t.bbox_y2 - t.bbox_y1)
                - greatest(least(p.bbox_x2, t.bbox_x2) - greatest(p.bbox_x1, t.bbox_x1), 0)
                  * greatest(least(p.bbox_y2, t.bbox_y2) - greatest(p.bbox_y1, t.bbox_y1), 0) > 0
           THEN greatest(least(p.bbox_x2, t.bbox_x2) - greatest(p.bbox_x1, t.bbox_x1), 0)
                * greatest(least(p.bbox_y2, t.bbox_y2) - greatest(p.bbox_y1, t.bbox_y1), 0)
                / ((p.bbox_x2 - p.bbox_x1) * (p.bbox_y2 - p.bbox_y1) + (t.bbox_x2 - t.bbox_x1) * (t.bbox_y2 - t.bbox_y1)
                   - greatest(least(p.bbox_x2, t.bbox_x2) - greatest(p.bbox_x1, t.bbox_x1), 0)
                     * greatest(least(p.bbox_y2, t.bbox_y2) - greatest(p.bbox_y1, t.bbox_y1), 0))
           ELSE 0.0 END AS iou
    FROM preds p JOIN truth t ON p.image_id = t.image_id AND p.category = t.category),
  best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY image_id, line_no
                                                       ORDER BY iou DESC, entry_id, obj_pos) AS r
                          FROM pairs WHERE iou IS NOT NULL) WHERE r = 1 AND iou >= {threshold}),
  win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entry_id, obj_pos ORDER BY line_no) AS r2
                         FROM best) WHERE r2 = 1),
  matches AS (
    SELECT p.image_id, p.line_no, p.category, p.pred_conf, w.entry_id IS NOT NULL AS tp,
           w.entry_id AS matched_entry_id, w.obj_pos AS matched_obj_pos, w.iou
    FROM preds p LEFT JOIN win w ON p.image_id = w.image_id AND p.line_no = w.line_no),
  missed AS (
    SELECT t.entry_id, t.obj_pos, t.image_id, t.category FROM truth t
    WHERE t.category IS NOT NULL AND t.image_id IN (SELECT image_id FROM preds)
      AND NOT EXISTS (SELECT 1 FROM matches m WHERE m.tp AND m.matched_entry_id = t.entry_id
                      AND m.matched_obj_pos = t.obj_pos))
""")


MATCH_PREDICTIONS_SQL = _match_ctes() + "SELECT * FROM matches"

MISSED_GROUND_TRUTH_SQL = _match_ctes() + "SELECT * FROM missed"

EVALUATE_DETECTIONS_SQL = _match_ctes() + """
, u AS (SELECT category FROM matches UNION SELECT category FROM truth WHERE category IS NOT NULL),
  c AS (SELECT u.category,
               (SELECT count(*) FROM matches m WHERE m.category = u.category AND m.tp) AS tp,
               (SELECT count(*) FROM matches m WHERE m.category = u.category AND NOT m.tp) AS fp,
               (SELECT count(*) FROM missed f WHERE f.category = u.category) AS fn
        FROM u)
SELECT category, tp, fp, fn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN tp > 0 THEN 2 * (tp / (tp + fp)) * (tp / (tp + fn)) / ((tp / (tp + fp)) + (tp / (tp + fn)))
            ELSE 0.0 END AS f1
FROM c"""

DECODE_CATEGORIES_SQL = f"""
SELECT category_id, category, count(*) AS predictions FROM ({PREDICTIONS_SQL}) GROUP BY ALL"""

FILTER_CONFIDENCE_SQL = f"""
SELECT run, image_id, line_no, category, bbox_x1, bbox_y1, bbox_x2, bbox_y2, pred_conf
FROM ({PREDICTIONS_SQL}) WHERE pred_conf >= 0.25"""

PAIRWISE_IOU_SQL = _match_ctes() + """
SELECT p.image_id, p.line_no, p.entry_id, p.obj_pos, t.category, p.iou
FROM pairs p JOIN truth t ON t.entry_id = p.entry_id AND t.obj_pos = p.obj_pos"""

PER_IMAGE_ERRORS_SQL = _match_ctes().replace(
    "AND t.image_id IN (SELECT image_id FROM preds)", "") + """
, ids AS (SELECT image_id FROM preds UNION SELECT image_id FROM truth WHERE category IS NOT NULL)
SELECT i.image_id,
       (SELECT count(*) FROM matches m WHERE m.image_id = i.image_id AND m.tp) AS tp,
       (SELECT count(*) FROM matches m WHERE m.image_id = i.image_id AND NOT m.tp) AS fp,
       (SELECT count(*) FROM missed f WHERE f.image_id = i.image_id) AS fn,
       (SELECT count(*) FROM truth t WHERE t.image_id = i.image_id AND t.category IS NOT NULL) AS truth_boxes
FROM ids i"""

METRICS_BY_CONDITION_SQL = _match_ctes() + """
, firsts AS (SELECT name AS image_id, arg_min(attributes.weather, entry_id) AS weather,
                    arg_min(attributes.timeofday, entry_id) AS timeofday
             FROM label_docs WHERE split = 'val' GROUP BY name),
  rows AS (SELECT f.weather, f.timeofday, CASE WHEN m.tp THEN 1 ELSE 0 END AS tp,
                  CASE WHEN m.tp THEN 0 ELSE 1 END AS fp, 0 AS fn
           FROM matches m LEFT JOIN firsts f ON f.image_id = m.image_id
           UNION ALL
           SELECT f.weather, f.timeofday, 0, 0, 1 FROM missed x LEFT JOIN firsts f ON f.image_id = x.image_id),
  c AS (SELECT weather, timeofday, sum(tp) AS tp, sum(fp) AS fp, sum(fn) AS fn FROM rows GROUP BY ALL)
SELECT weather, timeofday, tp, fp, fn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
FROM c"""

COMPARE_RUNS_SQL = with_annotations(f"""
, preds AS (SELECT *, CASE WHEN starts_with(run, 'train') THEN 'train' ELSE 'val' END AS split
            FROM ({PREDICTIONS_SQL})),
  runs AS (SELECT DISTINCT run, split FROM preds),
  truth AS (SELECT r.run, a.* FROM ann a JOIN runs r ON r.split = a.split WHERE a.obj_pos IS NOT NULL),
  pairs AS (
    SELECT p.run, p.image_id, p.line_no, t.entry_id, t.obj_pos,
      CASE WHEN p.bbox_x1 IS NULL OR t.bbox_x1 IS NULL OR t.bbox_y1 IS NULL OR t.bbox_x2 IS NULL
                OR t.bbox_y2 IS NULL THEN NULL
           WHEN (p.bbox_x2 - p.bbox_x1) * (p.bbox_y2 - p.bbox_y1) + (t.bbox_x2 - t.bbox_x1) * (t.bbox_y2 - t.bbox_y1)
                - greatest(least(p.bbox_x2, t.bbox_x2) - greatest(p.bbox_x1, t.bbox_x1), 0)
                  * greatest(least(p.bbox_y2, t.bbox_y2) - greatest(p.bbox_y1, t.bbox_y1), 0) > 0
           THEN greatest(least(p.bbox_x2, t.bbox_x2) - greatest(p.bbox_x1, t.bbox_x1), 0)
                * greatest(least(p.bbox_y2, t.bbox_y2) - greatest(p.bbox_y1, t.bbox_y1), 0)
                / ((p.bbox_x2 - p.bbox_x1) * (p.bbox_y2 - p.bbox_y1) + (t.bbox_x2 - t.bbox_x1) * (t.bbox_y2 - t.bbox_y1)
                   - greatest(least(p.bbox_x2, t.bbox_x2) - greatest(p.bbox_x1, t.bbox_x1), 0)
                     * greatest(least(p.bbox_y2, t.bbox_y2) - greatest(p.bbox_y1, t.bbox_y1), 0))
           ELSE 0.0 END AS iou
    FROM preds p JOIN truth t ON p.run = t.run AND p.image_id = t.image_id AND p.category = t.category),
  best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run, image_id, line_no
                                                       ORDER BY iou DESC, entry_id, obj_pos) AS r
                          FROM pairs WHERE iou IS NOT NULL) WHERE r = 1 AND iou >= 0.5),
  win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run, entry_id, obj_pos ORDER BY line_no) AS r2
                         FROM best) WHERE r2 = 1),
  matches AS (SELECT p.run, p.category, w.entry_id IS NOT NULL AS tp
              FROM preds p LEFT JOIN win w ON p.run = w.run AND p.image_id = w.image_id AND p.line_no = w.line_no),
  missed AS (SELECT t.run, t.category FROM truth t
             WHERE t.category IS NOT NULL
               AND EXISTS (SELECT 1 FROM preds p WHERE p.run = t.run AND p.image_id = t.image_id)
               AND NOT EXISTS (SELECT 1 FROM win w WHERE w.run = t.run AND w.entry_id = t.entry_id
                               AND w.obj_pos = t.obj_pos)),
  u AS (SELECT run, category FROM matches UNION SELECT run, category FROM truth WHERE category IS NOT NULL),
  c AS (SELECT u.run, u.category,
               (SELECT count(*) FROM matches m WHERE m.run = u.run AND m.category = u.category AND m.tp) AS tp,
               (SELECT count(*) FROM matches m WHERE m.run = u.run AND m.category = u.category AND NOT m.tp) AS fp,
               (SELECT count(*) FROM missed f WHERE f.run = u.run AND f.category = u.category) AS fn
        FROM u)
SELECT run, category, tp, fp, fn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN tp > 0 THEN 2 * (tp / (tp + fp)) * (tp / (tp + fn)) / ((tp / (tp + fp)) + (tp / (tp + fn)))
            ELSE 0.0 END AS f1
FROM c""")

PREDICTION_COVERAGE_SQL = r"""
WITH files AS (SELECT DISTINCT regexp_extract(path, 'detect/(.*)/labels', 1) AS run,
                      regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.txt$', '.jpg') AS image_id
               FROM prediction_lines),
  f AS (SELECT *, CASE WHEN starts_with(run, 'train') THEN 'train' ELSE 'val' END AS split FROM files),
  runs AS (SELECT DISTINCT run, split FROM f),
  docs AS (SELECT DISTINCT split, name AS image_id FROM label_docs)
SELECT r.run, 'no_predictions' AS kind, d.image_id FROM docs d JOIN runs r ON r.split = d.split
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.run = r.run AND f.image_id = d.image_id)
UNION ALL
SELECT f.run, 'no_entry', f.image_id FROM f
WHERE NOT EXISTS (SELECT 1 FROM docs d WHERE d.split = f.split AND d.image_id = f.image_id)"""
