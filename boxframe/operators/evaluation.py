"""Matching predictions to ground truth and scoring them.

Two matchers:

* ``match_predictions`` follows the file-order rule: each prediction's best
  box among all same-class boxes (no fallback), and a box goes to the
  prediction with the lowest line number.  It needs no sequential loop: two
  map-side-combined ``min(struct)`` aggregations over the candidate pairs.
* ``match_greedy`` is the standard confidence-ordered greedy matching in
  which a prediction falls back to the next free box.  It is sequential
  within an image (and class); the candidate pairs are hash-partitioned by
  that group, sorted, and folded by a streaming ``mapInPandas`` whose state
  is only the set of boxes already taken.  Crowded images are matched in
  rounds over the whole cluster instead (``crowds``).

Both only look at pairs with IoU >= t, found by ``overlap_pairs``."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxframe.functions.geometry import box_iou
from boxframe.operators.crowds import match_in_rounds, split_crowded
from boxframe.operators.spatial import overlap_pairs


def truth_boxes(annotations: DataFrame, split: str | None) -> DataFrame:
    """Non-placeholder annotation rows of a split (all splits when None)."""
    t = annotations.where(F.col("obj_pos").isNotNull())
    return t.where(F.col("split") == split) if split is not None else t


def _pred_side(preds: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return preds.select(*extra, "image_id", "category", "line_no", "pred_conf",
                        F.col("bbox_x1").alias("lx1"), F.col("bbox_y1").alias("ly1"),
                        F.col("bbox_x2").alias("lx2"), F.col("bbox_y2").alias("ly2"))


def _truth_side(truth: DataFrame, category_as: str = "category", extra: Sequence[str] = ()) -> DataFrame:
    return truth.select(*extra, "image_id", F.col("category").alias(category_as), "entry_id", "obj_pos",
                        F.col("bbox_x1").alias("rx1"), F.col("bbox_y1").alias("ry1"),
                        F.col("bbox_x2").alias("rx2"), F.col("bbox_y2").alias("ry2"))


def pairwise_iou(preds: DataFrame, truth: DataFrame) -> DataFrame:
    """IoU of every prediction with every truth box of the same image and
    class (the complete product, as published; matching itself only needs the
    pairs above its threshold)."""
    p = _pred_side(preds).alias("p")
    t = _truth_side(truth).alias("t")
    joined = p.join(t, (F.col("p.image_id") == F.col("t.image_id")) & (F.col("p.category") == F.col("t.category")))
    iou = box_iou((F.col("lx1"), F.col("ly1"), F.col("lx2"), F.col("ly2")),
                  (F.col("rx1"), F.col("ry1"), F.col("rx2"), F.col("ry2")))
    return joined.select(F.col("p.image_id").alias("image_id"), "line_no", "entry_id", "obj_pos",
                         F.col("p.category").alias("category"), iou.alias("iou"))


def candidate_pairs(preds: DataFrame, truth: DataFrame, threshold: float, by_class: bool = True,
                    scope: Sequence[str] = ()) -> DataFrame:
    """(scope..., image_id, category, line_no, pred_conf, entry_id, obj_pos,
    truth_category, iou) for pairs with IoU >= threshold; same class only
    when ``by_class``.  ``scope`` columns (such as a run) must be equal too,
    as far as ``truth`` has them; without one, all scopes share its boxes."""
    left, scope = _pred_side(preds, scope), [c for c in scope if c in truth.columns]
    if by_class:
        right = _truth_side(truth, extra=scope)
        pairs = overlap_pairs(left, right, [*scope, "image_id", "category"], threshold)
        return pairs.withColumn("truth_category", F.col("category"))
    right = _truth_side(truth, "truth_category", scope)
    return overlap_pairs(left, right, [*scope, "image_id"], threshold)


def match_predictions(preds: DataFrame, truth: DataFrame, threshold: float = 0.5,
                      scope: Sequence[str] = ()) -> DataFrame:
    """File-order matching: one row per prediction with ``tp`` and, for true
    positives, the matched box and its IoU.

    1. a prediction's best box: highest IoU, ties to the lowest (entry_id, obj_pos);
    2. it counts only at IoU >= threshold;
    3. a box goes to the lowest line_no among predictions that chose it.

    ``scope`` columns (such as a run) separate independent evaluations: a box
    is claimed once per scope.  Boxes and predictions are grouped within their image
    and class, where the join has put them, so pairs aren't shuffled again."""
    scope = list(scope)
    group = [*scope, "image_id", "category"]
    pairs = candidate_pairs(preds, truth, threshold, scope=scope)
    best = pairs.groupBy(*group, "line_no").agg(
        F.min(F.struct((-F.col("iou")).alias("neg_iou"), "entry_id", "obj_pos")).alias("b"))
    best = best.select(*group, "line_no", F.col("b.entry_id").alias("entry_id"),
                       F.col("b.obj_pos").alias("obj_pos"), (-F.col("b.neg_iou")).alias("iou"))
    winners = best.groupBy(*group, "entry_id", "obj_pos").agg(F.min(F.struct("line_no", "iou")).alias("w"))
    winners = winners.select(
        *scope, "image_id", F.col("w.line_no").alias("line_no"),
        F.col("entry_id").alias("matched_entry_id"), F.col("obj_pos").alias("matched_obj_pos"),
        F.col("w.iou").alias("iou"))
    out = preds.select(*scope, "image_id", "line_no", "category", "pred_conf").join(
        winners, [*scope, "image_id", "line_no"], "left")
    return out.select(*scope, "image_id", "line_no", "category", "pred_conf",
                      F.col("matched_entry_id").isNotNull().alias("tp"),
                      "matched_entry_id", "matched_obj_pos", "iou")


def missed_ground_truth(preds: DataFrame, truth: DataFrame, matches: DataFrame,
                        count_unpredicted_images: bool = False, scope: Sequence[str] = ()) -> DataFrame:
    """Classed truth boxes that no prediction matched; by default only in
    images that have at least one prediction (of the same scope)."""
    scope = list(scope)
    t = truth.where(F.col("category").isNotNull()).select(*scope, "entry_id", "obj_pos", "image_id", "category")
    matched = matches.where(F.col("tp")).select(
        *scope, F.col("matched_entry_id").alias("entry_id"), F.col("matched_obj_pos").alias("obj_pos"))
    t = t.join(matched, [*scope, "entry_id", "obj_pos"], "left_anti")
    if not count_unpredicted_images:
        t = t.join(preds.select(*scope, "image_id").distinct(), [*scope, "image_id"], "left_semi")
    return t.select(*scope, "entry_id", "obj_pos", "image_id", "category")


def safe_ratio(num, den):
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def with_scores(counts: DataFrame) -> DataFrame:
    """precision, recall and f1 from tp, fp, fn; each 0 when its denominator is 0."""
    p = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    out = counts.withColumn("precision", p).withColumn("recall", r)
    return out.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                       2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
                          .otherwise(F.lit(0.0)))


def detection_metrics(matches: DataFrame, missed: DataFrame, truth: DataFrame, keys: Sequence[str] = ("category",)) -> DataFrame:
    """TP, FP, FN per key over the union of predicted and classed truth keys,
    zero-filled, with precision, recall and f1."""
    keys = list(keys)
    pred_counts = matches.groupBy(*keys).agg(F.count_if(F.col("tp")).alias("tp"),
                                             F.count_if(~F.col("tp")).alias("fp"))
    miss_counts = missed.groupBy(*keys).agg(F.count(F.lit(1)).alias("fn"))
    universe = (matches.select(*keys).unionByName(truth.where(F.col("category").isNotNull()).select(*keys))
                .distinct())
    counts = (universe.join(pred_counts, keys, "left").join(miss_counts, keys, "left")
              .fillna(0, subset=["tp", "fp", "fn"]))
    counts = counts.select(*keys, *(F.col(c).cast("long").alias(c) for c in ("tp", "fp", "fn")))
    return with_scores(counts)


# ---------------------------------------------------------------- greedy matching

_GREEDY_OUT = T.StructType([
    T.StructField("threshold", T.DoubleType()),
    T.StructField("image_id", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("matched_entry_id", T.LongType()), T.StructField("matched_obj_pos", T.IntegerType()),
    T.StructField("truth_category", T.StringType()), T.StructField("iou", T.DoubleType()),
])


def _greedy_fold(thresholds: Sequence[float]):
    """Fold over candidate pairs sorted by (group, confidence desc, line_no,
    iou desc, entry_id, obj_pos): for each threshold, the first pair of a
    prediction with IoU >= threshold whose box is still free is its match.
    State: the boxes taken in the current group, per threshold."""
    thresholds = list(thresholds)

    def fold(batches):
        group = None
        taken = [set() for _ in thresholds]
        done = [False] * len(thresholds)
        current = None
        for pdf in batches:
            rows = []
            g = pdf["_group"].tolist()
            img = pdf["image_id"].tolist()
            ln = pdf["line_no"].tolist()
            eid = pdf["entry_id"].tolist()
            opos = pdf["obj_pos"].tolist()
            tcat = pdf["truth_category"].tolist()
            iou = pdf["iou"].tolist()
            for i in range(len(g)):
                if g[i] != group:
                    group, current = g[i], None
                    taken = [set() for _ in thresholds]
                pred = (img[i], ln[i])
                if pred != current:
                    current = pred
                    done = [False] * len(thresholds)
                box = (eid[i], opos[i])
                for j, t in enumerate(thresholds):
                    if done[j] or iou[i] < t or box in taken[j]:
                        continue
                    taken[j].add(box)
                    done[j] = True
                    rows.append((t, img[i], ln[i], eid[i], opos[i], tcat[i], iou[i]))
            if rows:
                yield pd.DataFrame(rows, columns=[f.name for f in _GREEDY_OUT.fields])

    return fold


def greedy_matches(preds: DataFrame, truth: DataFrame, thresholds: Sequence[float], by_class: bool = True,
                   folded_pairs: int | None = None) -> DataFrame:
    """Matched pairs of confidence-ordered greedy matching, for several IoU
    thresholds in one pass: (threshold, image_id, line_no, matched box,
    truth_category, iou).  Groups with more than ``folded_pairs`` candidate
    pairs are matched in rounds."""
    return greedy_pairs(candidate_pairs(preds, truth, min(thresholds), by_class), thresholds, by_class, folded_pairs)


def greedy_pairs(pairs: DataFrame, thresholds: Sequence[float], by_class: bool = True,
                 folded_pairs: int | None = None) -> DataFrame:
    """``greedy_matches`` over candidate pairs that are there already."""
    thresholds = sorted(set(map(float, thresholds)))
    group_cols = ["image_id", "category"] if by_class else ["image_id"]
    pairs, crowded_pairs, crowded = split_crowded(pairs, group_cols, folded_pairs)
    group = F.concat_ws("\u0001", *[F.col(c) for c in group_cols])
    staged = pairs.select(group.alias("_group"), "image_id", "line_no", "pred_conf", "entry_id", "obj_pos",
                          "truth_category", "iou")
    staged = (staged.repartition("_group")
              .sortWithinPartitions("_group", F.desc("pred_conf"), "line_no", F.desc("iou"), "entry_id", "obj_pos"))
    folded = staged.mapInPandas(_greedy_fold(thresholds), _GREEDY_OUT)
    if crowded is None:
        return folded
    at = F.explode(F.filter(F.array(*[F.lit(t) for t in thresholds]), lambda t: t <= F.col("iou")))
    rounds = match_in_rounds(crowded_pairs.withColumn("threshold", at))
    return folded.unionByName(rounds.select(
        "threshold", "image_id", "line_no", F.col("entry_id").alias("matched_entry_id"),
        F.col("obj_pos").alias("matched_obj_pos"), "truth_category", "iou"))


def match_greedy(preds: DataFrame, truth: DataFrame, threshold: float = 0.5, by_class: bool = True) -> DataFrame:
    """Confidence-ordered greedy matching: one row per prediction with ``tp``,
    the matched box, its class and the IoU.

    Within each image (and class when ``by_class``), predictions go by
    confidence descending, ties by line_no; each takes the free box of highest
    IoU >= threshold, ties to the lowest (entry_id, obj_pos)."""
    matched = greedy_matches(preds, truth, [threshold], by_class).drop("threshold")
    out = preds.select("image_id", "line_no", "category", "pred_conf").join(matched, ["image_id", "line_no"], "left")
    return out.select("image_id", "line_no", "category", "pred_conf",
                      F.col("matched_entry_id").isNotNull().alias("tp"),
                      "matched_entry_id", "matched_obj_pos", "truth_category", "iou")
