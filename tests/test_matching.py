"""Matching, NMS and AP against plain-Python models, on hand-built edge cases
and on the whole odd table."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import models
from boxframe.operators import evaluation as ev
from boxframe.operators.spatial import overlap_pairs
from boxframe.plans import evaluate
from boxframe.plans.common import annotations
from folders import data_dir

PRED_SCHEMA = ("image_id string, line_no bigint, category string, pred_conf double, "
               "bbox_x1 double, bbox_y1 double, bbox_x2 double, bbox_y2 double")
TRUTH_SCHEMA = ("image_id string, entry_id bigint, obj_pos int, category string, "
                "bbox_x1 double, bbox_y1 double, bbox_x2 double, bbox_y2 double")


def _f(box):
    return tuple(None if v is None else float(v) for v in box)


def _frames(spark, preds, truth):
    p = spark.createDataFrame([(i, ln, c, conf, *_f(b)) for i, ln, c, conf, b in preds], PRED_SCHEMA)
    t = spark.createDataFrame([(i, e, o, c, *_f(b)) for i, e, o, c, b in truth], TRUTH_SCHEMA)
    return p, t


def _outcome(df):
    return {(r["image_id"], r["line_no"]): ((r["matched_entry_id"], r["matched_obj_pos"]) if r["tp"] else None)
            for r in df.collect()}


# Hand-worked cases: (name, predictions, truth, file-order result, greedy result).
CASES = [
    ("exact_threshold", [("a", 1, "car", 0.9, (0, 0, 10, 5))], [("a", 1, 0, "car", (0, 0, 10, 10))],
     {("a", 1): (1, 0)}, {("a", 1): (1, 0)}),
    ("no_fallback", [("a", 1, "car", 0.9, (0, 0, 10, 10)), ("a", 2, "car", 0.8, (0, 0, 10, 10))],
     [("a", 1, 0, "car", (0, 0, 10, 10)), ("a", 1, 1, "car", (1, 0, 11, 10))],
     {("a", 1): (1, 0), ("a", 2): None}, {("a", 1): (1, 0), ("a", 2): (1, 1)}),
    ("order_beats_confidence", [("a", 1, "car", 0.3, (0, 0, 10, 10)), ("a", 2, "car", 0.9, (0, 0, 10, 10))],
     [("a", 1, 0, "car", (0, 0, 10, 10))],
     {("a", 1): (1, 0), ("a", 2): None}, {("a", 1): None, ("a", 2): (1, 0)}),
    ("tied_truth", [("a", 1, "car", 0.5, (0, 0, 10, 10))],
     [("a", 1, 1, "car", (0, 0, 10, 10)), ("a", 1, 0, "car", (0, 0, 10, 10))],
     {("a", 1): (1, 0)}, {("a", 1): (1, 0)}),
    ("other_class_and_null_box", [("a", 1, "bus", 0.5, (0, 0, 10, 10)), ("a", 2, "car", 0.5, (0, 0, 10, 10))],
     [("a", 1, 0, "car", (None, 0, 10, 10)), ("a", 1, 1, "car", (0, 0, 10, 10))],
     {("a", 1): None, ("a", 2): (1, 1)}, {("a", 1): None, ("a", 2): (1, 1)}),
    ("zero_area_and_inverted", [("a", 1, "car", 0.5, (1, 1, 1, 1)), ("a", 2, "car", 0.4, (10, 10, 0, 0))],
     [("a", 1, 0, "car", (1, 1, 1, 1)), ("a", 1, 1, "car", (10, 10, 0, 0))],
     {("a", 1): None, ("a", 2): None}, {("a", 1): None, ("a", 2): None}),
    ("touching_edges", [("a", 1, "car", 0.5, (10, 0, 20, 10))], [("a", 1, 0, "car", (0, 0, 10, 10))],
     {("a", 1): None}, {("a", 1): None}),
]


@pytest.mark.parametrize("name,preds,truth,file_order,greedy", CASES, ids=[c[0] for c in CASES])
def test_edge_cases(spark, name, preds, truth, file_order, greedy):
    p, t = _frames(spark, preds, truth)
    assert _outcome(ev.match_predictions(p, t, 0.5)) == file_order
    assert _outcome(ev.match_greedy(p, t, 0.5)) == greedy


def test_iou_examples():
    assert models.iou((0, 0, 10, 10), (5, 0, 15, 10)) == pytest.approx(1 / 3)
    assert models.iou((0, 0, 10, 10), (10, 0, 20, 10)) == 0.0
    assert models.iou((1, 1, 1, 1), (1, 1, 1, 1)) == 0.0


@pytest.mark.parametrize("threshold", [0.0, 0.3, 0.5, 0.7, 0.95])
def test_overlap_pairs_equals_brute_force(spark, threshold):
    rng = random.Random(int(threshold * 100) + 7)
    # Clustered boxes so that many pairs overlap strongly; a few microscopic ones.
    left, right = [], []
    for k in range(300):
        cx, cy = rng.choice([(100, 100), (640, 360), (1000, 500)])
        w = rng.uniform(5, 80) if k % 50 else rng.uniform(1e-13, 3e-13)
        h = rng.uniform(5, 80)
        x = cx + rng.uniform(-20, 20)
        y = cy + rng.uniform(-20, 20)
        (left if k % 2 else right).append((rng.choice(["i", "j"]), k, (x, y, x + w, y + h)))
    lf = spark.createDataFrame([(i, k, *b) for i, k, b in left], "image_id string, a bigint, lx1 double, "
                               "ly1 double, lx2 double, ly2 double")
    rf = spark.createDataFrame([(i, k, *b) for i, k, b in right], "image_id string, b bigint, rx1 double, "
                               "ry1 double, rx2 double, ry2 double")
    got = {(r["a"], r["b"]) for r in overlap_pairs(lf, rf, ["image_id"], threshold).collect()}
    want = set()
    for i, a, ba in left:
        for j, b, bb in right:
            v = models.iou(ba, bb)
            if i == j and v is not None and v >= threshold:
                want.add((a, b))
    assert got == want


def _odd_inputs(spark):
    folder = data_dir("odd")
    preds = evaluate.predictions(spark, folder, "val_best").valid
    truth = ev.truth_boxes(annotations(spark, folder), "val")
    p_rows = [(r["image_id"], r["line_no"], r["category"], r["pred_conf"],
               (r["bbox_x1"], r["bbox_y1"], r["bbox_x2"], r["bbox_y2"])) for r in preds.collect()]
    t_rows = [(r["image_id"], r["entry_id"], r["obj_pos"], r["category"],
               (r["bbox_x1"], r["bbox_y1"], r["bbox_x2"], r["bbox_y2"])) for r in truth.collect()]
    return preds, truth, p_rows, t_rows


def test_whole_table_matchers_equal_models(spark):
    preds, truth, p_rows, t_rows = _odd_inputs(spark)
    file_order = models.match_file_order([(i, ln, c, b) for i, ln, c, _, b in p_rows], t_rows, 0.5)
    assert _outcome(ev.match_predictions(preds, truth, 0.5)) == file_order
    greedy = models.match_greedy(p_rows, t_rows, 0.5)
    got = ev.match_greedy(preds, truth, 0.5)
    assert _outcome(got) == greedy
    # Laws: no box twice, TP + FP = predictions, greedy finds at least as many.
    taken = [v for v in greedy.values() if v]
    assert len(taken) == len(set(taken))
    assert got.count() == preds.count()
    assert len(taken) >= sum(1 for v in file_order.values() if v)


def test_confusion_matching_ignores_class(spark):
    preds, truth, p_rows, t_rows = _odd_inputs(spark)
    t_rows = [r for r in t_rows if r[3] is not None]
    want = models.match_greedy(p_rows, t_rows, 0.5, by_class=False)
    got = ev.match_greedy(preds, truth.where(F.col("category").isNotNull()), 0.5, by_class=False)
    assert _outcome(got) == want


def test_average_precision_equals_model(spark):
    folder = data_dir("odd")
    preds, truth, p_rows, t_rows = _odd_inputs(spark)
    ap = {r["category"]: r for r in evaluate.average_precision(spark, folder).collect()}
    npos = {}
    for r in t_rows:
        if r[3] is not None:
            npos[r[3]] = npos.get(r[3], 0) + 1
    per_threshold = {c: [] for c in npos}
    for t in [0.5 + 0.05 * i for i in range(10)]:
        greedy = models.match_greedy(p_rows, t_rows, round(t, 2))
        for category, n in npos.items():
            rows = sorted((p for p in p_rows if p[2] == category), key=lambda p: (-p[3], p[0], p[1]))
            hits = [1 if greedy[(p[0], p[1])] else 0 for p in rows]
            per_threshold[category].append(models.average_precision_101(hits, n))
    for category, values in per_threshold.items():
        assert ap[category]["ap50"] == pytest.approx(values[0], abs=1e-12), category
        assert ap[category]["ap50_95"] == pytest.approx(sum(values) / len(values), abs=1e-12), category
    assert ap["all"]["ap50"] == pytest.approx(sum(v[0] for v in per_threshold.values()) / len(per_threshold))
    assert set(ap) == set(npos) | {"all"}
