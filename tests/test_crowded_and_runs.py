"""Crowded images in rounds, and the comparison of detector runs, against plain Python and their own laws."""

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

PREDS = "image_id string, line_no bigint, category string, pred_conf double, bbox_x1 double, bbox_y1 double, bbox_x2 double, bbox_y2 double"
TRUTH = "entry_id bigint, obj_pos int, image_id string, category string, bbox_x1 double, bbox_y1 double, bbox_x2 double, bbox_y2 double"


def _boxes(rng: random.Random, n: int) -> list[tuple[float, ...]]:
    """Boxes that overlap a lot, some of them equal."""
    made = []
    for _ in range(n):
        x, y = rng.randrange(0, 40, 2), rng.randrange(0, 20, 2)
        made.append((float(x), float(y), float(x + rng.choice((10, 12, 20))), float(y + rng.choice((10, 14)))))
    return made


@pytest.fixture(scope="module")
def crowd(spark):
    # Made up for the test: one image with nearly all boxes, equal confidences, and a small image.
    rng = random.Random(4)
    preds = [("a" if i < 130 else "b", i, rng.choice(("car", "bus")), rng.randrange(20) / 20, *box) for i, box in enumerate(_boxes(rng, 150))]
    truth = [(1 if i < 60 else 2, i, "a" if i < 60 else "b", rng.choice(("car", "bus")), *box) for i, box in enumerate(_boxes(rng, 70))]
    return preds, truth, spark.createDataFrame(preds, PREDS), spark.createDataFrame(truth, TRUTH)


@pytest.mark.parametrize("by_class", [True, False])
def test_rounds_match_as_one_by_one(crowd, by_class):
    _, _, preds, truth = crowd
    ways = [{tuple(r) for r in ev.greedy_matches(preds, truth, [0.5, 0.75], by_class, folded_pairs=most).collect()}
            for most in (1_000_000, 40, 0)]
    assert ways[0] == ways[1] == ways[2] and len(ways[0]) > 30


@pytest.mark.parametrize("threshold", [0.1, 0.5, 0.7, 1.0])
def test_boxes_joined_by_place_equal_those_joined_by_image(crowd, threshold):
    _, _, preds, truth = crowd
    corners = ("x1", "y1", "x2", "y2")
    left = preds.select("image_id", "line_no", *[F.col(f"bbox_{c}").alias(f"l{c}") for c in corners])
    right = truth.select("image_id", "obj_pos", *[F.col(f"bbox_{c}").alias(f"r{c}") for c in corners])
    ways = [sorted(map(tuple, overlap_pairs(left, right, ["image_id"], threshold, joined_boxes=most).collect())) for most in (1000, 30, 0)]
    assert ways[0] == ways[1] == ways[2] and ways[0]


def test_predictions_are_not_repeated_to_find_their_boxes(crowd):
    pairs = ev.candidate_pairs(*crowd[2:], 0.1, by_class=False)
    assert "Generate" not in pairs._jdf.queryExecution().toString()


def test_average_precision_sums_the_truth_boxes(spark):
    folder = data_dir("sf0.001")
    rows = {r.category: r for r in evaluate.average_precision(spark, folder).collect()}
    truth = ev.truth_boxes(annotations(spark, folder), "val").where("category is not null").count()
    assert rows["all"].npos == truth == sum(r.npos for c, r in rows.items() if c != "all")
