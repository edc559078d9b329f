"""Plan checks: no all-pairs joins, no row-at-a-time Python, filters at the scan."""

from __future__ import annotations

import pytest

from boxframe.plans import evaluate, export, images, profile
from folders import data_dir

RELATIONAL = [
    profile.weather_distribution, profile.category_distribution, profile.category_summary,
    profile.extreme_boxes, profile.box_center_heatmap, profile.unlabeled_images, profile.validate_label_docs,
    profile.duplicate_entries, profile.overlapping_boxes, profile.approx_images_per_attribute,
    evaluate.read_yolo_predictions, evaluate.match_predictions, evaluate.missed_ground_truth,
    evaluate.compare_runs, evaluate.per_image_errors, evaluate.match_by_confidence, evaluate.confusion_matrix,
    evaluate.precision_recall_curve, evaluate.suppress_overlaps, export.yolo_label_text,
    export.pending_label_files, export.audit_yolo_export, images.image_catalog, images.missing_images,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", RELATIONAL, ids=[j.__name__ for j in RELATIONAL])
def test_no_all_pairs_and_no_row_udfs(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_run_filter_reaches_scan(spark):
    df = evaluate.predictions(spark, data_dir("sf0.001"), "val_best").valid
    plan = _plan(df)
    assert "StringContains(path,/detect/val_best/labels/)" in plan


def test_projection_is_pruned(spark):
    plan = _plan(profile.weather_distribution(spark, data_dir("sf0.001")))
    schemas = [line.split("ReadSchema:")[-1] for line in plan.splitlines() if "ReadSchema:" in line]
    assert schemas and all("timestamp" not in s and "entry_id" not in s for s in schemas)


def test_head_is_trimmed_before_the_shuffle(spark):
    plan = _plan(profile.head_images(spark, data_dir("sf0.001")))
    assert plan.count("WindowGroupLimit") == 2


def test_grid_join_is_not_broadcast(spark):
    plan = _plan(evaluate.match_predictions(spark, data_dir("sf0.001")))
    assert "ShuffledHashJoin" in plan
    for line in plan.splitlines():
        if "BroadcastHashJoin" in line:
            assert "_level" not in line and "_k" not in line


def test_matching_shuffles_no_pairs(spark):
    """Predictions and boxes travel to their join, and predictions and winners to theirs."""
    plan = _plan(evaluate.match_predictions(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 4
