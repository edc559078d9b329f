"""Each job against its DuckDB check SQL over the same tables."""

from __future__ import annotations

import pytest

from boxframe.plans import evaluate, export, images, profile, storage
from compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from folders import data_dir

CASES = [
    (profile.weather_distribution, profile.WEATHER_DISTRIBUTION_SQL),
    (profile.scene_distribution, profile.SCENE_DISTRIBUTION_SQL),
    (profile.timeofday_distribution, profile.TIMEOFDAY_DISTRIBUTION_SQL),
    (profile.category_distribution, profile.CATEGORY_DISTRIBUTION_SQL),
    (profile.category_summary, profile.CATEGORY_SUMMARY_SQL),
    (profile.class_vocabulary, profile.CLASS_VOCABULARY_SQL),
    (profile.boxes_per_image_stats, profile.BOXES_PER_IMAGE_STATS_SQL),
    (profile.top_classes, profile.TOP_CLASSES_SQL),
    (profile.extreme_boxes, profile.EXTREME_BOXES_SQL),
    (profile.unlabeled_images, profile.UNLABELED_IMAGES_SQL),
    (profile.occlusion_truncation, profile.OCCLUSION_TRUNCATION_SQL),
    (profile.multi_attribute_distribution, profile.MULTI_ATTRIBUTE_DISTRIBUTION_SQL),
    (profile.cooccurrence, profile.COOCCURRENCE_SQL),
    (profile.box_center_heatmap, profile.BOX_CENTER_HEATMAP_SQL),
    (profile.validate_label_docs, profile.VALIDATE_LABEL_DOCS_SQL),
    (evaluate.read_yolo_predictions, evaluate.READ_YOLO_PREDICTIONS_SQL),
    (evaluate.decode_categories, evaluate.DECODE_CATEGORIES_SQL),
    (evaluate.filter_confidence, evaluate.FILTER_CONFIDENCE_SQL),
    (evaluate.match_predictions, evaluate.MATCH_PREDICTIONS_SQL),
    (evaluate.missed_ground_truth, evaluate.MISSED_GROUND_TRUTH_SQL),
    (evaluate.evaluate_detections, evaluate.EVALUATE_DETECTIONS_SQL),
    (evaluate.pairwise_iou, evaluate.PAIRWISE_IOU_SQL),
    (evaluate.compare_runs, evaluate.COMPARE_RUNS_SQL),
    (evaluate.prediction_coverage, evaluate.PREDICTION_COVERAGE_SQL),
    (evaluate.per_image_errors, evaluate.PER_IMAGE_ERRORS_SQL),
    (evaluate.metrics_by_condition, evaluate.METRICS_BY_CONDITION_SQL),
    (profile.column_distribution, profile.COLUMN_DISTRIBUTION_SQL),
    (profile.enrich_annotations, profile.ENRICH_ANNOTATIONS_SQL),
    (profile.filter_by, profile.FILTER_BY_SQL),
    (profile.head_images, profile.HEAD_IMAGES_SQL),
    (profile.take_rows, profile.TAKE_ROWS_SQL),
    (profile.box_size_by_class, profile.BOX_SIZE_BY_CLASS_SQL),
    (profile.overlapping_boxes, profile.OVERLAPPING_BOXES_SQL),
    (profile.duplicate_entries, profile.DUPLICATE_ENTRIES_SQL),
    (profile.class_balance_by_split, profile.CLASS_BALANCE_BY_SPLIT_SQL),
    (storage.prepare_annotations, storage.PREPARE_ANNOTATIONS_SQL),
    (storage.annotations_csv_roundtrip, storage.ANNOTATIONS_CSV_ROUNDTRIP_SQL),
    (images.image_catalog, images.IMAGE_CATALOG_SQL),
    (images.overlay_boxes, images.OVERLAY_BOXES_SQL),
    (export.read_yolo_labels, export.READ_YOLO_LABELS_SQL),
    (export.yolo_manifest, export.YOLO_MANIFEST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, folder, job, sql):
    path = data_dir(folder)
    df = job(spark, path)
    columns = [c for c in df.columns if c != "text"]
    expected = rows_of_duck(duck(path), sql, columns)
    assert_same_rows(rows_of_spark(df, columns), expected)


def test_a_run_without_valid_lines_is_compared(spark, tmp_path):
    tables = data_dir("sf0.001")
    for name in ("label_docs", "class_names"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{tables}/{name}.parquet")
    lines = spark.read.parquet(f"{tables}/prediction_lines.parquet")
    # Made up for the test: a run whose only line is malformed.
    broken = spark.createDataFrame([("runs/detect/val_broken/labels/a.txt", 1, "not a box")], "path string, line_no int, line string")
    lines.unionByName(broken, allowMissingColumns=True).write.parquet(str(tmp_path / "prediction_lines.parquet"))
    got = evaluate.compare_runs(spark, str(tmp_path)).where("run = 'val_broken'").collect()
    assert got and all((r.tp, r.fp, r.fn) == (0, 0, 0) for r in got)
