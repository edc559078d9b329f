"""Streaming ingest, evaluation and label export against their batch jobs,
with files landing in two waves (a stop and a restart)."""

from __future__ import annotations

import glob
import os
import tempfile

from boxframe.operators import yolo
from boxframe.operators.annotations import enrich_annotations
from boxframe.operators.evaluation import truth_boxes
from boxframe.plans import export
from boxframe.plans.common import annotations
from boxframe.sources.tables import read_table
from boxframe.streaming import labels as label_stream
from folders import data_dir


def _land_in_waves(spark, df, order_col, base, run, chunks=6):
    staging = os.path.join(base, "staging")
    df.repartitionByRange(chunks, order_col).sortWithinPartitions(order_col).write.parquet(staging)
    files = sorted(glob.glob(os.path.join(staging, "part-*.parquet")))
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    half = len(files) // 2
    for k, f in enumerate(files):
        os.replace(f, os.path.join(landing, f"chunk-{k:03d}.parquet"))
        if k == half - 1:
            run(landing)
    run(landing)


def test_incremental_label_export_matches_batch_export(spark):
    folder = data_dir("sf0.001")
    base = tempfile.mkdtemp(prefix="labels-")
    docs = read_table(spark, folder, "label_docs")
    names = read_table(spark, folder, "class_names")
    existing = read_table(spark, folder, "yolo_label_files")
    out = os.path.join(base, "out")

    def run(landing):
        label_stream.export_labels_incrementally(spark, landing, names, existing, out, os.path.join(base, "ck"))

    _land_in_waves(spark, docs, "entry_id", base, run)
    streamed = label_stream.label_folder(spark, out, existing)
    # The batch export with the manifest's class numbering instead of the train vocabulary.
    text = yolo.yolo_label_text(enrich_annotations(annotations(spark, folder), label_stream.manifest_vocabulary(names)))
    batch = export.export_labels(text, existing, os.path.join(base, "batch"))
    got = sorted(map(tuple, streamed.select("label_path", "content", "written").collect()))
    want = sorted(map(tuple, batch.select("label_path", "content", "written").collect()))
    assert got == want


def test_label_folder_has_every_written_file(spark, tmp_path):
    """Also the label of an image called .JPG, whose name doesn't end in .txt."""
    box = "named_struct('x1', 10D, 'y1', 10D, 'x2', 20D, 'y2', 20D)"
    docs = spark.sql(f"""SELECT id AS entry_id, 'val' AS split, concat('a', id, IF(id = 0, '.JPG', '.jpg')) AS name, 1L AS timestamp,
        named_struct('weather', 'clear', 'timeofday', 'night', 'scene', 'street') AS attributes, array(named_struct('id', id, 'category', 'car',
        'attributes', named_struct('occluded', false, 'truncated', false, 'trafficLightColor', 'NA'), 'box2d', {box})) AS labels FROM range(3)""")
    docs.write.parquet(str(tmp_path / "landing"))
    names = spark.createDataFrame([(0, "car")], "class_id int, name string")
    root = label_stream.DATA_ROOT + "/labels/all/val/"
    existing = spark.createDataFrame([(root + "a2.txt", "old")], "path string, content string")
    out = str(tmp_path / "out")
    assert [r["content"] for r in label_stream.label_folder(spark, out, existing).collect()] == ["old"]
    label_stream.export_labels_incrementally(spark, str(tmp_path / "landing"), names, existing, out, str(tmp_path / "ck"))
    found = {r["label_path"]: (r["content"][:2], r["written"]) for r in label_stream.label_folder(spark, out, existing).collect()}
    assert found == {root + "a0.JPG": ("0 ", True), root + "a1.txt": ("0 ", True), root + "a2.txt": ("ol", False)}
