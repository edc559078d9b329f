"""Round trips, reruns and stored-table behaviour of the writing jobs."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from boxframe.operators import sampling
from boxframe.operators.ranking import running_totals
from boxframe.plans import evaluate, export, storage
from boxframe.plans.common import annotations
from boxframe.sources.files import Folder, PathEscapeError, full_name, safe_destination
from boxframe.sources.predictions import parse_prediction_lines, read_text_lines
from boxframe.sources.tables import read_table
from folders import data_dir


def _multiset(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_csv_roundtrip_keeps_rows(spark):
    folder = data_dir("odd")
    out = tempfile.mkdtemp(prefix="csv-")
    back = storage.annotations_csv_roundtrip(spark, folder, out)
    cols = back.columns
    assert _multiset(back, cols) == _multiset(annotations(spark, folder).select(*cols), cols)
    assert os.path.isdir(os.path.join(out, "split_dir=train"))


def test_csv_roundtrip_odd_text(spark):
    # Made-up rows for the test: tricky text values.
    rows = [("a b,c.jpg", "NA", "", None, 1, "ünïcode", "x\"y", True, None, 1.5e-7, 2.0, 3.0, 4.0, "train", "p",
             1280, 720)]
    df = spark.createDataFrame(rows, storage.CSV_SCHEMA)
    out = tempfile.mkdtemp(prefix="csv-odd-")
    storage.write_annotations_csv(df, out)
    back = storage.read_annotations_csv(spark, out)
    assert [tuple(r) for r in back.collect()] == rows


def test_yolo_prediction_files_round_trip(spark):
    folder = data_dir("odd")
    out = tempfile.mkdtemp(prefix="yolo-preds-")
    written = storage.write_yolo_predictions(spark, folder, out_dir=out)
    lines = read_text_lines(spark, os.path.join(out, "runs"))
    back = parse_prediction_lines(lines, read_table(spark, folder, "class_names")).valid
    cols = ["image_id", "line_no", "category_id", "norm_cx", "norm_cy", "norm_w", "norm_h", "pred_conf"]
    original = evaluate.predictions(spark, folder, "val_best").valid
    # Files list lines in line order, so renumber the original lines within each image.
    from pyspark.sql import Window
    renumbered = original.withColumn("line_no", F.row_number().over(
        Window.partitionBy("image_id").orderBy("line_no")).cast("long"))
    assert _multiset(back.select(*cols), cols) == _multiset(renumbered.select(*cols), cols)
    assert written.count() == original.select("image_id").distinct().count()


def test_predictions_json_round_trip(spark):
    folder = data_dir("sf0.001")
    back = storage.write_predictions_json(spark, folder, out_dir=tempfile.mkdtemp(prefix="json-"))
    assert back.count() == evaluate.predictions(spark, folder, "val_best").valid.count()
    assert back.where(F.size("bbox") != 4).count() == 0


def test_export_rerun_writes_nothing(spark):
    folder = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="export-")
    first = export.export_yolo_dataset(spark, folder, out_dir=out)
    n_written = first.where("written").count()
    assert n_written == export.pending_label_files(spark, folder).count()
    assert os.path.exists(os.path.join(out, "dataset.yaml"))
    second = export.export_yolo_dataset(spark, folder, out_dir=out)
    assert second.where("written").count() == 0
    assert second.count() == first.count()


def test_named_files_refuse_escapes():
    base = tempfile.mkdtemp(prefix="dest-")
    assert safe_destination(base, "labels/a.txt").startswith(base)
    with pytest.raises(PathEscapeError):
        safe_destination(base, "../outside.txt")


def test_load_or_build_reuses_and_rebuilds(spark):
    folder = data_dir("sf0.001")
    store = tempfile.mkdtemp(prefix="store-")
    a = storage.load_or_build_annotations(spark, folder, store=store)
    with open(os.path.join(store, "CURRENT")) as fh:
        first = fh.read()
    b = storage.load_or_build_annotations(spark, folder, store=store)
    with open(os.path.join(store, "CURRENT")) as fh:
        assert fh.read() == first
    assert a.count() == b.count() == annotations(spark, folder).count()
    c = storage.load_or_build_annotations(spark, folder, num_samples=3, store=store)
    with open(os.path.join(store, "CURRENT")) as fh:
        assert fh.read() != first
    assert c.select("entry_id").distinct().count() <= 6


def test_sampling_is_seeded_and_capped(spark):
    ann = annotations(spark, data_dir("odd"))
    s1 = sampling.sample_images(ann, 5, seed=1).select("image_id").distinct().collect()
    s2 = sampling.sample_images(ann, 5, seed=1).select("image_id").distinct().collect()
    assert sorted(s1) == sorted(s2) and len(s1) == 5
    everything = sampling.sample_images(ann, 10 ** 9, seed=1)
    assert everything.count() == ann.count()
    rows = sampling.sample_rows(ann, 8, seed=3)
    assert rows.count() == 8 and rows.select("entry_id", "obj_pos").distinct().count() == 8


def test_running_totals_match_pandas(spark):
    rng = np.random.default_rng(0)
    # Made-up groups with a heavy one, to check offsets across partitions.
    data = [(("hot" if i % 3 else f"g{i % 7}"), float(rng.integers(0, 50)), i, int(rng.integers(0, 2)))
            for i in range(3000)]
    df = spark.createDataFrame(data, "g string, v double, k long, hit long")
    out = running_totals(df, order=[F.desc("v"), "k"], group=["g"], sums=["hit"], rank_col="rank",
                         num_partitions=7).toPandas()
    import pandas as pd
    ref = pd.DataFrame(data, columns=["g", "v", "k", "hit"]).sort_values(["g", "v", "k"], ascending=[True, False, True])
    ref["rank"] = ref.groupby("g").cumcount() + 1
    ref["cum_hit"] = ref.groupby("g")["hit"].cumsum()
    merged = out.merge(ref, on=["g", "k"], suffixes=("", "_ref"))
    assert len(merged) == len(data)
    assert (merged["rank"] == merged["rank_ref"]).all()
    assert (merged["cum_hit"] == merged["cum_hit_ref"]).all()


def test_row_numbers_match_pandas_with_null_groups(spark):
    from boxframe.operators.ranking import global_row_number

    rng = np.random.default_rng(5)
    # Made-up keys: a heavy group, a null group and small ones.
    data = [(None if i % 11 == 0 else ("hot" if i % 2 else f"g{i % 5}"), int(rng.integers(0, 40)), i)
            for i in range(2500)]
    df = spark.createDataFrame(data, "g string, v long, k long")
    out = global_row_number(df, order=["v", "k"], name="n", group=["g"]).toPandas()
    import pandas as pd
    ref = pd.DataFrame(data, columns=["g", "v", "k"]).fillna({"g": "<null>"}).sort_values(["g", "v", "k"])
    ref["n_ref"] = ref.groupby("g").cumcount() + 1
    out["g"] = out["g"].fillna("<null>")
    merged = out.merge(ref, on=["g", "k"])
    assert len(merged) == len(data)
    assert (merged["n"] == merged["n_ref"]).all()


@pytest.mark.parametrize("where", ["path", "file:", "file://", "mock:///out"])
def test_folders_by_path_and_uri(where):
    local = tempfile.mkdtemp(prefix="folder a+b-")
    folder = Folder(where if where.startswith("mock") else where.replace("path", "") + local)
    if where.startswith("mock"):  # a file system in memory; its folders must exist
        folder.system.create_dir(f"{folder.base}/labels")
    assert folder.read("labels/a.txt") is None and folder.names("none") == []
    for data in (b"one", b"", b"two"):
        folder.write("labels/a.txt", data)
        assert folder.read("labels/a.txt") == data
    folder.write("labels/b.gz", b"as it is")
    assert folder.read("labels/b.gz") == b"as it is" and sorted(folder.names("labels")) == ["a.txt", "b.gz"]
    with pytest.raises(PathEscapeError):
        folder.write("../c.txt", b"")


def test_full_names_are_those_of_listings():
    assert full_name("s3a://bucket/out/") == "s3a://bucket/out" and full_name("file:///") == full_name("/") == "file:/"


def test_named_file_writer_is_retry_safe(spark):
    from boxframe.sources.files import write_named_files

    out = tempfile.mkdtemp(prefix="named-")
    rows = spark.createDataFrame([("a/x.txt", "one"), ("a/y.txt", "two"), ("../z.txt", "bad")],
                                 "relative_path string, content string")
    first = {r["relative_path"]: (r["written"], r["error"]) for r in write_named_files(rows, out).collect()}
    assert first == {"a/x.txt": (True, None), "a/y.txt": (True, None), "../z.txt": (False, "escapes_output_folder")}
    # A rerun of the same rows (as after a lost task) finds identical files.
    again = {r["relative_path"]: r["written"] for r in write_named_files(rows, out).collect()}
    assert again["a/x.txt"] and again["a/y.txt"]
    changed = spark.createDataFrame([("a/x.txt", "other")], "relative_path string, content string")
    assert write_named_files(changed, out).first()["written"] is False
    with open(os.path.join(out, "a", "x.txt")) as fh:
        assert fh.read() == "one"
    assert not [n for n in os.listdir(os.path.join(out, "a")) if n.endswith(".tmp")]
