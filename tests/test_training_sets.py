"""Training sets, the COCO layout, large label documents and the build store, on small made-up inputs and the test tables."""

from __future__ import annotations

import json
import shutil

import pytest
from pyspark.sql import functions as F

from boxframe.operators.annotations import validate_boxes
from boxframe.plans import export, images, storage, training
from boxframe.plans.common import annotations
from boxframe.sources.coco import read_coco_json
from boxframe.sources.labels import json_array_items
from boxframe.sources.tables import read_table
from folders import data_dir


def test_many_tasks_read_one_json_array(spark, tmp_path):
    # Made up for the test: braces, quotes and backslashes inside strings, nested and empty objects.
    items = [{"name": f"{i} {{}} \"}}, {{\" \\", "labels": [{"id": i, "box2d": {"x1": i / 3}}] * (i % 4), "attributes": {}} for i in range(300)]
    (tmp_path / "labels.json").write_text("﻿ [ \n" + ",\n".join(json.dumps(x, indent=i % 2 or None) for i, x in enumerate(items)) + "\n]\n", encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        assert spark.read.option("lineSep", "}").text(str(tmp_path / "labels.json")).rdd.getNumPartitions() > 4
        got = json_array_items(spark, str(tmp_path / "labels.json")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [json.loads(r.item) for r in sorted(got)] == items and sorted(r.pos for r in got) == list(range(300))
    (tmp_path / "none.json").write_text("[]")
    assert json_array_items(spark, str(tmp_path / "none.json")).count() == 0


def test_coco_documents_hold_all_images_and_read_back(spark, tmp_path):
    folder = data_dir("odd")
    got = training.export_coco_dataset(spark, folder, str(tmp_path)).toPandas()
    names = {r.name for r in read_table(spark, folder, "class_names").collect()}
    boxes = annotations(spark, folder).dropna(subset=training.CORNERS).where(F.col("category").isin(names))
    for split in ("train", "val"):
        document, part = json.loads((tmp_path / f"{split}.json").read_text(encoding="utf-8")), got[got.split == split]
        want = {r.name for r in read_table(spark, folder, "label_docs").where(F.col("split") == split).collect()}
        assert sorted(i["file_name"] for i in document["images"]) == sorted(want)
        assert sorted(a["id"] for a in document["annotations"]) == list(range(1, len(part) + 1))
        assert len(part) == boxes.where(F.col("split") == split).count() and {c["name"] for c in document["categories"]} == names
        assert read_coco_json(spark, str(tmp_path / f"{split}.json"))[1].count() == len(part)
    assert [p.name for p in sorted(tmp_path.iterdir()) if not p.name.startswith(".")] == ["train.json", "val.json"]


def test_clean_training_set_gives_a_reason_or_boxes(spark, tmp_path):
    folder = data_dir("odd")
    rows = training.clean_training_set(spark, folder, str(tmp_path)).toPandas()
    docs = read_table(spark, folder, "label_docs").select("entry_id", "split", "name").toPandas()
    train, val = docs[docs.split == "train"], set(docs[docs.split == "val"].name)
    assert dict(zip(rows.image_id, rows.entry_id)) == train.groupby("name").entry_id.min().to_dict()
    assert set(rows[rows.reason == "also_in_val"].image_id) == set(train.name) & val
    assert (rows.boxes.isna() == rows.reason.notna()).all()
    sound = validate_boxes(annotations(spark, folder)).where("reason is null").groupBy("entry_id").count().toPandas().set_index("entry_id")["count"]
    fit = rows[rows.reason.isna()]
    assert len(fit) and all(len(b) == sound[e] for b, e in zip(fit.boxes, fit.entry_id))
    assert spark.read.parquet(str(tmp_path / "training_set")).count() == len(fit)
    assert spark.read.parquet(str(tmp_path / "left_out")).count() == len(rows) - len(fit)


def test_combined_set_keeps_or_reports_every_box(spark, tmp_path):
    folder = data_dir("odd")
    rows = training.combine_datasets(spark, folder, str(tmp_path))
    out = spark.read.parquet(str(tmp_path / "left_out"))
    road = annotations(spark, folder).where("split = 'train' and obj_pos is not null").count()
    assert rows.where("source = 'road'").count() + out.where("source = 'road'").count() == road
    assert out.where("reason is null").count() == 0 and out.where("category in ('person', 'bike', 'motor')").count() == 0
    assert rows.where("source = 'coco' and category = 'pedestrian'").count() > 0
    assert rows.where("norm_w <= 0 or norm_h <= 0 or norm_cx - norm_w / 2 < -1e-9 or norm_cy + norm_h / 2 > 1 + 1e-9").count() == 0


def test_changed_label_documents_are_built_anew(spark, tmp_path):
    folder, store = tmp_path / "tables", str(tmp_path / "store")
    docs = read_table(spark, data_dir("sf0.001"), "label_docs")
    docs.where("entry_id % 2 = 0").write.parquet(str(folder / "label_docs.parquet"))
    build = lambda: storage.load_or_build_annotations(spark, str(folder), store=store)
    first = build()
    assert build().inputFiles() == first.inputFiles()
    docs.where("entry_id % 2 = 1").write.mode("append").parquet(str(folder / "label_docs.parquet"))
    assert build().count() == annotations(spark, data_dir("sf0.001")).count() > first.count()


def test_every_jpg_in_a_path_becomes_txt(spark, tmp_path):
    files = read_table(spark, data_dir("sf0.001"), "image_files").limit(1)
    files.withColumn("path", F.lit("/data/roadcam/images/all/val/a.jpg.images.jpg")).write.parquet(str(tmp_path / "image_files.parquet"))
    for name in ("yolo_label_files", "class_names"):
        shutil.copy(f"{data_dir('sf0.001')}/{name}.parquet", tmp_path)
    assert export.read_yolo_dataset(spark, str(tmp_path)).first().label_path == "/data/roadcam/labels/all/val/a.txt.labels.txt"
