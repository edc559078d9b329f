"""Label documents read from JSON: arrays and JSON Lines."""

from __future__ import annotations

import json
import os
import tempfile

from boxframe.operators.annotations import flatten_annotations, tag_split
from boxframe.sources.labels import read_label_json, read_label_json_lines, union_splits

# Made-up label documents for the test: a labelled image, one without a
# labels key, one with an empty labels array, and a box with a NaN corner.
ITEMS = [
    {"name": "a.jpg", "timestamp": 10000,
     "attributes": {"weather": "clear", "timeofday": "daytime", "scene": "highway"},
     "labels": [{"id": 1, "category": "car", "attributes": {"occluded": False, "truncated": False,
                                                           "trafficLightColor": "NA"},
                 "box2d": {"x1": 320.0, "y1": 180.0, "x2": 960.0, "y2": 540.0}}]},
    {"name": "b.jpg", "timestamp": 10000, "attributes": {"weather": "rainy"}},
    {"name": "c.jpg", "timestamp": 10000, "attributes": {}, "labels": []},
    {"name": "d e.jpg", "attributes": None,
     "labels": [{"id": 2, "category": "bus", "box2d": {"x1": "NaN", "y1": 1.0, "x2": 2.0, "y2": 3.0}}]},
]


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_json_array_flattens_like_the_table(spark):
    d = tempfile.mkdtemp(prefix="labels-json-")
    _write(os.path.join(d, "train.json"), json.dumps(ITEMS).replace('"NaN"', "NaN"))
    docs = read_label_json(spark, os.path.join(d, "train.json"), "train")
    assert [r["entry_id"] for r in docs.orderBy("entry_id").collect()] == [0, 1, 2, 3]
    rows = flatten_annotations(docs).orderBy("entry_id", "obj_pos").collect()
    assert [(r["image_id"], r["obj_pos"], r["category"]) for r in rows] == [
        ("a.jpg", 0, "car"), ("b.jpg", None, None), ("d e.jpg", 0, "bus")]
    assert rows[0]["traffic_light_color"] == "NA" and rows[2]["bbox_x1"] is None


def test_json_lines_and_union(spark):
    d = tempfile.mkdtemp(prefix="labels-jsonl-")
    _write(os.path.join(d, "val.jsonl"), "\n".join(json.dumps(i) for i in ITEMS[:2]))
    val = read_label_json_lines(spark, os.path.join(d, "val.jsonl"), "val")
    _write(os.path.join(d, "train.json"), json.dumps(ITEMS[:1]))
    train = read_label_json(spark, os.path.join(d, "train.json"), "train")
    both = union_splits(train, val)
    assert sorted((r["split"], r["name"]) for r in both.collect()) == [
        ("train", "a.jpg"), ("val", "a.jpg"), ("val", "b.jpg")]
    tagged = tag_split(val.select("name"), "val")
    assert tagged.first()["image_path"].endswith("/images/all/val")
