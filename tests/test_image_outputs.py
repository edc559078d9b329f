"""What the image jobs draw, write and report, on small pictures made for the tests."""

from __future__ import annotations

import os
import struct
import zlib
from datetime import datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from boxframe.functions import draw
from boxframe.functions.draw import draw_boxes, draw_name, text_dots
from boxframe.functions.text import plain_decimal
from boxframe.plans import export, images, profile
from folders import data_dir

FILES = "path string, content binary, modified_at timestamp"
NOW = datetime(2024, 1, 1)


def jpeg(width: int, height: int) -> bytes:
    """The segments of a JPEG with made-up scan data: a frame header, a scan and the end marker."""
    frame = b"\xff\xc0" + struct.pack(">HBHHB", 17, 8, height, width, 3) + bytes(9)
    scan = b"\xff\xda" + struct.pack(">H", 12) + bytes(10) + b"\x12\xff\x00\x34\xff\xd0\x56"
    return b"\xff\xd8" + frame + scan + b"\xff\xd9"


def has_pillow() -> bool:
    try:
        import PIL  # the jobs use it where it is installed
    except ImportError:
        return False
    return PIL is not None


def test_boxes_and_names_are_drawn():
    black = np.zeros((72, 128, 3), dtype=np.uint8)
    plain = draw_boxes(black, [(100, 200, 600, 600, "green", None)], thickness=1)
    assert tuple(plain[20, 30]) == (0, 255, 0) and tuple(plain[40, 30]) == (0, 0, 0)
    named = draw_boxes(black, [(100, 200, 600, 600, "green", "car")], thickness=1)
    extra = (named != plain).any(axis=2)
    assert extra[:20].sum() == text_dots("car").sum() * 4 and not extra[20:].any()
    at_edge = black.copy()
    draw_name(at_edge, 126, 0, "traffic light")
    draw_name(at_edge, 0, 71, "traffic light")
    assert at_edge.any()


def test_written_images_match_the_drawn_ones(spark, tmp_path):
    folder = data_dir("sf0.001")
    drawn = {r["image_id"]: r["png"] for r in images.draw_boxes(spark, folder).collect()}
    report = images.write_images(spark, folder, out_dir=str(tmp_path), suffix=None).collect()
    assert drawn and len(report) == len(drawn)
    for r in report:
        assert r["written"] and (tmp_path / r["relative_path"]).read_bytes() == drawn[os.path.basename(r["relative_path"])]


def test_sheets_hold_each_drawn_image_once(spark):
    folder = data_dir("sf0.01")
    sheets = images.contact_sheets(spark, folder).select("split", "group", "sheet", "images").collect()
    by_group = {}
    for r in sheets:
        by_group.setdefault((r["split"], r["group"]), []).append((r["sheet"], r["images"]))
    for parts in by_group.values():
        parts.sort()
        assert [n for n, _ in parts] == list(range(len(parts)))
        assert all(count == 16 for _, count in parts[:-1])
    boxes = images.annotations(spark, folder).where(F.col("bbox_x1").isNotNull()).select(
        F.concat(F.lit(images.DATA_ROOT + "/images/all/"), "split", F.lit("/"), "image_id").alias("path")).distinct()
    valid = images.read_images(spark, folder).where("valid")
    assert sum(r["images"] for r in sheets) == boxes.join(valid, "path").count()


def test_profile_report_repeats_its_parts(spark):
    folder = data_dir("sf0.001")
    report = images.dataset_profile(spark, folder)
    files = report.where("section = 'image_size'").agg(F.sum("value")).first()[0]
    assert files == images.read_images(spark, folder).count()
    entries = report.where("section = 'boxes_per_image' and metric = 'images'").agg(F.sum("value")).first()[0]
    assert entries == spark.read.parquet(f"{folder}/label_docs.parquet").count()


def test_plain_decimals_parse_back(spark):
    values = [0.0, -0.0, 1.0, 12.0, 0.1 + 0.2, 7.8125e-4, 1 / 3e5, -1.25e-9, 5e-324, 1.5e10, 123456789012.25, 1e22,
              -3e7, 1.7976931348623157e308]
    values += [float(v) for v in np.random.default_rng(0).random(500) / 1000]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_decimal("v").alias("t")).collect()
    for r in rows:
        assert float(r["t"]) == r["v"] and "E" not in r["t"].upper()
        assert r["t"] == format(Decimal(r["t"]).normalize(), "f")


def test_validation_writes_both_parts(spark, tmp_path):
    folder = data_dir("odd")
    bad = profile.validate_label_docs(spark, folder, out_dir=str(tmp_path)).count()
    stored = spark.read.parquet(str(tmp_path / "boxes"))
    real = profile.annotations(spark, folder).where(F.col("obj_pos").isNotNull()).count()
    assert 0 < bad < real and stored.count() == real
    assert stored.where("quarantined and reason is not null").count() == bad


def test_manifest_is_written_and_kept(spark, tmp_path):
    folder = data_dir("sf0.001")
    rows = export.yolo_manifest(spark, folder, out_dir=str(tmp_path)).collect()
    written = tmp_path / "dataset.yaml"
    assert all(f'  {r["category_idx"]}: "{r["category"]}"' in written.read_text() for r in rows)
    written.write_text("mine")
    export.yolo_manifest(spark, folder, out_dir=str(tmp_path))
    assert written.read_text() == "mine"
    export.yolo_manifest(spark, folder, out_dir=str(tmp_path), force=True)
    assert written.read_text() != "mine"


def test_damaged_label_lines_are_quarantined(spark):
    folder = data_dir("odd")
    files = spark.read.parquet(f"{folder}/yolo_label_files.parquet").select("content").collect()
    lines = sum(1 for r in files for line in (r["content"] or "").split("\n") if line.strip())
    bad = export.yolo_label_quarantine(spark, folder).count()
    assert export.read_yolo_labels(spark, folder).count() + bad == lines


def test_dots_of_a_name_are_made_once(monkeypatch):
    made = []
    monkeypatch.setattr(draw, "text_dots", lambda text: made.append(text) or text_dots(text))
    draw_boxes(np.zeros((72, 128, 3), dtype=np.uint8), [(10 * i, 90, 300, 300, "green", "one name") for i in range(20)])
    assert made == ["one name"]
