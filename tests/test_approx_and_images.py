"""Approximate statistics against exact counts, and image jobs against
direct decoding of the listed bytes."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from boxframe.plans import evaluate, images, profile
from boxframe.plans.common import enriched
from boxframe.sources.tables import read_table
from folders import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_images_within_bounds(spark, folder):
    d = data_dir(folder)
    got = {(r["attribute"], r["value"], r["split"]): r["images"]
           for r in profile.approx_images_per_attribute(spark, d).collect()}
    docs = read_table(spark, d, "label_docs").where(F.col("labels").isNull() | (F.size("labels") > 0))
    exact = {}
    for attr in ("weather", "scene", "timeofday"):
        for r in docs.where(F.col(f"attributes.{attr}").isNotNull()).groupBy(
                F.col(f"attributes.{attr}").alias("v"), "split").agg(F.countDistinct("name").alias("n")).collect():
            exact[(attr, r["v"], r["split"])] = r["n"]
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n, k
        else:
            assert abs(got[k] - n) <= 0.05 * n, k


def _rank_ok(values, q, got, tolerance=0.01):
    values = sorted(values)
    n = len(values)
    exact_rank = max(1, int(np.ceil(q * n)))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, tolerance * n)


def test_approx_area_quantiles_rank_error(spark):
    d = data_dir("sf0.01")
    rows = enriched(spark, d).where(F.col("category").isNotNull() & F.col("width").isNotNull()
                                    & F.col("height").isNotNull())
    areas = {}
    for r in rows.select("category", "split", (F.col("width") * F.col("height")).alias("a")).collect():
        areas.setdefault((r["category"], r["split"]), []).append(r["a"])
    for r in profile.approx_box_area_quantiles(spark, d).collect():
        vals = areas[(r["category"], r["split"])]
        for q, col in ((0.01, "p01"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            assert _rank_ok(vals, q, r[col]), (r["category"], r["split"], col)


def test_approx_confidence_deciles_rank_error(spark):
    d = data_dir("sf0.01")
    confs = {}
    for r in evaluate.read_yolo_predictions(spark, d).select("run", "category", "pred_conf").collect():
        confs.setdefault((r["run"], r["category"]), []).append(r["pred_conf"])
    for r in evaluate.approx_confidence_quantiles(spark, d).collect():
        vals = confs[(r["run"], r["category"])]
        assert r["predictions"] == len(vals)
        for i, v in enumerate(r["deciles"], start=1):
            assert _rank_ok(vals, i / 10, v), (r["run"], r["category"], i)
