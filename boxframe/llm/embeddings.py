"""Near-duplicate vectors by epsilon grid order.

Unit vectors at least ``least`` alike lie within a distance epsilon.  A rotation to
the vectors' principal axes keeps distances, so two vectors whose leading
coordinates alone are further apart can't be alike.  Vectors are sorted by the
grid cells, epsilon wide, of their leading coordinates, and cut into blocks of
that sequence.  Only blocks whose bounding boxes come within epsilon of each other
meet; there, both intervals are halved again and again, halves out of reach are
skipped, and the rest is compared in full."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.llm.common import stored
from boxframe.llm.components import connected_components
from boxframe.operators.ranking import global_row_number

LEADING = 8        # principal axes that order and prune
BLOCK = 4096       # vectors in an interval that a task gets whole; the vectors sent fall as it grows
LEAF = 128         # vectors in an interval that is compared in full
AXES_SAMPLE = 5000  # vectors that the axes are fitted to; other axes would only prune less
SLACK = 1e-6


def _units(embeddings: list[np.ndarray]) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    values = np.array(embeddings, dtype=np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)  # so that no square overflows
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """The leading principal axes for each number of dimensions in a sample."""
    by_size: dict[int, list] = {}
    for row in vectors.select("embedding").limit(AXES_SAMPLE).collect():
        by_size.setdefault(len(row.embedding), []).append(row.embedding)
    units = {n: _units(some) for n, some in by_size.items()}
    return {n: np.linalg.svd(u.T @ u)[0][:, :LEADING] for n, u in units.items()}


def _reach(low_a, high_a, low_b, high_b) -> float:
    """The distance between two boxes."""
    return float(np.linalg.norm(np.maximum(0, np.maximum(low_a - high_b, low_b - high_a))))


class _Meeting:
    """Two intervals of the sequence: how many links each vector has, and which vectors hang together."""

    def __init__(self, left: dict, right: dict | None, least: float, leaf: int):
        self.leaf, self.least, self.epsilon = leaf, least, np.sqrt(max(0.0, 2 - 2 * least)) + SLACK
        self.sides = [left, right or left]
        self.ids = np.concatenate([s["ids"] for s in self.sides[:1 + (right is not None)]])
        self.links = np.zeros(len(self.ids), dtype=np.int64)
        self.root = np.arange(len(self.ids))
        self.shift = len(left["ids"]) if right else 0
        self._join(0, len(left["ids"]), 0, len(self.sides[1]["ids"]))

    def _find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = i = self.root[self.root[i]]
        return i

    def _join(self, a: int, b: int, c: int, d: int) -> None:
        if not self.shift and c < a:
            return  # the mirror image of a pair that is compared
        (left, right), one = self.sides, slice(a, b)
        other = slice(c, d)
        boxes = [f(s["leading"][i], axis=0) for s, i in ((left, one), (right, other)) for f in (np.min, np.max)]
        if _reach(*boxes) > self.epsilon:
            return
        if max(b - a, d - c) > self.leaf:
            halves = [(x, x + (y - x + 1) // 2, y) if y - x > self.leaf else (x, y) for x, y in ((a, b), (c, d))]
            for i in range(len(halves[0]) - 1):
                for j in range(len(halves[1]) - 1):
                    self._join(*halves[0][i:i + 2], *halves[1][j:j + 2])
            return
        alike = left["units"][one] @ right["units"][other].T >= self.least
        same = not self.shift and a == c
        if same:
            np.fill_diagonal(alike, False)
        if not alike.any():
            return
        self.links[one] += alike @ right["copies"][other]
        if not same:
            self.links[self.shift + c:self.shift + d] += left["copies"][one] @ alike
        # Smallest labels spread over the matrix until rows and columns agree.
        rows, columns = np.arange(a, b), np.arange(c, d) + self.shift
        top, old = len(self.ids), None
        while old is None or (old != rows).any():
            old = rows
            columns = np.minimum(columns, np.where(alike, rows[:, None], top).min(axis=0))
            rows = np.minimum(rows, np.where(alike, columns[None], top).min(axis=1))
        for i, label in (*zip(range(a, b), rows.tolist()), *zip(range(c + self.shift, d + self.shift), columns.tolist())):
            if i != label and (x := self._find(i)) != (y := self._find(label)):
                self.root[max(x, y)] = min(x, y)

    def result(self) -> pa.RecordBatch:
        linked = np.flatnonzero(self.links)
        roots = [self._find(i) for i in linked.tolist()]
        return pa.RecordBatch.from_pydict({"rep": self.ids[linked], "links": self.links[linked], "linked": self.ids[roots]})


def _side(ids, copies, units, leading) -> dict:
    of = [np.frombuffer(b"".join(x), dtype=np.float64).reshape(len(ids), -1) for x in (units, leading)]
    return {"ids": np.array(ids), "copies": np.array(copies), "units": of[0], "leading": of[1]}


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, block: int = BLOCK, leaf: int = LEAF) -> DataFrame:
    """Links between ``vectors`` (vec_id, embedding, label) of equal label whose cosine is ``least`` or more.

    Returns one row per input row: vec_id, n_links (others linked directly),
    component_id (the smallest vec_id that links reach) and kept (whether that is
    its own).  Vectors that are null, zero or hold null or non-finite components, and
    those without a label, link with nothing; so do vectors of unequal length.
    Equal vectors are compared once, with their number.  Other columns are ignored.
    ``block`` and ``leaf`` (vectors that a task gets whole, and that are compared in
    full) change the cost, not the result."""
    usable = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull())
    rows = stored(vectors.select(F.col("vec_id").cast("long"), "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable")), "vectors")
    same = ["label", "embedding"]
    valid = rows.where("usable")
    distinct = stored(valid.groupBy(*same).agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies")), "distinct")
    axes = _axes(distinct)
    epsilon = float(np.sqrt(max(0.0, 2 - 2 * least))) + SLACK

    def place(batches):
        for batch in batches:
            for n, some in batch.groupby(batch["embedding"].map(len)):
                units = _units(some["embedding"].tolist())
                leading = units @ axes[n] if n in axes else units[:, :LEADING]  # own axes will do where the sample has none
                yield pd.DataFrame({
                    "label": some["label"], "dims": n, "rep": some["rep"], "copies": some["copies"],
                    "cells": np.floor(leading / epsilon).astype(np.int32).tolist(), "leading": leading.tolist(),
                    "place": [x.tobytes() for x in leading], "unit": [x.tobytes() for x in units]})

    label = rows.schema["label"].dataType.simpleString()
    placed = distinct.mapInPandas(place, f"label {label}, dims int, rep bigint, copies bigint, cells array<int>, "
                                         "leading array<double>, place binary, unit binary")
    group = ["label", "dims"]
    ordered = global_row_number(placed, ["cells", "rep"], "n", 0, group)
    sequence = F.sort_array(F.collect_list(F.struct("n", "rep", "copies", "unit", "place")))
    columns = [f"vectors.{c}" for c in ("rep", "copies", "unit", "place")]
    blocks = stored(ordered.groupBy(*group, F.floor(F.col("n") / block).alias("block")).agg(
        sequence.alias("vectors"), F.array(*[F.min(F.get("leading", F.lit(i))) for i in range(LEADING)]).alias("low"),
        F.array(*[F.max(F.get("leading", F.lit(i))) for i in range(LEADING)]).alias("high")), "blocks")

    # Blocks meet by the cells of the first axis that they span, widened by one cell on one side.
    first, last = (F.floor(F.get(c, F.lit(0)) / epsilon) for c in ("low", "high"))
    spans = blocks.select(*group, "block", "low", "high")
    left = spans.withColumn("cell", F.explode(F.sequence(first - 1, last + 1)))
    right = spans.withColumn("cell", F.explode(F.sequence(first, last))).select(
        *group, "cell", F.col("block").alias("other"), F.col("low").alias("low2"), F.col("high").alias("high2"))
    gaps = F.transform(F.arrays_zip("low", "high", "low2", "high2"), lambda b: F.greatest(
        F.lit(0.0), b["low"] - b["high2"], b["low2"] - b["high"]))
    square = F.aggregate(gaps, F.lit(0.0), lambda t, x: t + F.coalesce(x * x, F.lit(0.0)))
    meetings = (left.join(right, [*group, "cell"]).where((F.col("block") <= F.col("other")) & (square <= epsilon * epsilon))
                .select(*group, "block", "other").distinct())
    left = blocks.select(*group, "block", F.struct(*columns).alias("left"))
    right = blocks.select(*group, F.col("block").alias("other"), F.struct(*columns).alias("right"))
    pairs = (meetings.join(left, [*group, "block"]).join(right, [*group, "other"])
             .select("left.*", F.when(F.col("block") != F.col("other"), F.col("right")).alias("right")))

    def meet(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                *one, other = (c[i].as_py() for c in batch.columns)
                yield _Meeting(_side(*one), other and _side(*other.values()), least, leaf).result()

    found = stored(pairs.mapInArrow(meet, "rep bigint, links bigint, linked bigint"), "meetings")
    components = connected_components(found.select(F.col("rep").alias("a"), F.col("linked").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    answers = (distinct.select(*same, "rep", "copies").join(links, "rep", "left")
               .join(components, F.col("rep") == F.col("node"), "left")
               .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "rep").alias("component_id")))
    linked = valid.select("vec_id", *same).join(answers, same).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
