"""Joins of two box tables that keep only pairs with IoU >= t.

An image has few truth boxes, so its boxes are joined by their keys alone and each row
travels once.  Keys with more than ``JOINED_BOXES`` rows on the right side would give an
all-pairs product; their boxes are joined by place and size instead.

For t > 0, boxes with IoU >= t have widths and heights within a factor t of each other, and
overlap by at least t times the larger width and height.  A left box has one level (its width on a
logarithmic scale) and one cell (where it starts, in steps of the largest width of that level)
for each axis.  A right box is repeated for every level and cell that a partner may have, so
every pair meets exactly once.  For t <= 0 every pair qualifies and the keys alone are used."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.functions.geometry import box_iou

LEFT_BOX = ("lx1", "ly1", "lx2", "ly2")
RIGHT_BOX = ("rx1", "ry1", "rx2", "ry2")
JOINED_BOXES = 2_000  # right boxes of one key that every left box is compared with

# Narrower boxes count as this wide, so that cell numbers of frame coordinates stay far inside a long.
MIN_WIDTH = 1e-6
_CELL = ("_x_level", "_x_cell", "_y_level", "_y_cell")


def _usable(box: Sequence[str]):
    x1, y1, x2, y2 = (F.col(c) for c in box)
    return x1.isNotNull() & y1.isNotNull() & x2.isNotNull() & y2.isNotNull() & (x2 - x1 > 0) & (y2 - y1 > 0)


def _base(threshold: float) -> float:
    return max(1.0 / threshold, 1.25)


def _level(width, base: float):
    return F.floor(F.log(F.greatest(width, F.lit(MIN_WIDTH))) / F.lit(math.log(base))).cast("int")


def _step(level, base: float):
    return F.pow(F.lit(base), level + 1)


def placed_once(df: DataFrame, box: Sequence[str], threshold: float) -> DataFrame:
    """Usable boxes with the level and cell of each axis."""
    base, out = _base(threshold), df.where(_usable(box))
    for axis, (a, b) in zip("xy", ((box[0], box[2]), (box[1], box[3]))):
        out = out.withColumn(f"_{axis}_level", _level(F.col(b) - F.col(a), base))
        out = out.withColumn(f"_{axis}_cell", F.floor(F.col(a) / _step(F.col(f"_{axis}_level"), base)))
    return out


def placed_for_partners(df: DataFrame, box: Sequence[str], threshold: float) -> DataFrame:
    """Usable boxes, repeated for every level and cell where ``placed_once`` may put a partner."""
    base, out = _base(threshold), df.where(_usable(box))
    for axis, (a, b) in zip("xy", ((box[0], box[2]), (box[1], box[3]))):
        start, width = F.col(a), F.col(b) - F.col(a)
        # A little more on both sides than exact numbers need, for rounding.
        levels = F.sequence(_level(width * (threshold * (1 - 1e-9)), base), _level(width / (threshold * (1 - 1e-9)), base))
        out = out.withColumn(f"_{axis}_level", F.explode(levels))
        step = _step(F.col(f"_{axis}_level"), base)
        slack = step * 1e-6 + F.abs(start) * 1e-14
        out = out.withColumn(f"_{axis}_cell", F.explode(F.sequence(
            F.floor((start - step * (1 - threshold) - slack) / step), F.floor((start + width * (1 - threshold) + slack) / step))))
    return out


def overlap_pairs(left: DataFrame, right: DataFrame, on: Sequence[str], threshold: float,
                  left_box: Sequence[str] = LEFT_BOX, right_box: Sequence[str] = RIGHT_BOX,
                  extra_condition=None, joined_boxes: int | None = None) -> DataFrame:
    """All pairs of a ``left`` and a ``right`` row with equal ``on`` keys and
    IoU >= ``threshold`` (null IoU never qualifies), with the IoU as ``iou``.
    Keys with more than ``joined_boxes`` right rows are joined by place and size.

    Column names other than ``on`` must differ between the two sides."""
    from boxframe.operators.annotations import small_dimension

    on = list(on)

    def joined(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
        iou = box_iou(tuple(F.col(f"l.{c}") for c in left_box), tuple(F.col(f"r.{c}") for c in right_box))
        # The optimizer can't estimate how many boxes the label documents hold, so it may not broadcast them.
        both = a.alias("l").join(b.hint("shuffle_hash").alias("r"), [F.col(f"l.{k}") == F.col(f"r.{k}") for k in keys])
        if extra_condition is not None:
            both = both.where(extra_condition)
        out = both.select(*[F.col(f"l.{c}") for c in left.columns], *[F.col(f"r.{c}") for c in right.columns if c not in on],
                          iou.alias("iou"))
        return out.where(F.col("iou").isNotNull() & (F.col("iou") >= threshold))

    if threshold <= 0:
        return joined(left, right, on)
    most = JOINED_BOXES if joined_boxes is None else joined_boxes
    many = right.groupBy(*on).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most).select(*on)
    if many.isEmpty():
        return joined(left, right, on)
    many = small_dimension(many)
    few = joined(left.join(many, on, "left_anti").select(*left.columns), right.join(many, on, "left_anti").select(*right.columns), on)
    return few.unionByName(joined(placed_once(left.join(many, on, "left_semi"), left_box, threshold),
                                  placed_for_partners(right.join(many, on, "left_semi"), right_box, threshold), [*on, *_CELL]))


def without_overlaps(left: DataFrame, right: DataFrame, on: Sequence[str], threshold: float, condition) -> DataFrame:
    """The ``left`` rows that have IoU >= ``threshold`` with no ``right`` row of equal ``on`` keys for
    which ``condition`` holds.  Both sides may have many boxes of one key."""
    keys, placed = list(on), left
    if threshold > 0:
        keys += _CELL
        # Boxes without an area overlap nothing.
        flat = left.where(~F.coalesce(_usable(LEFT_BOX), F.lit(False)))
        placed, right = placed_once(left, LEFT_BOX, threshold), placed_for_partners(right, RIGHT_BOX, threshold)
    iou = box_iou(tuple(F.col(f"l.{c}") for c in LEFT_BOX), tuple(F.col(f"r.{c}") for c in RIGHT_BOX))
    match = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in keys] + [iou >= threshold, condition]
    kept = placed.alias("l").join(right.alias("r"), match, "left_anti").select(*left.columns)
    return kept.unionByName(flat) if threshold > 0 else kept
