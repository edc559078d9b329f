"""Box geometry as Spark column expressions.

Everything here is a built-in expression, so it stays inside whole-stage
codegen; no Python runs per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxframe.config import IMG_HEIGHT, IMG_WIDTH


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null, so that bad coordinates cannot win comparisons."""
    return F.nanvl(_c(c), F.lit(None).cast("double"))


def box_area(x1, y1, x2, y2) -> Column:
    """Signed area (x2 - x1) * (y2 - y1); swapped corners give a negative area."""
    return (_c(x2) - _c(x1)) * (_c(y2) - _c(y1))


def box_iou(a: tuple, b: tuple) -> Column:
    """Intersection over union of two boxes given as (x1, y1, x2, y2) columns.

    Overlap sides are clamped at 0, areas are not; the result is 0 when the
    union is not positive and null when any corner is null."""
    ax1, ay1, ax2, ay2 = (_c(v) for v in a)
    bx1, by1, bx2, by2 = (_c(v) for v in b)
    iw = F.greatest(F.least(ax2, bx2) - F.greatest(ax1, bx1), F.lit(0.0))
    ih = F.greatest(F.least(ay2, by2) - F.greatest(ay1, by1), F.lit(0.0))
    inter = iw * ih
    union = box_area(ax1, ay1, ax2, ay2) + box_area(bx1, by1, bx2, by2) - inter
    any_null = (ax1.isNull() | ay1.isNull() | ax2.isNull() | ay2.isNull()
                | bx1.isNull() | by1.isNull() | bx2.isNull() | by2.isNull())
    return (F.when(any_null, F.lit(None).cast("double"))
            .when(union > 0, inter / union)
            .otherwise(F.lit(0.0)))


def box_geometry(x1="bbox_x1", y1="bbox_y1", x2="bbox_x2", y2="bbox_y2",
                 img_w="img_width", img_h="img_height") -> dict[str, Column]:
    """Centre, size and their forms normalised by the image size; signed, unclipped."""
    x1, y1, x2, y2 = _c(x1), _c(y1), _c(x2), _c(y2)
    w = _c(img_w).cast("double")
    h = _c(img_h).cast("double")
    cx = (x1 + x2) / 2
    cy = (y1 + y2) / 2
    bw = x2 - x1
    bh = y2 - y1
    return {
        "center_x": cx, "center_y": cy, "width": bw, "height": bh,
        "center_x_norm": F.try_divide(cx, w), "center_y_norm": F.try_divide(cy, h),
        "width_norm": F.try_divide(bw, w), "height_norm": F.try_divide(bh, h),
    }


def scale_first_corners(cx="norm_cx", cy="norm_cy", w="norm_w", h="norm_h",
                        img_w: int = IMG_WIDTH, img_h: int = IMG_HEIGHT) -> dict[str, Column]:
    """Normalised centre and size to float pixel corners, scaling first:
    cx*W - (w*W)/2, as the prediction reader computes them."""
    cx, cy, w, h = _c(cx), _c(cy), _c(w), _c(h)
    return {
        "bbox_x1": cx * img_w - (w * img_w) / 2,
        "bbox_y1": cy * img_h - (h * img_h) / 2,
        "bbox_x2": cx * img_w + (w * img_w) / 2,
        "bbox_y2": cy * img_h + (h * img_h) / 2,
    }


def truncate_to_long(c) -> Column:
    """Truncation toward zero; null for NaN or infinity instead of an ANSI error."""
    c = _c(c)
    finite = ~F.isnan(c) & (F.abs(c) < F.lit(9.2e18))
    return F.when(finite, c.cast("long"))


def subtract_first_corners(cx="cx", cy="cy", w="w", h="h",
                           img_w: int = IMG_WIDTH, img_h: int = IMG_HEIGHT) -> dict[str, Column]:
    """Normalised centre and size to integer pixel corners, subtracting first
    and truncating toward zero: int((cx - w/2) * W), as the label check does."""
    cx, cy, w, h = _c(cx), _c(cy), _c(w), _c(h)
    return {
        "x1": truncate_to_long((cx - w / 2) * img_w),
        "y1": truncate_to_long((cy - h / 2) * img_h),
        "x2": truncate_to_long((cx + w / 2) * img_w),
        "y2": truncate_to_long((cy + h / 2) * img_h),
    }
