"""Text columns: percentage labels, plain decimals and path pieces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxframe.config import DATA_ROOT


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def share_percent(count, total) -> Column:
    """count * 100 / total as a double, in that order; 0 when total is 0."""
    return F.when(_c(total) > 0, _c(count).cast("double") * 100 / _c(total)).otherwise(F.lit(0.0))


def percent_label(count, percentage) -> Column:
    """'12 (34.50%)': the count and the percentage rounded half to even."""
    return F.format_string("%d (%.2f%%)", _c(count), F.bround(_c(percentage), 2))


def plain_decimal(c) -> Column:
    """A double printed without exponent and without trailing zeros,
    e.g. 0.00078125 rather than 7.8125E-4; the value parses back exactly,
    since the digits are those of the double's own text form."""
    c = _c(c)
    text = c.cast("string")
    digits = F.regexp_replace(F.replace(F.regexp_extract(text, r"^-?([\d.]+)", 1), F.lit("."), F.lit("")), "0+$", "")
    exponent = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
    # With an exponent the text has one digit before the point.
    whole = exponent + 1
    expanded = (F.when(exponent < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -whole), digits))
                .when(F.length(digits) <= whole, F.rpad(digits, whole, F.lit("0")))
                .otherwise(F.concat(F.substring(digits, F.lit(1), whole), F.lit("."),
                                    F.substring(digits, whole + 1, F.length(digits)))))
    sign = F.when(c < 0, "-").otherwise("")
    # Few numbers have an exponent, so the others are told apart first, without a pattern.
    return (F.when(c == 0, "0")
            .when(~text.contains("E"), F.when(text.endswith(".0"), F.left(text, F.length(text) - 2)).otherwise(text))
            .otherwise(F.concat(sign, expanded)))


def file_name(path) -> Column:
    """Last component of a slash-separated path."""
    return F.regexp_extract(_c(path), r"([^/]*)$", 1)


def parent_dir(path) -> Column:
    """Everything before the last slash."""
    return F.regexp_extract(_c(path), r"^(.*)/[^/]*$", 1)


def image_folder(split, root: str = DATA_ROOT) -> Column:
    """ROOT/images/all/<split>."""
    return F.concat(F.lit(f"{root}/images/all/"), _c(split))


def image_file_path(split, image_id, root: str = DATA_ROOT) -> Column:
    """ROOT/images/all/<split>/<image_id>."""
    return F.concat(image_folder(split, root), F.lit("/"), _c(image_id))


def label_path_for(image_path) -> Column:
    """Image path to label path: every 'images' becomes 'labels' and every
    '.jpg' becomes '.txt'."""
    return F.replace(F.replace(_c(image_path), F.lit("images"), F.lit("labels")), F.lit(".jpg"), F.lit(".txt"))
