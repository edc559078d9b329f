"""Label documents stored as JSON: one array per split file, or JSON Lines.

Both readers return the ``label_docs`` table shape (entry_id, split, name,
timestamp, attributes, labels) with the declared schema, so everything
downstream is the same as for the Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxframe.operators.ranking import running_totals
from boxframe.sources.tables import LABEL_DOCS

# One label document item: the table schema without entry_id and split.
_ITEM = T.StructType([f for f in LABEL_DOCS.fields if f.name not in ("entry_id", "split")])


def json_array_items(spark: SparkSession, path: str) -> DataFrame:
    """The items (objects) of a JSON array file as ``pos``, from 0, and ``item``, their text.

    Several tasks read one file: it is cut at closing braces, which any task can
    find.  A brace inside a string closes nothing, and whether a piece starts inside one
    hangs on the quotes before it, so both are running sums over the pieces: first of
    the quotes, then of the braces that count.  An item ends where all braces are closed."""
    pieces = spark.read.option("lineSep", "}").text(path).select(
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"), "value")
    plain = F.regexp_replace("value", r"\\.", "")  # without escaped characters
    quotes = F.length(plain) - F.length(F.replace(plain, F.lit('"'), F.lit("")))
    pieces = running_totals(pieces.withColumns({"plain": plain, "quotes": quotes % 2}), ["block", "row"], sums=["quotes"], rank_col="n")
    quoted = (F.col("cum_quotes") - F.col("quotes")) % 2 == 1
    outside = F.regexp_replace(F.when(quoted, F.concat(F.lit('"'), "plain")).otherwise(F.col("plain")), r'"[^"]*(?:"|$)', "")
    opened = F.length(outside) - F.length(F.replace(outside, F.lit("{"), F.lit("")))
    closes = (F.col("cum_quotes") % 2 == 0).cast("int")
    levels = running_totals(pieces.select("n", "value", (opened - closes).alias("depth"), closes.alias("closes")), ["n"],
                            sums=["depth"], rank_col="_again")
    ends = ((F.col("cum_depth") == 0) & (F.col("closes") == 1)).cast("int")
    numbered = running_totals(levels.select("n", "value", ends.alias("ends")), ["n"], sums=["ends"], rank_col="_again")
    items = numbered.groupBy((F.col("cum_ends") - F.col("ends")).cast("long").alias("pos")).agg(
        F.array_sort(F.collect_list(F.struct("n", "value"))).alias("pieces"), F.max("ends").alias("whole"))
    text = F.concat(F.array_join(F.transform("pieces", lambda x: x["value"]), "}"), F.lit("}"))
    return items.where("whole = 1").select("pos", F.regexp_replace(text, r"^[\s\[,\x{FEFF}]+", "").alias("item"))


def read_label_json(spark: SparkSession, path: str, split: str, first_entry_id: int = 0) -> DataFrame:
    """A split's label document, a JSON array of items, as label_docs rows.

    ``entry_id`` is the item's place in the array (plus ``first_entry_id``).
    A large document is read by many tasks, which share it out by its items."""
    items = json_array_items(spark, path).select("pos", F.from_json("item", _ITEM).alias("item"))
    return items.select((F.col("pos") + first_entry_id).cast("long").alias("entry_id"), F.lit(split).alias("split"),
                        *[F.col(f"item.{f.name}").alias(f.name) for f in _ITEM.fields])


def read_label_json_lines(spark: SparkSession, path: str, split: str) -> DataFrame:
    """Label documents as JSON Lines (one item per line), read in parallel.

    ``entry_id`` follows the file order (increasing within and across
    files, not consecutive); use it for ordering, not as a count."""
    rows = spark.read.schema(_ITEM).json(path)
    return rows.select(F.monotonically_increasing_id().alias("entry_id"), F.lit(split).alias("split"),
                       *[F.col(f.name) for f in _ITEM.fields])


def union_splits(*splits: DataFrame) -> DataFrame:
    """Append the label documents (or annotation tables) of several splits,
    keeping duplicates, matching columns by name."""
    out = splits[0]
    for df in splits[1:]:
        out = out.unionByName(df)
    return out
