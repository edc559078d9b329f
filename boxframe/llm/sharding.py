"""Sharding by histogram sort: equal bytes to each shard, equal texts side by side.

Documents are ordered by a 62-bit key, the text's hash before the id's.  Splitters
between shards start anywhere in the key range; each pass counts the exact bytes
in ``PROBES`` cells of every open range and narrows it to the cell in which the
wanted number of bytes is reached, until a cell's edge is close enough.  Only
then do rows move, once.  A text's copies part only where they alone hold more
than the tolerance allows: then the id bits of the key divide them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.llm.common import number_within, stored

KEY_BITS = 62
ID_BITS = 22
PROBE_BITS = 11
ROWS_A_BUCKET = 100_000


def _splitters(rows: DataFrame, total: int, shards: int, tolerance: float) -> list[int]:
    """Keys at which the shards after the first begin."""
    wanted = [total * i // shards for i in range(1, shards)]
    # For each splitter: the range's first key, and the bytes before that key.
    found, open_, bits = {}, {i: (0, 0) for i in range(len(wanted))}, KEY_BITS
    while open_:
        step = max(0, bits - PROBE_BITS)
        starts = sorted({low for low, _ in open_.values()})
        low = F.lit(None).cast("long")
        for start in starts:
            low = F.when((F.col("key") >= start) & (F.col("key") < start + (1 << bits)), start).otherwise(low)
        cells = (rows.select("size", low.alias("low"), F.shiftright(F.col("key") - low, step).alias("cell"))
                 .where("low is not null").groupBy("low", "cell").agg(F.sum("size").alias("size")).collect())
        by_range = {start: sorted((r.cell, r.size) for r in cells if r.low == start) for start in starts}
        for i, (start, before) in list(open_.items()):
            for cell, size in by_range[start]:
                if before + size >= wanted[i]:
                    break
                before += size
            edges = [(abs(before - wanted[i]), start + (cell << step)),
                     (abs(before + size - wanted[i]), start + ((cell + 1) << step))]
            if min(edges)[0] <= tolerance * total / shards or step == 0:
                found[i] = min(edges)[1]
                del open_[i]
            else:
                open_[i] = (edges[0][1], before)
        bits = step
    return [found[i] for i in range(len(wanted))]


def shard_by_bytes(rows: DataFrame, shards: int = 8, tolerance: float = 0.001) -> DataFrame:
    """Add shard (from 0) and slot (from 0 in each shard, without gaps) to ``rows``.

    ``rows`` has doc_id, size (above 0), text_hash (a long, alike for texts that
    belong together) and any more columns, which keep their values whatever they are
    called, but for shard and slot.  Shards hold equal sums of size, to within
    ``tolerance`` of a shard or one row.  An empty table gives an empty one."""
    key = (F.shiftleft(F.shiftrightunsigned("text_hash", 64 - KEY_BITS + ID_BITS), ID_BITS)
           + F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - ID_BITS))
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    keyed = stored(rows.select(F.struct(*kept).alias("row"), key.alias("key")), "sizes")
    sizes = keyed.select("key", "row.size")
    total, n = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    shard = F.lit(0)
    for splitter in _splitters(sizes, total, shards, tolerance) if n else []:
        shard = shard + (F.col("key") >= splitter).cast("int")
    placed = number_within(keyed.select("row", "row.doc_id", "row.text_hash", shard.alias("shard")), "shard",
                           ["doc_id", "text_hash"], 1 + n // ROWS_A_BUCKET, "slot")
    return placed.select(*[F.col("row")[c].alias(c) for c in kept], "shard", "slot")


def document_sizes(docs: DataFrame) -> DataFrame:
    """What sharding needs of ``docs`` (doc_id, text): its UTF-8 bytes plus one for
    the separator as size, text_crc32 and text_hash; null texts are empty ones."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
