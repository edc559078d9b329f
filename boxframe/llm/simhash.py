"""SimHash near-duplicates by multi-index hashing.

A document's 64-bit fingerprint holds the majority bits of its shingles' hashes.
Fingerprints at most three bits apart differ by at most one bit in one of their
halves, so each half is a table: a fingerprint looks up its own half and every
value in the ball of radius one around it, and what the tables return is
compared in full.  Of two halves one bit apart, one has that bit set; clearing
set bits alone therefore covers the ball from one side and halves the look-ups."""

from __future__ import annotations

from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.llm.common import rows_like, stored
from boxframe.llm.components import connected_components

HALF_BITS = 32
BLOCK = 1 << 16
LANES = np.uint64(0x0101010101010101)


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of ``hashes`` have each of the 64 bits set, lowest bit first."""
    whole = np.zeros(-(-len(hashes) // 255) * 255, dtype=np.uint64)
    whole[:len(hashes)] = hashes
    counts = np.empty((8, 8), dtype=np.int64)
    for shift in range(8):  # eight bits at once, each summed in a byte of its own
        lanes = ((whole >> np.uint64(shift)) & LANES).reshape(-1, 255).sum(axis=1, dtype=np.uint64)
        counts[:, shift] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.reshape(64)


def fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of a text's lower-cased shingles of ``words`` words, as a signed
    64-bit number; a shorter text is one shingle, and one without words gives 0."""
    from xxhash import xxh64_intdigest

    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) >= words else iter([b" ".join(parts)])
    hashes, ones, n = map(partial(xxh64_intdigest, seed=42), shingles), np.zeros(64, dtype=np.int64), 0
    while len(block := np.fromiter(islice(hashes, BLOCK), dtype=np.uint64)):
        ones += _bit_counts(block)
        n += len(block)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id, fingerprint (a long) and text_hash of every row of ``docs`` (doc_id, text)."""
    def of(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([fingerprint(t.as_py(), words) for t in batch.column(1)], pa.int64()), batch.column(2)],
                ["doc_id", "fingerprint", "text_hash"])

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text"))
    return rows.mapInArrow(of, "doc_id bigint, fingerprint bigint, text_hash bigint")


def _halves(prints: DataFrame, ball: bool) -> DataFrame:
    """Table entries (half, value) of fingerprints, or with ``ball`` their look-ups."""
    tables = []
    for half in (0, 1):
        value = F.shiftrightunsigned(F.col("fingerprint"), HALF_BITS * half).bitwiseAND((1 << HALF_BITS) - 1)
        near = [F.when(value.bitwiseAND(1 << bit) != 0, value.bitwiseXOR(F.lit(1 << bit))) for bit in range(HALF_BITS)]
        values = F.array_compact(F.array(value, *near)) if ball else F.array(value)
        tables.append(prints.select("fingerprint", F.lit(half).alias("half"), F.explode(values).alias("value")))
    return tables[0].union(tables[1])


def near_duplicates(docs: DataFrame, words: int = 3, most_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id of ``docs`` (doc_id, text): the smallest
    doc_id that links of at most ``most_bits`` (up to 3) differing bits reach.

    Two more columns are component, a fingerprint that names the group, and
    text_hash.  Null texts are empty ones; rows that repeat a doc_id share a group
    only where their fingerprints link; component_id is null where no row of a group
    has a doc_id.  Other columns are ignored."""
    if not 0 <= most_bits <= 3:
        raise ValueError("two tables with balls of radius 1 find up to 3 differing bits")
    rows = stored(fingerprints(docs, words), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    table = _halves(prints, ball=False).withColumnRenamed("fingerprint", "other")
    links = (_halves(prints, ball=True).join(table, ["half", "value"])
             .where((F.col("fingerprint") != F.col("other"))
                    & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= most_bits)))
    groups = connected_components(links.select(F.col("fingerprint").alias("a"), F.col("other").alias("b")))
    groups = stored(prints.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")), "groups")
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(groups.join(smallest, "component").select("fingerprint", "component_id", "component"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id", "component", "text_hash")


def drop_near_duplicates(docs: DataFrame, words: int = 3, most_bits: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with all its columns.

    The row with the smallest doc_id stays (null last); of several under one
    doc_id, the text with the smallest hash."""
    first = near_duplicates(docs, words, most_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = first.groupBy("component", "doc_id").agg(F.min("text_hash").alias("text_hash"))
    return rows_like(docs, kept.select(F.xxhash64("doc_id").alias("id_hash"), "text_hash"),
                     id_hash=F.xxhash64("doc_id"), text_hash=F.xxhash64("text"))
