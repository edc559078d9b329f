"""Fill-in-the-middle training texts: a document's middle moves to its end.

Cuts are drawn in characters, but texts arrive and leave as UTF-8 bytes.  A
rolling hash splits a text into chunks whose bounds hang on nothing but the bytes
around them, so texts that share a passage share its chunks.  How many
characters a chunk holds is remembered under its content; the sums over a
text's chunks give its length and the chunk in which each cut falls, and only
that chunk is decoded."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKERS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
MEAN_BITS = 9          # a chunk ends at one byte in 2 ** MEAN_BITS
LEAST, MOST = 32, 4096  # bytes between two bounds of the hash; bytes of a chunk
BLOCK = 1 << 20        # bytes hashed at once
KEPT_CHUNKS = 20_000   # counts that a task remembers, with chunks of about 10 MB
BATCH_BYTES = 8 << 20  # of texts that a task hands on at once
ARRANGED = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def _starts_character(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def chunk_ends(data: np.ndarray) -> list[int]:
    """Where the chunks of UTF-8 bytes end; no character is split.

    The hash of the 32 bytes up to each place sums them shifted by their distance,
    built up by doubling.  A bound stands where its top bits are 0, unless another
    stood close before it; longer stretches without one are cut at even steps."""
    bounds = [0]
    for at in range(0, len(data), BLOCK):
        block = data[max(0, at - 31 - LEAST):at + BLOCK]
        hashes = block.astype(np.uint32) * np.uint32(0x9E3779B1)
        for step in (1, 2, 4, 8, 16):
            hashes[step:] += hashes[:-step] << np.uint32(step)
        hits = np.flatnonzero(hashes[:-1] >> np.uint32(32 - MEAN_BITS) == 0) + 1
        hits = hits[(hits >= 32) & _starts_character(block[hits])]
        if len(hits):
            hits = hits[np.diff(hits, prepend=-LEAST) >= LEAST] + max(0, at - 31 - LEAST)
            bounds += hits[hits > max(at, bounds[-1])].tolist()
    ends = []
    for start, end in zip(bounds, [*bounds[1:], len(data)]):
        while end - start > MOST:
            start += MOST
            while data[start] & 0xC0 == 0x80:
                start -= 1
            ends.append(start)
        ends.append(end)
    return ends


class ChunkCounts:
    """Characters of chunks, remembered by the chunks' whole content."""

    def __init__(self):
        self.known: dict[bytes, int] = {}

    def count(self, chunk: bytes) -> int:
        n = self.known.get(chunk)
        if n is None:
            if len(self.known) >= KEPT_CHUNKS:
                self.known.clear()
            n = self.known[chunk] = int(np.count_nonzero(_starts_character(np.frombuffer(chunk, dtype=np.uint8))))
        return n


class CharacterIndex:
    """Finds the byte at which a character of a text starts, from its chunks' counts."""

    def __init__(self, data: bytes, counts: ChunkCounts):
        self.data = data
        self.ends = chunk_ends(np.frombuffer(data, dtype=np.uint8))
        self.starts = [0, *self.ends[:-1]]
        self.before = np.cumsum([0] + [counts.count(data[a:b]) for a, b in zip(self.starts, self.ends)])

    def __len__(self) -> int:
        return int(self.before[-1])

    def byte_of(self, character: int) -> int:
        if character >= len(self):
            return len(self.data)
        i = int(np.searchsorted(self.before, character, side="right")) - 1
        chunk = self.data[self.starts[i]:self.ends[i]].decode("utf-8")
        return self.starts[i] + len(chunk[:character - int(self.before[i])].encode("utf-8"))


def _draws(seed: int, doc_id: int | None) -> list[int]:
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def arrange(data: bytes, doc_id: int | None, counts: ChunkCounts, seed: int, plain: int, suffix_first: int,
            markers: tuple[str, str, str]) -> tuple:
    """One document's (n, form, prefix_chars, middle_chars, output)."""
    one, two, kind, order = _draws(seed, doc_id)
    index = CharacterIndex(data, counts)
    n = len(index)
    p, s, m = (mark.encode() for mark in markers)
    if not n or p in data or s in data or m in data or kind % 100 >= 100 - plain:
        return n, "plain", None, None, data
    low, high = sorted((one % (n + 1), two % (n + 1)))
    a, b = index.byte_of(low), index.byte_of(high)
    prefix, middle, suffix = data[:a], data[a:b], data[b:]
    if order % 100 < suffix_first:
        return n, "spm", low, high - low, b"".join((s, suffix, p, prefix, m, middle))
    return n, "psm", low, high - low, b"".join((p, prefix, s, suffix, m, middle))


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20,
                   markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Arrange ``docs`` (doc_id, text) for fill-in-the-middle training.

    Both cuts are drawn from a digest of ``seed`` and doc_id, so reruns agree.  ``plain``
    percent of the documents stay as they are (form plain), as do empty ones and
    those that hold one of the ``markers``; of the rest, ``suffix_first`` percent have
    their suffix before the prefix (spm), the others after it (psm).  Returns
    doc_id, n (characters), form, prefix_chars, middle_chars and output, one row for
    each input row.  Null texts count as empty ones, a null doc_id as an empty one;
    other columns are ignored."""
    def arranged(batches):
        counts = ChunkCounts()
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(*batch.columns):
                data = (text.as_py() or "").encode("utf-8")
                rows.append((doc_id.as_py(), *arrange(data, doc_id.as_py(), counts, seed, plain, suffix_first, markers)))
                held += len(data)
                if held >= BATCH_BYTES:
                    yield _as_batch(rows)
                    rows, held = [], 0
            if rows:
                yield _as_batch(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(arranged, ARRANGED)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def original_text(output: str = "output", form: str = "form", markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text from which ``output`` was arranged, put together again."""
    parts = F.split(F.col(output), "|".join(re.escape(m) for m in markers), -1)
    return (F.when(F.col(form) == "psm", F.concat(F.get(parts, 1), F.get(parts, 3), F.get(parts, 2)))
            .when(F.col(form) == "spm", F.concat(F.get(parts, 2), F.get(parts, 3), F.get(parts, 1)))
            .otherwise(F.col(output)))
