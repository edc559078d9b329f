"""Best-two-fit packing of tokenised documents into training sequences.

Pieces of one length are interchangeable, so the packing is decided on the
table of piece counts by length: at most one row for each length a sequence can
hold, however large the corpus.  A bin is filled greedily with the longest
pieces that fit; then its smallest piece makes way for two unpacked ones, if two
fill the widened gap more tightly.  The same bin is repeated for as long as its
pieces last, which bounds the plan, too.  Spark then numbers the pieces of each
length and looks up every piece's place in the plan."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.llm.common import number_within, stored
from boxframe.llm.tokens import KEPT_WORDS, encoder_for

PIECES = "doc_id bigint, piece int, start bigint, length bigint, tokens binary"
PLAN = "plan_length bigint, first bigint, last bigint, each bigint, first_sequence bigint, place bigint"
ROWS_A_BUCKET = 100_000
BATCH_BYTES = 4 << 20  # of token ids that a task hands on at once


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                 kept_words: int = KEPT_WORDS) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut what is longer than ``capacity``.

    Every document is its ids and then ``end_id``; a null text is an empty one.
    Returns doc_id, piece (from 0), start (ids before the piece), length, and
    tokens: the ids as little-endian unsigned 32-bit numbers.  Repeated rows
    give repeated pieces; other columns are ignored.  A worker remembers the ids of
    ``kept_words`` words: fewer take less memory and more time."""
    with open(tokenizer_file, "rb") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast((tokenizer_file, f.read(), kept_words))
    end, width = np.array([end_id], dtype="<u4").tobytes(), 4 * capacity
    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                          ["doc_id", "piece", "start", "length", "tokens"])

    def cut(batches):
        encoder = encoder_for(*tokenizer.value)
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(*batch.columns):
                tokens = encoder.encode(text.as_py() or "") + end
                for i in range(0, len(tokens), width):
                    part = tokens[i:i + width]
                    rows.append((doc_id.as_py(), i // width, i // 4, len(part) // 4, part))
                    held += len(part)
                    if held >= BATCH_BYTES:
                        yield as_batch(rows)
                        rows, held = [], 0
            if rows:
                yield as_batch(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def _fill(left: np.ndarray, capacity: int) -> list[int]:
    """The lengths in the next bin, by best-two-fit over the counts ``left``."""
    left, room, bin_ = left.copy(), capacity, []
    while room and (fits := np.flatnonzero(left[:room + 1])).size:
        size = int(fits[-1])
        times = min(int(left[size]), room // size)
        bin_ += [size] * times
        left[size] -= times
        room -= size * times
    if room and bin_:
        gap = room + bin_[-1]
        nearest = np.maximum.accumulate(np.where(left > 0, np.arange(len(left)), 0))
        one = np.flatnonzero(left[:gap])
        two = nearest[np.minimum(gap - one, len(left) - 1)]
        two = np.where((two == one) & (left[one] < 2), nearest[one - 1], two)
        total = np.where(two > 0, one + two, 0)
        if total.size and total.max() > bin_[-1]:
            best = int(total.argmax())
            bin_ = sorted([*bin_[:-1], int(one[best]), int(two[best])], reverse=True)
    return bin_


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Where the pieces of each length go, as ``PLAN`` rows: of a length's pieces,
    those numbered ``first`` to ``last`` lie ``each`` to a sequence, from ``place`` on."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    used, sequence, plan = np.zeros_like(left), 0, []
    while left.any():
        sizes, each = np.unique(_fill(left, capacity), return_counts=True)
        times = int((left[sizes] // each).min())
        place = 0
        for size, n in zip(sizes.tolist(), each.tolist()):
            plan.append((size, int(used[size]), int(used[size]) + n * times - 1, n, sequence, place))
            place += size * n
            used[size] += n * times
            left[size] -= n * times
        sequence += times
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, length and any more
    columns): every piece lies whole in one sequence of at most ``capacity``
    tokens, without gaps.  Lengths must be from 1 to ``capacity``.  An empty table
    gives an empty one.  Further columns keep their values whatever they are
    called, but for sequence_id and offset, which are replaced."""
    spark = pieces.sparkSession
    pieces = stored(pieces, "pieces")
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = spark.createDataFrame(plan_sequences(counts, capacity), PLAN)
    buckets = 1 + sum(counts.values()) // ROWS_A_BUCKET
    # The piece travels as one value, so that its columns cannot be mistaken for those of the plan.
    whole = pieces.select("length", "doc_id", "piece", F.struct("*").alias("row"))
    numbered = number_within(whole, "length", ["doc_id", "piece"], buckets, "_n")
    since = F.col("_n") - F.col("first")
    return (numbered.join(F.broadcast(plan), (F.col("length") == F.col("plan_length"))
                          & F.col("_n").between(F.col("first"), F.col("last")))
            .select(*[F.col("row")[c].alias(c) for c in pieces.columns if c not in ("sequence_id", "offset")],
                    (F.col("first_sequence") + F.floor(since / F.col("each"))).alias("sequence_id"),
                    (F.col("place") + since % F.col("each") * F.col("length")).alias("offset")))
