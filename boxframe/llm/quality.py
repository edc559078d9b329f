"""Text quality by a convolutional network over bytes, in numpy.

Learned filters slide over a document's UTF-8 bytes.  Their strongest answers in
each of many overlapping chunks describe the chunk; the highest, mean and lowest
description over all chunks of the document give one probability.  The chunks
cover the whole text, however long it is."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.llm.common import held_out, labelled_sample

WIDTH = 6       # bytes that a filter sees
FILTERS = 16
HALF = 256      # a chunk is two halves, and shares each with a neighbour
SAMPLE = 2500   # texts of either label to learn from
SAMPLE_BYTES = 20_000
STEPS = 320
CLEAN = 2.0     # times that losing a good text weighs as much as keeping a bad one


def _halves(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, each text filled up with zeros to whole halves, and the first half of each.

    Zeros before a text, too, keep filters from seeing the end of one and the start of the next."""
    data = [(t or "").encode() for t in texts]
    sizes = np.array([-(-(len(d) + WIDTH - 1) // HALF) for d in data])
    room = np.zeros(int(sizes.sum()) * HALF + WIDTH, dtype=np.uint8)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
    for start, d in zip((starts * HALF + WIDTH - 1).tolist(), data):
        room[start:start + len(d)] = np.frombuffer(d, dtype=np.uint8)
    return room, starts


def _brevity(texts: list[str | None]) -> np.ndarray:
    """Near 1 for texts of a few bytes, whose filters had little to answer to, and near 0 for long ones."""
    return np.array([32 / (32 + len(t or "")) for t in texts], dtype=np.float32)


def _chunks(n: int, starts: np.ndarray) -> np.ndarray:
    """For each half, the other half of its chunk: the next one, or itself where a text ends."""
    other = np.arange(1, n + 1)
    other[np.append(starts[1:], n) - 1] -= 1
    return other


@dataclass
class ByteNetwork:
    filters: np.ndarray  # WIDTH x 256 x FILTERS
    bias: np.ndarray     # FILTERS
    weights: np.ndarray  # 3 x FILTERS, for the highest, mean and lowest chunk
    brief: float         # for the text's brevity
    offset: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability of label 1 for each text; null is an empty text."""
        data, starts = _halves(texts)
        n = len(data) // HALF
        pairs = (data[:-1].astype(np.uint16) << 8) | data[1:]
        best = np.empty((n, FILTERS), dtype=np.float32)
        for at in range(0, n, 64):  # so many halves that the answers stay in the processor's cache
            low, high = at * HALF, min(n, at + 64) * HALF
            found = self.tables[0].take(pairs[low:high], axis=0)
            for k in range(1, WIDTH // 2):
                found += self.tables[k].take(pairs[low + 2 * k:high + 2 * k], axis=0)
            best[at:at + 64] = found.reshape(-1, HALF, FILTERS).max(axis=1)
        best = np.maximum(best + self.bias, 0)
        chunks = np.maximum(best, best[_chunks(n, starts)])
        sizes = np.diff(np.append(starts, n))[:, None]
        z = (np.maximum.reduceat(chunks, starts) @ self.weights[0] + np.add.reduceat(chunks, starts) / sizes @ self.weights[1]
             + np.minimum.reduceat(chunks, starts) @ self.weights[2] + self.brief * _brevity(texts) + self.offset)
        return 1 / (1 + np.exp(-np.clip(z.astype(np.float64), -30, 30)))

    @property
    def tables(self) -> list[np.ndarray]:
        """The filters' answers to every pair of bytes, so that two bytes cost one look-up."""
        if not hasattr(self, "_tables"):
            self._tables = [(self.filters[k][:, None] + self.filters[k + 1][None]).reshape(65536, FILTERS)
                            .astype(np.float32) for k in range(0, WIDTH, 2)]
        return self._tables

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_tables"}


def train(texts: list[str], labels: list[int], seed: int = 7, rate: float = 0.02, batch: int = 64) -> ByteNetwork:
    """Fit a network by Adam; both labels weigh the same but for ``CLEAN``.  Without both labels, it answers 0.5 to anything."""
    rng = np.random.default_rng(seed)
    p = {"filters": rng.normal(0, 0.3, (WIDTH, 256, FILTERS)), "bias": np.zeros(FILTERS),
         "weights": rng.normal(0, 0.1, (3, FILTERS)), "brief": np.zeros(1), "offset": np.zeros(1)}
    p["filters"][:, 0] = 0
    p = {k: v.astype(np.float32) for k, v in p.items()}
    y = np.array(labels, dtype=np.float32)
    if not 0 < y.sum() < len(y):
        return ByteNetwork(p["filters"] * 0, p["bias"], p["weights"] * 0, 0.0, 0.0)
    weigh = np.where(y == 1, CLEAN * len(y) / y.sum(), len(y) / (len(y) - y.sum())) / (1 + CLEAN)
    moment, spread = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    step = 0
    for _ in range(-(-STEPS * batch // len(texts))):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            some = order[at:at + batch]
            step += 1
            for k, g in _gradients(p, [texts[i] for i in some], y[some], weigh[some]).items():
                moment[k] += 0.1 * (g - moment[k])
                spread[k] += 0.001 * (g * g - spread[k])
                p[k] -= rate * (moment[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.999 ** step)) + 1e-6)
    return ByteNetwork(p["filters"], p["bias"], p["weights"], float(p["brief"][0]), float(p["offset"][0]))


def _gradients(p: dict, texts: list[str], y: np.ndarray, weigh: np.ndarray) -> dict:
    data, starts = _halves(texts)
    n, unit = len(data) // HALF, np.arange(FILTERS)
    found = sum(p["filters"][k][data[k:k + n * HALF]] for k in range(WIDTH)).reshape(n, HALF, FILTERS)
    where = found.argmax(axis=1)                                  # n x FILTERS
    best = np.maximum(np.take_along_axis(found, where[:, None], axis=1)[:, 0] + p["bias"], 0)
    other = _chunks(n, starts)
    source = np.where(best >= best[other], np.arange(n)[:, None], other[:, None])  # the half that answers for a chunk
    chunks = best[source, unit]
    bounds = np.append(starts, n)
    high, low = np.empty((2, len(texts), FILTERS), dtype=np.int64)
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        high[i], low[i] = a + chunks[a:b].argmax(axis=0), a + chunks[a:b].argmin(axis=0)
    sizes = np.diff(bounds)
    mean = np.add.reduceat(chunks, starts) / sizes[:, None]
    pooled = np.stack([chunks[high, unit], mean, chunks[low, unit]])  # 3 x texts x FILTERS
    brevity = _brevity(texts)
    z = np.einsum("ktf,kf->t", pooled, p["weights"]) + p["brief"] * brevity + p["offset"]
    dz = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) * weigh / len(y)
    dchunks = np.repeat(dz / sizes, sizes)[:, None] * p["weights"][1]
    np.add.at(dchunks, (high, unit), dz[:, None] * p["weights"][0])
    np.add.at(dchunks, (low, unit), dz[:, None] * p["weights"][2])
    dbest = np.zeros_like(best)
    np.add.at(dbest, (source, unit), dchunks)
    dbest *= best > 0
    grad = np.zeros_like(p["filters"])
    at = where + np.arange(n)[:, None] * HALF
    for k in range(WIDTH):
        np.add.at(grad[k], (data[at + k], unit), dbest)
    grad[:, 0] = 0  # the filling counts for nothing
    return {"filters": grad, "bias": dbest.sum(axis=0), "weights": np.einsum("ktf,t->kf", pooled, dz), "brief": (dz * brevity).sum(keepdims=True),
            "offset": dz.sum(keepdims=True)}


def score_texts(docs: DataFrame, score) -> DataFrame:
    """doc_id and score of ``docs`` (doc_id, text); ``score`` maps a list of texts to probabilities."""
    def of(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(score(part.column(1).to_pylist()), pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, "doc_id bigint, score double")


def learn_quality(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """A network fitted to at most ``SAMPLE`` texts of either value of ``labels.quality``, none of them held out."""
    sample = labelled_sample(docs, labels.where(~held_out("doc_id", 4, 2)), "quality", SAMPLE, SAMPLE_BYTES)
    return train([t for t, _ in sample], [y for _, y in sample])


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``threshold`` on) of ``docs`` (doc_id, text).

    Every whole text is scored; null texts are empty ones.  Repeated rows score
    alike; other columns are ignored."""
    return score_texts(docs, learn_quality(docs, labels).score).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with all their columns.

    Null texts score as empty ones do, and repeated rows share one fate.  Without labels
    of both values every text scores 0.5."""
    score, at = learn_quality(docs, labels).score, docs.columns.index("text")

    def good(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                yield part.filter(pa.array(score(part.column(at).to_pylist()) >= threshold))

    return docs.mapInArrow(good, docs.schema)
