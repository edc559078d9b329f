"""Corpus jobs against plain loops, on empty tables and without labels, and the pipeline as a whole."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from boxframe.llm import embeddings, html_text, mixing, packing, quality, secrets, sharding, toxicity


def _exchanged(left: Counter, capacity: int) -> int:
    """How full the next bin gets: longest pieces first, then the smallest for the best two that fit instead."""
    left, room, taken = left.copy(), capacity, []
    while fits := [size for size, n in left.items() if n and size <= room]:
        taken.append(max(fits))
        left[max(fits)] -= 1
        room -= max(fits)
    pairs = [a + b for a in left for b in left if left[a] and left[b] and (a != b or left[a] > 1) and a + b <= room + taken[-1]]
    return capacity - room + max(0, max(pairs, default=0) - taken[-1])


@pytest.mark.parametrize("seed", range(6))
def test_every_sequence_is_as_full_as_the_best_exchange_makes_it(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(10, 60))
    left = Counter(rng.integers(1, capacity + 1, 150).tolist())
    sequences: dict[int, Counter] = {}
    for size, first, last, each, sequence, _ in packing.plan_sequences(dict(left), capacity):
        for i in range((last - first + 1) // each):
            sequences.setdefault(sequence + i, Counter())[size] += each
    for _, taken in sorted(sequences.items()):
        assert sum(size * n for size, n in taken.items()) == _exchanged(left, capacity)
        left -= taken
    assert not left.total()


def test_rates_are_those_of_the_balanced_mix(spark):
    rng = np.random.default_rng(3)
    rows = [(i, "abcd"[int(k)], int(n)) for i, (k, n) in enumerate(zip(rng.choice(4, 800, p=[0.5, 0.3, 0.15, 0.05]), rng.geometric(0.01, 800)))]
    mix = {r.doc_id: r for r in mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")).collect()}
    for source in "abcd":
        some = [(i, size) for i, name, size in rows if name == source]
        target, mean = mix[some[0][0]].target, sum(size for _, size in some) / len(some)

        def rate(tilt: float, size: int) -> float:
            return min(2.0, math.exp(tilt * size / (size + mean)))

        low, high = -50.0, 50.0
        for _ in range(100):
            tilt = (low + high) / 2
            low, high = (tilt, high) if sum(size * rate(tilt, size) for _, size in some) < target else (low, tilt)
        # Rounding goes to a whole number beside the rate; one document more in each repair makes up the rest.
        assert sum(abs(mix[i].copies - rate(low, size)) >= 1 + 1e-3 for i, size in some) <= mixing.REPAIRS


def test_network_scores_as_a_plain_loop_over_bytes():
    rng = np.random.default_rng(4)
    width, half, n = quality.WIDTH, quality.HALF, quality.FILTERS
    filters = rng.normal(size=(width, 256, n)).astype(np.float32)
    filters[:, 0] = 0
    network = quality.ByteNetwork(filters, rng.normal(size=n).astype(np.float32), rng.normal(0, 0.1, (3, n)).astype(np.float32), 0.5, -0.2)
    # Made up for the test.
    texts = [None, "", "a", "Größe " * 300, "x" * (half - width + 1), "x" * half, "".join(chr(int(c)) for c in rng.integers(32, 900, 3000))]
    for text, score in zip(texts, network.score(texts)):
        data = bytes(width - 1) + (text or "").encode()
        halves = -(-len(data) // half)
        data += bytes(halves * half + width - len(data))
        best = [np.max([sum(filters[k][data[i + k]] for k in range(width)) for i in range(h * half, h * half + half)], axis=0)
                for h in range(halves)]
        best = [np.maximum(b + network.bias, 0) for b in best]
        chunks = np.array([np.maximum(a, b) for a, b in zip(best, [*best[1:], best[-1]])])
        pooled = chunks.max(axis=0), chunks.mean(axis=0), chunks.min(axis=0)
        z = sum(p @ w for p, w in zip(pooled, network.weights)) + 0.5 * 32 / (32 + len(text or "")) - 0.2
        assert abs(score - 1 / (1 + math.exp(-z))) < 1e-3


def test_empty_tables_give_empty_ones_and_no_labels_still_give_scores(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    # Made-up findings.
    findings = spark.createDataFrame([("9f86d081884c7d65", "token = ", "", 1), ("9f86d081884c7d66", "commit ", "", 0)],
                                     "finding string, before string, after string, label int")
    some = spark.createDataFrame([(1, "A few words.", "x"), (2, None, "x"), (None, "", None)], docs.schema)
    for job in (quality.quality_scores, toxicity.toxicity_scores):
        assert job(docs, labels).count() == 0
        assert all(0 <= r.score <= 1 for r in job(some, labels).collect()) and job(some, labels).count() == 3
    assert quality.drop_low_quality(docs, labels).count() == 0
    assert quality.drop_low_quality(some, labels, 0.5).columns == some.columns
    assert secrets.find_secrets(docs, findings).count() == 0
    assert html_text.extract_main_text(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<double>, label int")).count() == 0


def test_shards_keep_columns_named_like_their_own(spark):
    rows = [(i, 1 + i % 5, i * 2654435761 % 1000, f"k{i}", -i, i % 3) for i in range(80)]
    sized = spark.createDataFrame(rows, "doc_id bigint, size bigint, text_hash bigint, key string, row int, _bucket int")
    got = sharding.shard_by_bytes(sized, 3)
    assert got.columns == [*sized.columns, "shard", "slot"]
    assert sorted(tuple(r)[:6] for r in got.collect()) == rows


def test_pipeline_keeps_one_of_each_good_text(spark, tmp_path):
    rng = np.random.default_rng(8)
    words = "the river runs past old stone houses where people sell bread fruit and warm tea every morning until noon".split()
    # Made up for the test: sentences, character junk, copies and a text that is cut into pieces.
    good = [" ".join(rng.choice(words, 60)).capitalize() + "." for _ in range(120)]
    junk = ["".join(chr(int(c)) for c in rng.integers(33, 64, 300)) for _ in range(60)]
    texts = good + junk + good[:10] + [g.replace(" ", "  ") for g in good[:5]] + [" ".join(rng.choice(words, 5000)), None, ""]
    docs = [(i, text, "en", f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 120), 0) for i in range(180)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in got}
    assert {195} <= kept and kept <= {*range(120), *range(180, 198)} and len(kept) > 100
    plain = ["".join((texts[i] or "").split()) for i in kept]
    assert len(plain) == len(set(plain))
    places: dict[int, list] = {}
    for r in got:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for some in places.values():
        ends = [0, *np.cumsum([length for _, length in sorted(some)]).tolist()]
        assert [offset for offset, _ in sorted(some)] == ends[:-1] and ends[-1] <= 2048
