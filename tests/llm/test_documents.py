"""Corpus jobs on documents against plain Python, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from boxframe.llm import exact_dedup, mixing, packing, sharding, simhash

SCHEMA = "doc_id bigint, text string, source string, size string"  # size: a column that jobs must not mistake for theirs
WORDS = "one two three four five six seven eight nine ten, Eleven. twelve".split()


def _text(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[i] for i in rng.integers(0, len(WORDS), n))


@pytest.fixture(scope="module")
def rows():
    # Made up for the test: nulls, empty and blank texts, copies, other alphabets, special tokens, one very long text.
    found = [(i, _text(i % 60, 5 + i % 50), f"s{i % 4}", "x") for i in range(150)]
    found += [(200, None, "s1", None), (201, "", None, None), (202, " \t\n", None, "x"), (203, _text(3, 8) + "\n", "s2", "x"),
              (204, "Ünï ΣΑΣ é <|endoftext|> don't !!,, 12a\u001cb", "s2", "x"), (205, _text(9, 9000), "s3", "x"),
              (206, "same words here " * 30, "s3", "x"), (207, "same words here " * 30, "s3", "x")]
    return found


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_keeps_every_token_and_fills_sequences(docs, rows, nothing):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    got = packing.pack_pieces(packing.token_pieces(docs, file, 256), 256).collect()
    texts, sequences = {}, {}
    for r in sorted(got, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(texts.get(r.doc_id, b"")) // 4 and r.length == len(r.tokens) // 4
        texts[r.doc_id] = texts.get(r.doc_id, b"") + r.tokens
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert texts[doc_id] == np.array(ids, dtype="<u4").tobytes()
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= -(-sum(r.length for r in got) // 256) + 1
    assert packing.pack_pieces(packing.token_pieces(nothing, file)).count() == 0


def test_plan_replaces_the_smallest_piece_by_two_that_fit_better():
    # Greedily 6 + 3 leave 1 of 10 free; 2 + 2 fill the gap that 3 leaves.
    plan = packing.plan_sequences({6: 1, 3: 1, 2: 2}, 10)
    assert sorted(row[0] for row in plan if row[4] == 0) == [2, 6]


@pytest.mark.parametrize("slice_size", [20_000, 7])
def test_equal_texts_keep_the_longest_original(docs, rows, nothing, slice_size, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SLICE", slice_size)
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), doc_id))
    got = {r.doc_id: r for r in exact_dedup.duplicate_groups(docs).collect()}
    assert len(got) == len(rows)
    for plain, members in groups.items():
        for _, doc_id in members:
            r, keep = got[doc_id], min(members)[1]
            assert (r.keep_id, r.group_size, r.kept) == (keep, len(members), doc_id == keep)
            assert r.text_sha256 == hashlib.sha256(plain.encode()).hexdigest()
    twice = exact_dedup.drop_exact_duplicates(docs.union(docs))
    assert twice.columns == docs.columns and twice.count() == len(groups)
    assert exact_dedup.duplicate_groups(nothing).count() == 0


def test_fingerprints_and_components_match_brute_force(docs, rows, nothing):
    prints = {}
    for doc_id, text, *_ in rows:
        words = re.findall(rb"[^\x20\x09-\x0d]+", re.sub(b"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints_near = {i: {j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3} for i in prints}
    smallest, changed = {i: i for i in prints}, True
    while changed:
        new = {i: min(smallest[j] for j in prints_near[i]) for i in prints}
        changed, smallest = new != smallest, new
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], smallest[i]) for i in prints}
    assert simhash.near_duplicates(nothing).count() == 0


def test_look_ups_find_every_fingerprint_within_three_bits(spark, monkeypatch):
    rng = np.random.default_rng(1)
    base = [int(x) for x in rng.integers(-(1 << 63), 1 << 63, 40)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    made = [signed((b % (1 << 64)) ^ sum(1 << int(k) for k in rng.choice(64, size=i % 5, replace=False))) for i, b in enumerate(base * 5)]
    frame = spark.createDataFrame([(i, x, i) for i, x in enumerate(made)], "doc_id bigint, fingerprint bigint, text_hash bigint")
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, words: docs)
    near = [[j for j, y in enumerate(made) if ((x ^ y) % (1 << 64)).bit_count() <= 3] for x in made]
    smallest, old = list(range(len(made))), None
    while smallest != old:
        old, smallest = smallest, [min(smallest[j] for j in js) for js in near]
    assert [r.component_id for r in simhash.near_duplicates(frame).orderBy("doc_id").collect()] == smallest


def test_shards_hold_equal_bytes_and_keep_copies_together(docs, rows, nothing):
    got = sharding.shard_by_bytes(sharding.document_sizes(docs.where("doc_id <> 205")), 4).toPandas()
    sizes = {i: len((t or "").encode()) + 1 for i, t, *_ in rows}
    assert all(sizes[i] == n for i, n in zip(got.doc_id, got["size"]))
    assert all(zlib.crc32((dict((r[0], r[1]) for r in rows)[i] or "").encode()) == c for i, c in zip(got.doc_id, got.text_crc32))
    by_shard = got.groupby("shard")
    assert by_shard["size"].sum().max() - by_shard["size"].sum().min() <= 2 * max(got["size"])
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in by_shard["slot"])
    hot = [(i, "one text that all of these documents share", "s", "x") for i in range(400)]
    spread = sharding.shard_by_bytes(sharding.document_sizes(docs.sparkSession.createDataFrame(hot, SCHEMA)), 4).toPandas()
    assert spread.groupby("shard").size().tolist() == [100] * 4
    assert sharding.shard_by_bytes(sharding.document_sizes(nothing)).count() == 0


def test_mix_meets_its_targets(docs, nothing):
    words = mixing.document_words(docs.where("doc_id <> 205"))
    got = mixing.mix_sources(words).join(words.select("doc_id", "source"), "doc_id").toPandas()
    total = got["size"].sum()
    assert abs(got.drop_duplicates("source").target.sum() - 1.5 * total) < 1e-6 * total
    for _, source in got.groupby("source", dropna=False):
        target = source.target.iloc[0]
        assert target <= 2 * source["size"].sum() and abs(source.taken.sum() - target) <= 0.02 * target
    assert (got.taken <= 2 * got["size"]).all()
    again = mixing.mix_sources(words.repartition(5)).toPandas().set_index("doc_id").taken
    assert (again.sort_index() == got.set_index("doc_id").taken.sort_index()).all()
    assert mixing.mix_sources(mixing.document_words(nothing)).count() == 0


@pytest.fixture(scope="module")
def unnamed(spark):
    # Made up for the test: ids that are null or repeat, repeated rows, and columns named like those that the stages add.
    rows = [(None, _text(1, 60), "a"), (None, _text(2, 60), "a"), (7, _text(3, 60), "b"), (7, _text(4, 60), "b"), (7, _text(4, 60), "b"),
            (8, _text(4, 60).replace(" ", "  "), "b"), (9, None, None), (None, "", None)]
    return spark.createDataFrame([(*r, i, "x", "y") for i, r in enumerate(rows)],
                                 "doc_id bigint, text string, source string, copies int, component string, row string")


def test_dropping_copies_loses_no_text_without_an_id_of_its_own(unnamed):
    exact = exact_dedup.drop_exact_duplicates(unnamed)
    assert exact.columns == unnamed.columns
    assert sorted(r.copies for r in exact.collect()) in ([0, 1, 2, 5, 6], [0, 1, 2, 5, 7])
    near = simhash.drop_near_duplicates(unnamed)
    assert near.columns == unnamed.columns
    assert sorted({r.text or "" for r in near.collect()}) == sorted({"", *(_text(i, 60) for i in range(1, 5))}) and near.count() == 5


def test_mixed_rows_repeat_as_planned(unnamed, nothing):
    got = mixing.mixed_documents(unnamed)
    assert got.columns == unnamed.columns
    times = got.groupBy("copies").count().toPandas().set_index("copies")["count"].to_dict()
    assert times.get(3, 0) == times.get(4, 0) and max(times.values()) <= 2
    assert mixing.mixed_documents(nothing).count() == 0
