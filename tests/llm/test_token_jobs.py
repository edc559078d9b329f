"""Token counts, fill-in-the-middle texts and manifests against plain Python, on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random
import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from boxframe.llm import fill_in_middle, jobs, manifest, packing, token_counts
from boxframe.llm.tokens import TokenEncoder

SCHEMA = "doc_id bigint, text string, lang string, n string, row string"  # n and row: columns that jobs must not mistake for theirs
WORD_FILE = "word_bpe_49k.json"


def tokenizer_file(name: str = WORD_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    # Made up for the test: nulls, empty texts, copies, markers and special tokens inside texts, other alphabets, a long text.
    texts = [None, "", "a", "Zwei Wörter", "Zwei Wörter", "x <P> y", "ends with <", "S> starts oddly", "<|endoftext|> inside",
             "中文 und 🙂 é", "long Text " * 3000, " \n\t", "İ. İ, don't"]
    texts += [f"text number {i} " * (i % 7) for i in range(120)]
    return [(i, text, ("en", "de", None, "ä")[i % 4] if i % 3 else "en", "n", "r") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows + rows[3:5], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("name", [WORD_FILE, "byte_bpe_50k.json"])
def test_encoder_gives_the_ids_of_the_library(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    with open(tokenizer_file(name), encoding="utf-8") as f:
        encoder = TokenEncoder(f.read())
    rng = random.Random(3)
    bits = ["<|endoftext|>", "<|EndOfText|>", "<|ENDOFTEXT|>", "'s", "'LL", "İ.", "İ,", "Ünïcode", "don't", "C++", "3.14", " ", "\x85", "Σς", "K"]
    letters = "aAzZéÉßſŉİıĲ1٣²,.'\"<>|-_ \t\n\u0301\u0307한글中ªº×÷!#"
    for _ in range(4000):
        text = "".join(rng.choice(bits) if rng.random() < 0.3 else rng.choice(letters) for _ in range(rng.randint(0, 14)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_counts_are_those_of_the_library(docs, rows, nothing):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    for file, count in ((tokenizer_file(), lambda t: len(tokenizer.encode(t, add_special_tokens=False).ids)),
                        (tokenizer_file("piece_bpe_32k.model"), lambda t: len(pieces.encode(t)))):
        got = token_counts.count_tokens(docs, file).collect()
        assert sorted(map(tuple, got)) == sorted(
            (i, len((t or "").encode()), count(t or "")) for i, t, *_ in rows + rows[3:5])
    assert token_counts.count_tokens(nothing, tokenizer_file()).count() == 0


def test_a_cache_encodes_each_text_once(spark, docs, rows, tmp_path, monkeypatch):
    cache = str(tmp_path / "counts")
    some = docs.where("doc_id % 2 = 0")
    first = {tuple(r) for r in token_counts.count_tokens(some, tokenizer_file(), cache).collect()}
    stored = spark.read.parquet(cache)
    assert stored.count() == len({t or "" for i, t, *_ in rows + rows[3:5] if i % 2 == 0})
    asked = []
    encoded = token_counts._encoded
    monkeypatch.setattr(token_counts, "_encoded", lambda texts, file: asked.append(texts.count()) or encoded(texts, file))
    monkeypatch.setattr(token_counts, "BROADCAST_DIGESTS", 1)  # the way of many missing texts
    both = {tuple(r) for r in token_counts.count_tokens(docs, tokenizer_file(), cache).collect()}
    assert first < both
    assert asked == [len({t or "" for _, t, *_ in rows}) - stored.count()]
    token_counts.count_tokens(docs, tokenizer_file(), cache)
    assert len(asked) == 1


def test_texts_are_cut_as_drawn_and_come_back(docs, rows, nothing):
    got = {r.doc_id: r for r in fill_in_middle.fill_in_middle(docs).withColumn("back", fill_in_middle.original_text()).collect()}
    forms = set()
    for doc_id, text, *_ in rows:
        text, digest, r = text or "", sha256(f"1:{doc_id}".encode()).hexdigest(), got[doc_id]
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            expected = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            expected = ("spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")
        else:
            expected = ("psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == expected and r.n == len(text) and r.back == text
        forms.add(r.form)
    assert forms == {"plain", "spm", "psm"}
    assert fill_in_middle.fill_in_middle(nothing).count() == 0


def test_chunks_hang_on_content_alone(monkeypatch):
    rng = random.Random(1)
    text = "".join(rng.choice("abc é中🙂 \n") for _ in range(50_000))
    counts = fill_in_middle.ChunkCounts()
    whole = fill_in_middle.CharacterIndex(text.encode(), counts)
    chunks = {whole.data[a:b] for a, b in zip(whole.starts, whole.ends)}
    moved = fill_in_middle.CharacterIndex(("before it " + text).encode(), counts)
    assert sum(moved.data[a:b] in chunks for a, b in zip(moved.starts, moved.ends)) >= len(moved.ends) - 2 > 50
    monkeypatch.setattr(fill_in_middle, "BLOCK", 5000)
    assert fill_in_middle.chunk_ends(np.frombuffer(whole.data, np.uint8)) == whole.ends
    for same in ("a" * 20_000, "🙂" * 20_000, ""):
        index = fill_in_middle.CharacterIndex(same.encode(), counts)
        assert len(index) == len(same) and all(index.data[:index.byte_of(k)].decode() == same[:k] for k in (0, len(same) // 3, len(same)))


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root over ``nodes``, and each one's neighbours before and after it on every level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            first = place // 8 * 8
            path.append((nodes[first:place], nodes[place + 1:first + 8]))
        places = [p // 8 for p in places]
        nodes = [_digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


@pytest.mark.parametrize("depth", [1, 4])
def test_proofs_match_a_plain_tree(docs, rows, nothing, depth):
    leaf = manifest.row_digest([F.col("doc_id"), F.col("text")])
    found = F.when(F.col("doc_id") % 5 == 0, F.sha2(F.lit("changed"), 256)).otherwise(leaf)
    with_leaves = lambda df: df.select("*", leaf.alias("leaf"), found.alias("found"))
    got = manifest.prove_rows(with_leaves(docs), "lang", "doc_id", depth)
    assert got.columns[:5] == docs.columns
    got = {r.doc_id: r for r in got.collect()}
    groups: dict = {}
    for doc_id, text, lang, *_ in sorted(rows + rows[3:5]):
        groups.setdefault(lang, []).append((doc_id, _digest(f"{len(str(doc_id))}:{doc_id}" + (
            "-" if text is None else f"{len(text.encode())}:{text}"))))
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = [_tree([d for _, d in groups[lang]]) for lang in langs]
    root, above = _tree([subroot for subroot, _ in trees])
    repeated = {r[0] for r in rows[3:5]}  # their two leaves have a proof each
    for lang, (subroot, paths), top in zip(langs, trees, above):
        for (doc_id, digest), path in zip(groups[lang], paths):
            r, folded = got[doc_id], _digest("changed") if doc_id % 5 == 0 else digest
            for before, after in path + top:
                folded = _digest("".join(before) + folded + "".join(after))
            assert (r.leaf, r.subroot, r.root, r.folded_root, r.verified) == (digest, subroot, root, folded, doc_id % 5 != 0) or doc_id in repeated
            assert r.proof_sha256 == _digest("".join("".join(b + a) for b, a in path + top)) or doc_id in repeated
    assert manifest.prove_rows(with_leaves(nothing), "lang", "doc_id", depth).count() == 0


def test_packing_keeps_columns_named_like_its_own(spark):
    rows = [(i, 0, 1 + i % 9, i, -i, 7 * i, i % 2) for i in range(60)]
    pieces = spark.createDataFrame(rows, "doc_id bigint, piece int, length bigint, first int, last int, place int, _n int")
    got = packing.pack_pieces(pieces, 20)
    assert got.columns == [*pieces.columns, "sequence_id", "offset"]
    assert sorted(tuple(r)[:7] for r in got.collect()) == rows


def test_manifest_job_finds_changed_capitals(spark, tmp_path):
    spark.createDataFrame([(i, "Some Text" if i % 2 else "no capitals", "en", None, 5) for i in range(30)],
                          "doc_id bigint, text string, lang string, source string, n_chars int").write.parquet(str(tmp_path / "documents.parquet"))
    for r in jobs.prove_documents(spark, str(tmp_path)).collect():
        assert r.verified == (r.doc_id % 2 == 0 or zlib.crc32(str(r.doc_id).encode()) % 3 != 0)
