"""Learned and geometric corpus jobs: held-out accuracy, brute force and hand-made pages."""

from __future__ import annotations

import itertools
import os
import subprocess
import sys
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxframe.llm import embeddings, html_text, jobs, secrets, toxicity
from folders import data_dir


@pytest.mark.parametrize("job, label", [(jobs.score_quality, "quality"), (jobs.score_toxicity, "toxic")])
def test_classifiers_on_held_out_labels(spark, job, label):
    folder = data_dir("sf0.1")
    scores = job(spark, folder)
    found = scores.where("held_out").join(jobs.table(spark, folder, "labels"), "doc_id").select(
        F.avg((F.col("predicted") == F.col(label)).cast("int")), F.count("score")).first()
    assert found[0] > 0.95 and found[1] > 500
    assert scores.where("score is null or score < 0 or score > 1").count() == 0


def test_grammar_tells_what_is_meant():
    grammar = toxicity.fit([], [])
    aimed, denied, reported, empty = grammar.score(["You are a worthless idiot.", "You are not an idiot.", "He said you are an idiot.", None])
    assert aimed > 0.9 > 0.2 > max(denied, reported, empty)


def test_threats_count_with_their_target_on_either_side():
    # Made up for the test.
    aimed = ["I will kill you.", "You I will kill.", "We shall strangle and stab them"]
    harmless = ["I will not kill you.", "You I will never kill.", "She said I will kill you.", "How to kill a process. You can wait."]
    scores = toxicity.fit([], []).score(aimed + harmless)
    assert min(scores[:3]) > 0.7 > 0.2 > max(scores[3:])


@pytest.mark.parametrize(("block", "leaf"), [(4096, 128), (16, 4)])
def test_links_of_vectors_match_brute_force(spark, block, leaf):
    rng = np.random.default_rng(5)
    some = rng.normal(size=(40, 12))
    vectors = [(some[i % 40] + rng.normal(size=12) * (i % 4) * 0.12).tolist() for i in range(300)] + [some[0].tolist()] * 5
    # Made up for the test: vectors that link with nothing.
    odd = [None, [], [0.0] * 12, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12]
    rows = [(i, v, i % 3) for i, v in enumerate(vectors)] + [(900 + i, v, 1) for i, v in enumerate(odd)] + [(990, vectors[0], None)]
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"), 0.93, block, leaf).collect()}
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    label = np.arange(len(vectors)) % 3
    alike = (units @ units.T >= 0.93) & (label[:, None] == label)
    smallest, old = np.arange(len(vectors)), None
    while old is None or (old != smallest).any():
        old, smallest = smallest, np.where(alike, smallest, 10 ** 6).min(axis=1)
    for i in range(len(vectors)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (alike[i].sum() - 1, smallest[i], smallest[i] == i)
    assert all(got[i].n_links == 0 and got[i].kept for i in (*range(900, 906), 990))


def test_minimum_cut_costs_no_more_than_any_labelling():
    rng = np.random.default_rng(2)
    for n in list(range(1, 8)) * 8:
        odds = rng.uniform(-3, 3, n).tolist()
        ties = [(a, b, float(rng.uniform(0, 2))) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(labels):
            return (sum(abs(o) for o, x in zip(odds, labels) if (o > 0) != x)
                    + sum(w for a, b, w in ties if labels[a] != labels[b]))

        assert cost(html_text.minimum_cut(odds, ties)) <= min(map(cost, itertools.product((False, True), repeat=n))) + 1e-9


def test_main_text_of_a_page(spark):
    long = "A sentence of the article that is long enough to look like one, with a few words more."
    # Made up for the test.
    page = f"""<html><head><title>No</title><script>var a = "<p>no</p>";</script></head><body><nav><a href="/">Home</a></nav>
    <div id="content"><h1>Tea &amp; milk</h1><p>{long}<br>Next\n line</p><p>Short.<!-- no --></div>
    <section class="comments"><p>{long}</p></section><aside>{long}</aside><form>Send</form><footer>&copy; 2024</footer>"""
    rows = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", None)], "page_id bigint, url string, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_main_text(rows).collect()}
    want = f"Tea & milk\n\n{long} Next line\n\nShort."
    assert got == {1: (want, len(want)), 2: ("", 0), 3: ("", 0)}


@pytest.mark.parametrize("opening", [
    '<div class="overflow-hidden"><article>', '<div class="has-sidebar">', '<form id="aspnetForm" action="/">', '<div class="widget"><main>',
    '<form><div id="reader"><div class="legal page"><article class="post">'])
def test_wrappers_with_names_of_boilerplate_keep_their_text(opening):
    story = "A sentence of the story that is long enough to look like one, with more words after it. " * 3
    # Made up for the test.
    page = f"""<body><nav><a href="/">Home</a></nav><div class="cookie-banner"><p>{story[:88]}</p></div>{opening}<header><h1>The title of it</h1></header>
    <p>{story}</p><p>{story}</p><div class="related"><p>{story[:88]}</p></div><section class="comments"><p>{story}</p></section>"""
    text = html_text.main_text(page)
    assert text.count(story.strip()) == 2 and text.endswith(story.strip()) and story[:87] not in text.replace(story.strip(), "")


def test_long_comments_beside_a_story_stay_out():
    story = "A sentence of the story that is long enough to look like one, with more words after it. " * 3
    # Made up for the test.
    page = f"<article><p>{story}</p></article><div id='comments'>" + f"<p>I {story}</p>" * 3 + "</div><div class='related'><article>More</article></div>"
    assert html_text.main_text(page) == story.strip()


def test_secret_scan_drops_what_only_looks_like_one(spark):
    # Made-up findings and credentials.
    digests = [f"{i * 7919:08x}" * 4 for i in range(1, 60)]
    findings = [(d, 'token = "', '"', 1) for d in digests] + [(d, "commit ", " ", 0) for d in digests]
    text = f'see commit {digests[3]} or token = "{digests[5]}" there'
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "", "x")], "doc_id bigint, text string, finding string")
    got = secrets.find_secrets(docs, spark.createDataFrame(findings, "finding string, before string, after string, label int")).collect()
    assert [(r.doc_id, r.start, r.finding) for r in got] == [(1, text.index(digests[5]), digests[5])]


@pytest.mark.parametrize("text, secret, before", [
    ('password: "Tr0ub4dor&3x" and so on', "Tr0ub4dor&3x", 'password: "'),
    ("postgres://u:S3cr3tPw@db/main", "S3cr3tPw", "postgres://u:"),
    ("API_KEY=kJhGtRfDeSwAqZxCvBnM\n", "kJhGtRfDeSwAqZxCvBnM", "API_KEY="),
    ("?api_key=9f86d081884c7d659a2f&page=2", "9f86d081884c7d659a2f", "?api_key="),
    ("AWS_SECRET_ACCESS_KEY_2=9f86d081884c7d659a2f", "9f86d081884c7d659a2f", "AWS_SECRET_ACCESS_KEY_2="),
    ("sent n4bQgYhMfWWaL+qgxVrQ== to", "n4bQgYhMfWWaL+qgxVrQ==", "sent "),
])
def test_secrets_are_found_whole_and_without_their_names(spark, text, secret, before):
    # Made-up credentials.
    got = secrets.candidates(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).collect()
    assert [(r.start, r.finding, r.before) for r in got] == [(len(before), secret, before)]


@pytest.mark.parametrize("tag", ["<p don't>", '<p><a href="x"">link</a> ', "<p title='a > b'>", "<p title=it's>"])
def test_stray_quotes_in_tags_lose_no_text_and_leave_no_markup(tag):
    first, second, third = ("This sentence of an article is long enough to be kept. " * 3 for _ in range(3))
    text = html_text.main_text(f"<article><p>{first}</p>{tag}{second}</p><p>It's the last. {third}</p></article>")
    assert [len(part) > 100 for part in text.split("\n\n")] == [True] * 3
    assert not set("<>\"=") & set(text)


def test_malformed_pages_and_long_lines_take_seconds(spark):
    # Made up for the test: a megabyte each of tags that are never closed, or closed but never opened.
    start = time.monotonic()
    for page in ("<div></span>x" * 80_000, "<b>x<p>y</p>" * 80_000, "<p a='" * 170_000, "<p a=\"x" * 150_000 + ">", "<!" * 500_000, "a < b " * 170_000):
        html_text.main_text(page)
    lines = ["key=abc1&" * 110_000, "password='x " * 80_000, "token " * 170_000]
    secrets.candidates(spark.createDataFrame(list(enumerate(lines)), "doc_id int, text string")).count()
    assert time.monotonic() - start < 60


def test_toxic_words_do_not_hang_on_the_hash_seed():
    texts = [f"Made up text {i} with some common words, and then word{i % 40}" for i in range(200)]
    code = ("import sys; from boxframe.llm.toxicity import _without_near_copies as f; "
            "print(f(sys.stdin.read().split('|')))")
    runs = {subprocess.run([sys.executable, "-c", code], input="|".join(texts), text=True, capture_output=True, check=True,
                           env=os.environ | {"PYTHONHASHSEED": seed}).stdout for seed in "123"}
    assert len(runs) == 1
