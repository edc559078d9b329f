"""Toxicity by a weighted grammar of finite-state transducers.

Each word of a clause is read as a symbol: an insult, a threat, somebody spoken
to or about, a negation, a verb of saying, or anything else.  Small transducers
rewrite these symbols in turn: one marks what a negation denies, one what
somebody is only reported to have said, one what is aimed at somebody.  Composed
into one machine, they tell for every clause which abuse it holds and how it is
meant.  A document's score weighs its matched clauses.

The words come from a short list and from labelled texts: words and word stems
that toxic texts use far more often than others.  The weights are fitted to the
same texts."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.llm.common import held_out, labelled_sample
from boxframe.llm.quality import score_texts

SAMPLE = 4000         # texts of either label to learn from
SAMPLE_BYTES = 20_000
STEM = range(4, 8)    # letters of a word's beginning that may stand for all its forms
CLAUSE_END = re.compile(r"[.,;:!?\n]+")
WORD = re.compile(r"[^\W\d_]+")

# Abuse that needs no learning, then the words that give it its sense, in English, German, French and Spanish.
INSULTS = "idiot moron stupid loser trash scum clown pathetic worthless disgusting dumb imbecile arschloch trottel connard salaud imbécile cabrón gilipollas"
THREATS = "kill murder strangle stab shoot destroy umbringen töten tuer matar"
TARGETS = "you your he she they him her them du dich dir ihr er sie tu te vous il elle ils elles tú usted ustedes él ella ellos"
NEGATIONS = "not no never isn aren nobody nicht kein keine nie pas jamais aucun nunca jamás ningún"
SAYING = "said says say wrote writes called calls claimed quoted sagte sagt schrieb nannte dit disait écrit dijo dice escribió llamó"

# Symbols: insult, threat, target, negation, saying, other; lower case for abuse that is
# denied (n), reported (r) or aimed at somebody (a); w for a threat that waits for its target, t for that target.
Transducer = dict[tuple[int, str], tuple[int, str]]
ABUSE = "IT"


def _negation(reach: int = 3) -> Transducer:
    """Rewrites abuse up to ``reach`` words after a negation to n."""
    machine = {(s, x): (max(0, s - 1), x) for s in range(reach + 1) for x in "ITUSO"}
    machine |= {(s, "N"): (reach, "O") for s in range(reach + 1)}
    return machine | {(s, x): (s - 1, "n") for s in range(1, reach + 1) for x in ABUSE}


def _reported() -> Transducer:
    """Rewrites what follows a verb of saying to r."""
    machine = {(s, x): (s, x) for s in (0, 1) for x in "ITUOn"} | {(s, "S"): (1, "O") for s in (0, 1)}
    return machine | {(1, x): (1, "r") for x in ABUSE}


def _aimed() -> Transducer:
    """Rewrites abuse after somebody to aim at to a.  A threat before its target waits for it
    in state 2; without a target in its clause it is no abuse."""
    machine = {(s, x): (s, x) for s in (0, 1, 2) for x in "IOnr"} | {(s, "U"): (1, "O") for s in (0, 1)}
    return machine | {(0, "T"): (2, "w"), (2, "T"): (2, "w"), (2, "U"): (1, "t"), (1, "I"): (1, "a"), (1, "T"): (1, "a")}


def compose(first: Transducer, then: Transducer) -> Transducer:
    """The transducer that feeds what ``first`` writes to ``then``; both begin in state 0."""
    states, machine, open_ = {(0, 0): 0}, {}, [(0, 0)]
    while open_:
        a, b = pair = open_.pop()
        for (state, symbol), (next_a, middle) in first.items():
            if state == a:
                next_b, out = then[b, middle]
                if (next_a, next_b) not in states:
                    states[next_a, next_b] = len(states)
                    open_.append((next_a, next_b))
                machine[states[pair], symbol] = (states[next_a, next_b], out)
    return machine


GRAMMAR = compose(compose(_negation(), _reported()), _aimed())
KINDS = "Ianr"


@dataclass
class Grammar:
    """``abuse`` maps words, and stems that end in *, to a symbol and a strength."""

    abuse: dict[str, tuple[str, float]]
    weights: np.ndarray
    offset: float

    def __post_init__(self):
        self.context = {w: x for x, words in (("U", TARGETS), ("N", NEGATIONS), ("S", SAYING)) for w in words.split()}
        self._finder = None

    def __getstate__(self):
        return self.__dict__ | {"_finder": None}

    def _hits(self, text: str) -> dict[int, tuple[str, float]]:
        """Abusive words of a lower-cased text by where they begin."""
        if self._finder is None:
            from ahocorasick import Automaton

            self._finder = Automaton()
            for word, found in self.abuse.items():
                self._finder.add_word(word.rstrip("*"), (len(word.rstrip("*")), word.endswith("*"), found))
            self._finder.make_automaton()
        hits: dict[int, tuple[str, float]] = {}
        for end, (length, stem, found) in self._finder.iter(text) if self.abuse else ():
            start = end - length + 1
            if (start == 0 or not text[start - 1].isalpha()) and (stem or not text[end + 1:end + 2].isalpha()):
                hits[start] = max(hits.get(start, found), found, key=lambda x: x[1])
        return hits

    def features(self, text: str | None) -> list[float]:
        """For each kind of meaning, the strength of its clauses: in all (as a logarithm) and the strongest."""
        text = (text or "").lower()
        total, most = dict.fromkeys(KINDS, 0.0), dict.fromkeys(KINDS, 0.0)
        if hits := self._hits(text):
            ends = [m.start() for m in CLAUSE_END.finditer(text)] + [len(text)]
            for clause in sorted({bisect_left(ends, at) for at in hits}):
                state, waiting, found = 0, 0.0, dict.fromkeys(KINDS, 0.0)
                for word in WORD.finditer(text, ends[clause - 1] if clause else 0, ends[clause]):
                    symbol, strength = hits.get(word.start()) or (self.context.get(word.group(), "O"), 0.0)
                    state, out = GRAMMAR[state, symbol]
                    if out in found:
                        found[out] += strength
                    elif out == "w":
                        waiting += strength
                    elif out == "t":
                        found["a"] += waiting
                for kind, strength in found.items():
                    total[kind] += strength
                    most[kind] = max(most[kind], strength)
        return [np.log1p(x) for x in total.values()] + [min(x, 10.0) for x in most.values()]

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """The probability that each text is toxic; null is an empty text."""
        z = np.array([self.features(t) for t in texts]).reshape(-1, 2 * len(KINDS)) @ self.weights + self.offset
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _without_near_copies(texts: list[str], shared: int = 3) -> list[int]:
    """Which texts to count, since hundreds of copies would pass any word of theirs for evidence:
    those with fewer than ``shared`` of their eight smallest word hashes seen before."""
    seen, kept = set(), []
    for i, text in enumerate(texts):
        words = text.lower().split()
        sketch = sorted({crc32(" ".join(three).encode()) for three in zip(words, words[1:], words[2:])})[:8]
        if len(seen.intersection(sketch)) < shared:
            kept.append(i)
        seen.update(sketch)
    return kept


def learn_words(texts: list[str], labels: list[int], least: float = 4.0, chance: float = 0.01) -> dict[str, tuple[str, float]]:
    """Words and stems that mark toxic texts, with their log-odds (at least ``least``) as strength.

    None of them is expected to be there by chance: the bound on a word's
    probability to be found in toxic texts only is ``chance`` over all words tried."""
    kept = _without_near_copies(texts)
    n = [sum(labels[i] == label for i in kept) for label in (0, 1)]
    if not all(n):
        return {}

    def forms(label: int):
        for i in kept:
            if labels[i] == label:
                words = set(WORD.findall(texts[i].lower()))
                yield words | {w[:k] + "*" for w in words for k in STEM if len(w) > k}

    toxic, clean = Counter(), Counter()
    for some in forms(1):
        toxic.update(some)
    needed = np.log(chance / (1 + len(toxic))) / np.log(n[1] / sum(n))
    toxic = {word: count for word, count in toxic.items() if count >= needed}
    for some in forms(0):
        clean.update(some & toxic.keys())
    found = {}
    for word, count in toxic.items():
        odds = np.log((count + 0.5) / (n[1] + 1)) - np.log((clean[word] + 0.5) / (n[0] + 1))
        if odds >= least - np.log(1 + 40 / n[1]):
            found[word] = ("I", float(odds))
    return found


def fit(texts: list[str], labels: list[int], steps: int = 400) -> Grammar:
    """Learn the words, then the weights, by logistic regression with a pull towards plain sums."""
    abuse = {w: (x, 4.0) for x, words in (("I", INSULTS), ("T", THREATS)) for w in words.split()} | learn_words(texts, labels)
    prior = np.array([1.5, 1.5, -0.5, -0.5] + [0.5, 0.5, 0.0, 0.0])
    grammar = Grammar(abuse, prior, -3.0)
    if texts:
        x, y = np.array([grammar.features(t) for t in texts]), np.array(labels, dtype=float)
        x1, w = np.hstack([x, np.ones((len(x), 1))]), np.append(prior, -3.0)
        start = w.copy()
        for _ in range(steps // 20):  # Newton steps
            q = 1 / (1 + np.exp(-np.clip(x1 @ w, -30, 30)))
            hessian = (x1 * (q * (1 - q))[:, None]).T @ x1 + np.eye(len(w))
            w = w - np.linalg.solve(hessian, x1.T @ (q - y) + (w - start))
        grammar.weights, grammar.offset = w[:-1], float(w[-1])
    return grammar


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``threshold`` on) of ``docs`` (doc_id, text).

    Words and weights are learned from at most ``SAMPLE`` texts of either value of
    ``labels.toxic``, none of them held out; every whole text is scored.  Null
    texts are empty ones.  Repeated rows score alike; other columns are ignored."""
    sample = labelled_sample(docs, labels.where(~held_out("doc_id", 3, 1)), "toxic", SAMPLE, SAMPLE_BYTES)
    grammar = fit([t for t, _ in sample], [y for _, y in sample])
    return score_texts(docs, grammar.score).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
