"""Toxic spans from a linear-chain conditional random field over words.

Labels mark whole documents. Word labels for training come from them: a word
of a toxic document is toxic if its spelling, or a beginning of it, is among
the few that toxic documents share and clean ones lack. The field has two states, weights for the
beginnings of words, and transition weights; it is fitted by gradient ascent
on a bounded sample. Words without a weighted feature all look alike to the
field, so forward and backward passes cross a run of them by one power of a
two-by-two matrix, which gives the same marginals as going word by word.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, functions as F

from fleetlens.llm.sampling import labelled_sample
from fleetlens.llm.texts import WORD, annotate, text_bytes

#: Labelled documents that the field is fitted on, at most.
SAMPLE_ROWS = 4_000
#: Lengths of word beginnings that serve as features, beside the whole word.
BEGINNINGS = range(4, 8)
#: A telling feature must occur in so many toxic documents that no better one
#: explains, in such a share of them, and so many times more often than in clean ones.
LEAST_TOXIC, LEAST_SHARE, LEAST_RATIO = 2, 0.004, 10.0
#: With so many times the least number of documents, a feature tells by itself.
COMMON = 4
#: Words in a training window, and windows without a toxic word taken from a document at most.
WINDOW, WINDOWS = 16, 4
#: Spellings whose emissions a task remembers.
REMEMBERED = 200_000
EDGES = b".,;:!?\"'()[]{}<>*#$%&|+-_=~/\\"


def features(word: bytes) -> list[bytes]:
    """The word without punctuation around it, marked by a final space, and its beginnings."""
    core = word.lower().strip(EDGES)
    if core.isascii():
        return [core + b" "] + [core[:n] for n in BEGINNINGS if n <= len(core)] if core else []
    text = core.decode("utf-8", "replace")
    return [core + b" "] + [text[:n].encode() for n in BEGINNINGS if n <= len(text)]


@dataclass
class SpanModel:
    """Log weights of the toxic state against the clean one."""

    weights: dict[bytes, float] = field(default_factory=dict)
    bias: float = -8.0
    transitions: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def emission(self, word: bytes) -> float:
        """What the word's features add to ``bias``; 0 for a word like any other."""
        return sum(self.weights.get(f, 0.0) for f in features(word))


def _marginals(emissions: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Toxic marginals and expected transition counts of equally long
    sequences; ``emissions`` is (sequences, words)."""
    step, count = np.exp(transitions), emissions.shape[1]
    local = np.stack((np.ones_like(emissions), np.exp(np.clip(emissions, -30, 30))), axis=2)
    ahead, behind = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
    for i in range(1, count):
        now = ahead[:, i - 1] @ step * local[:, i]
        ahead[:, i] = now / now.sum(1, keepdims=True)
    for i in range(count - 2, -1, -1):
        now = (behind[:, i + 1] * local[:, i + 1]) @ step.T
        behind[:, i] = now / now.sum(1, keepdims=True)
    both = ahead * behind
    pairs = ahead[:, :-1, :, None] * step * (local * behind)[:, 1:, None, :]
    pairs /= pairs.sum((2, 3), keepdims=True)
    return both[:, :, 1] / both.sum(2), pairs.sum((0, 1))


def _without_copies(texts: list[list[bytes]]) -> list[int]:
    """Indexes of texts that share no least five-word shingle with an earlier
    one, so that a group of copies counts once."""
    seen: set[int] = set()
    kept = []
    for i, words in enumerate(texts):
        least = min((crc32(b" ".join(words[j:j + 5])) for j in range(max(1, len(words) - 4))))
        if least not in seen:
            seen.add(least)
            kept.append(i)
    return kept


def telling_features(toxic: list[list[bytes]], clean: list[list[bytes]], of=features) -> set[bytes]:
    """Features that set toxic documents apart: the common ones, those with the
    most documents first, then what explains the documents that are left."""
    def found(words: list[bytes]) -> set[bytes]:
        return set().union(*map(of, set(words)))

    least = max(LEAST_TOXIC, LEAST_SHARE * len(toxic))
    counts: Counter = Counter()
    for words in toxic:
        counts.update(found(words))
    counts = {f: n for f, n in counts.items() if n >= least}
    elsewhere: Counter = Counter()
    for words in clean:
        elsewhere.update(counts.keys() & found(words))
    ratio = len(clean) / max(1, len(toxic))
    counts = {f: n for f, n in counts.items() if n * ratio >= LEAST_RATIO * (elsewhere[f] + 0.5)}
    left = [counts.keys() & found(words) for words in toxic]
    chosen = {f for f, n in counts.items() if n >= COMMON * least}
    while counts and (best := max(counts, key=lambda f: (counts[f], -len(f), f))) and counts[best] >= least:
        chosen.add(best)
        for telling in left:
            if best in telling:
                for f in telling:
                    counts[f] -= 1
                telling.clear()
    return chosen


def fit(texts: list[bytes], labels: list[int], rounds: int = 80) -> SpanModel:
    """Fit the field on whole documents and their labels.

    Without toxic documents, or without spellings that set them apart, the
    model finds nothing toxic.
    """
    words = [t.lower().split() for t in texts]
    chosen = _without_copies(words)
    words, labels = [words[i] for i in chosen], [labels[i] for i in chosen]
    of = lru_cache(300_000)(features)
    strong = telling_features([w for w, y in zip(words, labels) if y], [w for w, y in zip(words, labels) if not y], of)
    if not strong:
        return SpanModel()
    hits = [[bool(label) and not strong.isdisjoint(of(w)) for w in found] for found, label in zip(words, labels)]
    marked = Counter(f for found, hit in zip(words, hits) for w in {w for w, h in zip(found, hit) if h} for f in of(w))
    names = sorted(f for f, n in marked.items() if n >= LEAST_TOXIC)
    index = {f: i + 1 for i, f in enumerate(names)}
    rows, marks = [], []
    for at, (found, hit) in enumerate(zip(words, hits)):
        alike = [i // WINDOW for i, w in enumerate(found) if any(f in index for f in of(w))]
        toxic = {i // WINDOW for i, h in enumerate(hit) if h}
        starts = sorted({*toxic, *alike[:: len(alike) // WINDOWS + 1], at % (len(found) // WINDOW + 1)})
        for start in starts:
            span = slice(start * WINDOW, start * WINDOW + WINDOW)
            rows.append([[index[f] for f in of(w) if f in index] for w in found[span]])
            marks.append(hit[span])
    width = max([1, *(len(w) for r in rows for w in r)])
    ids, truth = np.zeros((len(rows), WINDOW, width), np.int64), np.zeros((len(rows), WINDOW))
    for i, (row, mark) in enumerate(zip(rows, marks)):
        truth[i, :len(mark)] = mark
        for j, found in enumerate(row):
            ids[i, j, :len(found)] = found
    state = truth.astype(int)
    seen_pairs = np.bincount((state[:, :-1] * 2 + state[:, 1:]).ravel(), minlength=4).reshape(2, 2)
    # Adam on the log likelihood with a small quadratic penalty
    size = len(names) + 1
    values, mean, spread = np.zeros(size + 5), np.zeros(size + 5), np.zeros(size + 5)
    for turn in range(1, rounds + 1):
        weights, bias, moves = values[:size], values[size], values[size + 1:].reshape(2, 2)
        marginals, expected = _marginals(weights[ids].sum(2) + bias, moves)
        wrong = truth - marginals
        slope = np.bincount(ids.ravel(), np.repeat(wrong.ravel(), width), minlength=size)
        slope[0] = 0.0
        slope = np.concatenate((slope, [wrong.sum()], (seen_pairs - expected).ravel())) - 0.05 * values
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        values = values + 0.2 * (mean / (1 - 0.9 ** turn)) / (np.sqrt(spread / (1 - 0.99 ** turn)) + 1e-8)
    return SpanModel({f: float(values[i]) for f, i in index.items() if abs(values[i]) > 0.05},
                     float(values[size]), values[size + 1:].reshape(2, 2))


class _Emissions(dict):
    """Emission by word, worked out once for each spelling a task meets."""

    def __init__(self, model: SpanModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: bytes) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = self.model.emission(word) or 0.0  # one shared zero for the many plain words
        return value


def word_marginals(emissions: np.ndarray, model: SpanModel) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the words with weighted features, and their toxic marginals."""
    step = np.exp(model.transitions)
    plain = step * np.array([1.0, np.exp(model.bias)])

    @lru_cache(None)
    def across(run: int) -> np.ndarray:
        power = np.linalg.matrix_power(plain / np.abs(np.linalg.eigvals(plain)).max(), run)
        return power / power.sum()

    at = np.flatnonzero(emissions)
    local = np.stack((np.ones(len(at)), np.exp(np.clip(emissions[at] + model.bias, -30, 30))), axis=1)
    runs = np.diff(at, prepend=-1, append=len(emissions)) - 1
    ahead, behind = np.empty_like(local), np.ones_like(local)
    # before the first word nothing is known: a leading run starts from its own first word
    now = np.array([1.0, np.exp(model.bias)]) @ across(int(runs[0]) - 1) @ step if runs[0] else np.ones(2)
    for i in range(len(at)):
        now = now * local[i]
        ahead[i] = now = now / now.sum()
        now = now @ across(int(runs[i + 1])) @ step
    now = across(int(runs[-1])) @ np.ones(2)
    for i in range(len(at) - 1, -1, -1):
        behind[i] = now / now.sum()
        now = across(int(runs[i])) @ step @ (local[i] * behind[i])
    both = ahead * behind
    return at, both[:, 1] / both.sum(1)


def tagged(docs: DataFrame, model: SpanModel, least: float = 0.5) -> DataFrame:
    """Each row of ``docs`` (as ``row``) with its toxicity ``score`` and ``spans``.

    The score is the largest toxic marginal of any word, 0 for texts without a
    suspicious word, null and empty ones included. ``spans`` lists, as
    (start, end, probability) in characters, the words whose marginal is at
    least ``least``.
    """
    def prepare():
        cache, word = _Emissions(model), re.compile(WORD)

        def score(text: bytes) -> tuple[float, list]:
            words = text.lower().split()
            emissions = np.fromiter(map(cache.__getitem__, words), np.float64, len(words))
            if not emissions.any():
                return 0.0, []
            at, chance = word_marginals(emissions, model)
            sure = dict(zip(at[chance >= least].tolist(), chance[chance >= least].tolist()))
            places = enumerate(word.finditer(text.decode("utf-8", "replace"))) if sure else ()
            return float(chance.max()), [dict(start=m.start(), end=m.end(), probability=sure[i])
                                         for i, m in places if i in sure]

        return lambda texts: list(zip(*map(score, text_bytes(texts))))

    return annotate(docs, "score double, spans array<struct<start: int, end: int, probability: double>>", prepare)


def learned(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> SpanModel:
    """Fit the field on a bounded sample of ``docs`` that ``labels`` (doc_id, toxic) cover."""
    sample = labelled_sample(docs, labels, "toxic", rows).toPandas()
    texts = ["" if t is None else t for t in sample["text"]]
    order = sorted(range(len(texts)), key=lambda i: texts[i])
    return fit([texts[i].encode() for i in order], [int(sample["label"][i]) for i in order])


def without_toxic(docs: DataFrame, model: SpanModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""
    return tagged(docs, model).where(F.col("score") < threshold).select("row.*")
