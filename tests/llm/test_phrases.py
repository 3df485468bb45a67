"""Collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from fleetlens.llm import phrases

rng = random.Random(8)
SCHEMA = "doc_id long, text string, lang string, n long, phrase string"


def plain(rows, longest, least, top):
    """(lang, rank, phrase, a, l, r, n, score) by counting all phrases."""
    counts, totals = {}, Counter()
    for _, text, lang, *_ in rows:
        lang, lower = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + size])] += 1
    found = []
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, f in often.items() for i in range(len(q)) for j in range(i + 1, len(q) + 1)
                  if j - i < len(q) and f >= own[q[i:j]]}
        rows = []
        for p, a in often.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Skewed words, common passages, copies, and odd texts made up for the test."""
    vocabulary = ["ka", "Lo", "mí", "tu", "漢字", "re x", "so"] + [f"w{i}" for i in range(30)]
    phrase = "an often repeated run of words"
    found = []
    for i in range(300):
        words = [vocabulary[min(rng.randrange(37), rng.randrange(37))] + rng.choice(["", "", "", ",", ".", "\n", "\t"]) for _ in range(rng.randint(1, 60))]
        if i % 3 == 0:
            words.insert(rng.randrange(len(words)), phrase)
        found.append((i, " ".join(words), rng.choice(["en", "en", "de", None]), 1, "x"))
    odd = [None, "", " \t ", "...", "ka " * 5000, "a,b;c:d!e?f", "so so so so so so"]
    return found + [(1000 + i, t, "en", None, None) for i, t in enumerate(odd)] + [found[3]] * 9


def test_collocations_equal_plain_counting(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)  # three shards of each language
    for longest, least, top in ((5, 12, 40), (3, 3, 10_000)):
        found = phrases.collocations(docs, longest, least, top)
        assert sorted(map(tuple, found.collect())) == plain(rows, longest, least, top)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_transform_sorts_whole_pieces():
    ids = np.array([w for _ in range(60) for w in [*(rng.randint(1, 3) for _ in range(rng.randint(1, 40))), 0]], np.int32)
    ends = np.flatnonzero(ids == 0)
    order = sorted(range(len(ids)), key=lambda i: (ids[i:ends[np.searchsorted(ends, i)] + 1].tolist(), i))
    assert phrases.transform(ids).tolist() == [ids[i - 1] for i in order]
