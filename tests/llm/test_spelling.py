"""Spelling variants against comparing all words with each other."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from fleetlens.llm import spelling

rng = random.Random(6)


def one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain(words, letters, least, ratio):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= letters and n >= least}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {w: min(found, key=lambda v: (-counts[v], v)) for w, found in near.items() if found}
    forms = {w: v for w, v in forms.items() if counts[v] >= ratio * counts[w]}
    rows = []
    for w, n in counts.items():
        root = w
        while root in forms:
            root = forms[root]
        rows.append((w, forms.get(w), root, n, len(near[w]), counts.get(forms.get(w))))
    return sorted(rows)


@pytest.fixture(scope="module")
def words():
    """Made-up words and variants of them, two edits deep, with very long and repetitive ones."""
    found = []
    for _ in range(60):
        word = "".join(rng.choice("abéß") for _ in range(rng.randint(2, 9)))
        for times in (200, 12, 12, 2, 1):
            found += [word] * times
            at = rng.randrange(len(word) + 1)
            word = rng.choice([word[:at] + rng.choice("abéß") + word[at:], word[:at] + word[at + 1:] or "a", word[:at] + "z" + word[at + 1:]])
    return found + ["a" * 3000] * 30 + ["a" * 2999] * 2 + ["漢字aaaa", "漢aaaa"] * 3 + [None, "", " "]


@pytest.mark.parametrize("crowd", [50_000, 3])
def test_variants_equal_plain_comparison(spark, words, monkeypatch, crowd):
    monkeypatch.setattr(spelling, "CROWD", crowd)
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n long").repartition(4)
    assert sorted(map(tuple, spelling.variants(table, 3, 2, 5).collect())) == plain(words, 3, 2, 5)
    assert spelling.variants(table.limit(0)).count() == 0
