"""Columns that the jobs return, against plain versions over small tables made up for the test."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from zlib import crc32

import pytest
from xxhash import xxh64_intdigest

from fleetlens.llm import jobs

rng = random.Random(12)
WORDS = [a + b for a in ("ka", "lo", "mi", "tu") for b in ("na", "ri", "be", "do")]


def prose(words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    item = prose(30)
    found = [prose(rng.randint(1, 90)) for _ in range(60)]
    found += [found[3], found[4] + " Tail", f"{prose(5)} {item.upper()[:60]} {prose(5)}", f"{item} {prose(60)}", None, "", "Ab, cD."]
    return item, list(enumerate(found))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    root, (item, rows) = str(tmp_path_factory.mktemp("corpus")), texts
    docs = [(i, t, "en", "abcd"[i % 4] if i % 9 else None, len(t or "")) for i, t in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    items = [("7", item), ("10", item[:70]), ("9", "ab cd"), ("8", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_fingerprints_are_written_in_hex(spark, folder, texts):
    def plain(text: str) -> str:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        parts = [words[i:i + 3] for i in range(len(words) - 2)] or [words] * bool(words)
        hashes = [xxh64_intdigest(" ".join(p).encode(), 42) for p in parts]
        return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"

    found = {r.doc_id: r.fingerprint for r in jobs.near_duplicate_groups(spark, folder).collect()}
    assert found == {i: plain(t or "") for i, t in texts[1]}


def test_benchmark_words_are_counted_also_in_parts_of_passages(spark, folder, texts):
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    item, rows = texts
    windows = {}
    for name, text in (("7", item), ("10", item[:70]), ("9", "ab cd")):
        words = split(text)
        for i in range(max(1, len(words) - 9)):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(name)
    found = {r.doc_id: r for r in jobs.benchmark_overlap(spark, folder).collect()}
    hits = 0
    for i, text in rows:
        words, hit, items = split(text), set(), set()
        for window, names in windows.items():
            for a in range(len(words) - len(window) + 1):
                if tuple(words[a:a + len(window)]) == window:
                    hit |= set(range(a, a + len(window)))
                    items |= names
        hits += bool(hit)
        r = found[i]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(words), len(hit), len(items), bool(hit))
        assert r.items_sha256 == sha256(",".join(sorted(items)).encode()).hexdigest()
    assert hits >= 3


def test_mix_takes_about_its_targets(spark, folder, texts):
    found = jobs.source_mix(spark, folder).collect()
    assert sum(r.size for r in found) == sum(len((t or "").split()) for _, t in texts[1])
    by_target = {}
    for r in found:
        assert r.taken <= 2 * r.size
        taken = by_target.setdefault((r.source_size, r.target), [0, 0])
        taken[0] += r.taken
        taken[1] = max(taken[1], r.size)
    for (_, target), (taken, largest) in by_target.items():
        assert abs(taken - target) <= 4 * largest


def test_held_out_rows_and_kept_words(spark, folder, texts):
    likelihood = {r.doc_id: r for r in jobs.text_likelihood(spark, folder).collect()}
    assert all(r.held_out == (crc32(str(i).encode()) % 7 == 2) for i, r in likelihood.items())
    kept = {r.doc_id: r for r in jobs.repeated_passages(spark, folder).collect()}
    for i, text in texts[1][:60]:
        assert kept[i].n_removed == 0 and kept[i].kept_sha256 == sha256(" ".join((text or "").split()).encode()).hexdigest()
