"""Each operator against a plain version of itself on small rows made up for the test."""

from __future__ import annotations

import os
import random
import re
from zlib import crc32

import numpy as np
import pytest

from fleetlens.llm import (class_lm, components, decontamination, language, mixing, neighbours, quality, repeats,
                           simhash, token_files, toxicity)

SCHEMA = "doc_id long, text string, source string, lang string, score double, row string"
rng = random.Random(4)
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("na", "ri", "be", "do", "")]
PASSAGE = " ".join(rng.choice(VOCABULARY) for _ in range(70))


def prose(words: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Copies, shared passages, a very long text, nulls, empty and blank texts, repeated ids and rows."""
    texts = [prose(rng.randint(1, 120)) for _ in range(40)]
    texts += [texts[3], texts[3] + " extra", f"{prose(9)} {PASSAGE} {prose(7)}", f"{PASSAGE}\n{prose(30)}", prose(30_000),
              None, "", " \n\t ", "Ünï — 漢字 \x1c a  b\r\n\n c ", "A. B, c's <|endoftext|>!"]
    found = [(i, t, rng.choice("abc") if i % 7 else None, "xx", 0.5, "r") for i, t in enumerate(texts)]
    return found + [found[5], found[42], (7, "another text under a used id", None, None, None, None), (None, PASSAGE, "a", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (139, 200)]
    found = dict(map(tuple, components.component_roots(spark.createDataFrame(edges, "node long, other long")).collect()))
    assert found == {i: 0 for i in range(1, 21)} | {i: 100 for i in [*range(101, 140), 200]}


def test_every_close_pair_meets_at_an_anchor():
    values = np.random.default_rng(1).integers(0, 1 << 63, 300)
    flips = [sum(1 << b for b in rng.sample(range(63), rng.randint(0, 3))) for _ in values]
    near = values ^ np.array(flips)
    def places(prints, only_home):
        found = [set() for _ in prints]
        for i, anchor, home in zip(*simhash.anchors(prints)):
            if home or not only_home:
                found[i].add(int(anchor))
        return found
    assert all(a & b for a, b in zip(places(values, True), places(near, False)))


def test_near_duplicates(docs, nothing, rows):
    found = simhash.near_duplicates(docs).collect()
    prints = [(r[0], simhash.fingerprint((r[1] or "").encode().lower().split())) for r in rows]
    assert sorted(((r.doc_id, r.fingerprint) for r in found), key=str) == sorted(prints, key=str)
    group = {i: i for i, _ in prints if i is not None}
    for _ in range(5):
        for i, a in prints:
            for j, b in prints:
                if None not in (i, j) and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    by_print = {r.fingerprint: r.component_id for r in found}
    assert all(by_print[a] == group[i] for i, a in prints if i not in (None, 7))
    kept = simhash.keep_one(docs)
    left, groups = {p: p for _, p in prints}, {a: {b for _, b in prints if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3} for _, a in prints}
    for _ in range(5):
        for a, others in groups.items():
            left[a] = min(left[b] for b in others)
    assert kept.columns == docs.columns and kept.count() == len(set(left.values()))
    assert {7} <= {r.doc_id for r in kept.where("text = 'another text under a used id'").collect()}
    assert simhash.near_duplicates(nothing).count() == 0 == simhash.keep_one(nothing).count()


def test_repeated_passages(docs, nothing, rows):
    first: dict = {}
    for i, text, *_ in rows:
        words = (text or "").encode().split() if i is not None else []
        for a in range(len(words) - 49):
            key = tuple(words[a:a + 50])
            first[key] = min(i, first.get(key, i))
    expected = []
    for i, text, *_ in rows:
        words, gone = (text or "").encode().split(), set()
        for a in range(len(words) - 49):
            if i is not None and first[tuple(words[a:a + 50])] < i:
                gone |= set(range(a, a + 50))
        expected.append((i, len(words), len(gone), b" ".join(w for a, w in enumerate(words) if a not in gone).decode()))
    assert sum(e[2] for e in expected) >= 70
    assert sorted(map(tuple, repeats.without_repeats(docs).collect()), key=str) == sorted(expected, key=str)
    assert repeats.without_repeats(nothing).count() == 0


def test_benchmark_passages(spark, docs, nothing, rows):
    items = [(1, PASSAGE.upper()), (2, "used id"), (3, None), (4, ""), (1, PASSAGE), (10, "never seen words here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 200):  # in one block and in several
        found = decontamination.marked(docs, benchmark, block_bytes=block_bytes).select("row.doc_id", "row.text", "n_hit", "items").collect()
        assert len(found) == len(rows)
        for r in found:
            inside = r.text is not None and PASSAGE in r.text
            assert (r.n_hit, r.items) == ((70, ["1"]) if inside else (2, ["2"]) if "used id" in (r.text or "") else (0, []))
    assert decontamination.without_contaminated(docs, benchmark).columns == docs.columns
    assert decontamination.marked(nothing, benchmark).count() == 0
    assert decontamination.without_contaminated(docs, benchmark.limit(0)).count() == len(rows)


def test_token_files_round_trip(spark, docs, nothing, rows, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    token_files.write_token_files(docs, str(tmp_path / "tokens"), path, 2)
    found = token_files.read_token_files(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    expected = [(i, ids) for i, t, *_ in rows for ids in [tokenizer.encode(t or "", add_special_tokens=False).ids + [2]]]
    assert [i for i, ids in expected if tokenizer.token_to_id("<|endoftext|>") in ids] == [i for i, t, *_ in rows if "<|endoftext|>" in (t or "")]
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in found), key=str) == sorted(
        ((i, len(x), crc32(np.array(x, "<u4").tobytes())) for i, x in expected), key=str)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1].tolist()]
    assert [r.doc_id for r in found[1:]] == sorted(i for i, *_ in rows if i is not None)
    with pytest.raises(FileExistsError):
        token_files.write_token_files(nothing, str(tmp_path / "tokens"), path, 2)
    token_files.write_token_files(nothing, str(tmp_path / "none"), path, 2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_mix_reaches_its_targets(spark, docs, nothing, rows):
    sized = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 0)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sized).collect()}
    # a is full at 200; b, c share the other 2950 as 2 to 1, where b is full at 2000
    assert found == pytest.approx({"a": 200.0, "b": 2950 * 2 / 3, "c": 2950 / 3, None: 0.0})
    planned = mixing.planned(docs).collect()
    assert len(planned) == len(rows) and all(0 <= r.copies <= 2 for r in planned)
    assert sorted(map(str, planned)) == sorted(map(str, mixing.planned(docs).collect()))
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in planned)
    assert mixing.mixed(nothing).count() == 0


def test_nearest_by_inner_product(spark):
    vectors = np.random.default_rng(2).normal(size=(900, 6)).round(2) * np.random.default_rng(3).uniform(0.5, 3, (900, 1))
    vectors[100:160] = vectors[100]
    data = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 6), (2002, [1.0, None] + [1.0] * 4), (2003, [float("nan")] * 6), data[4]]
    table = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), 20, factor=1.0).orderBy("query_id", "rank").collect()
    for query in range(0, 900, 20):
        scores = np.einsum("ij,j->i", vectors, vectors[query])
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:20]
        assert [r.vec_id for r in found if r.query_id == query] == order
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_class_model_counts_and_gains(spark, docs, nothing, rows):
    # units 0-3 and 4-7 alternate; uneven counts, as an even start would be a saddle point
    pairs = np.kron(np.eye(2)[::-1], np.full((4, 4), 50)) * np.random.default_rng(0).uniform(0.5, 1.5, (8, 8)) + 1
    classes = class_lm.exchange_clusters(pairs, classes=2)
    assert len(set(classes[:4])) == len(set(classes[4:])) == 1 and classes[0] != classes[4]
    model = class_lm.learned(docs.select("text"))
    tokens = sum(len((t or "").encode().split()) + 1 for _, t, *_ in rows)
    assert model.tokens == tokens
    found = class_lm.scored(docs, model).collect()
    assert len(found) == len(rows) and all(r.n_known == r.n_tokens and r.score < 0 < r.perplexity for r in found)
    assert {r.n_known for r in class_lm.scored(docs, class_lm.learned(nothing.select("text"))).collect()} == {0}


def test_rare_words_have_the_class_of_their_neighbours(spark):
    # made-up words with one ending: those of two kinds take turns, the last of each kind are rare
    kinds = [[f"{kind}{i}end" for i in range(450)] for kind in "pq"]
    texts = [" ".join(kinds[i % 2][min(rng.randrange(450), rng.randrange(450))] for i in range(40)) for _ in range(900)]
    model = class_lm.learned(spark.createDataFrame([(t,) for t in texts], "text string"))
    rare = [(*kinds[0][i:i + 3], *kinds[1][i:i + 3]) for i in range(300, 390, 3)]
    asked = [(i, " ".join(words[j] for j in order)) for i, words in enumerate(rare) for order in ((0, 3, 1, 4, 2, 5), (0, 1, 2, 3, 4, 5))]
    found = {r.row.text: r.score for r in class_lm.scored(spark.createDataFrame(asked, "id long, text string"), model).collect()}
    assert [odd for (_, usual), (_, odd) in zip(asked[::2], asked[1::2]) if found[usual] < found[odd] + 1] == []


def test_all_training_texts_count_for_the_order_of_classes(spark, docs, rows, monkeypatch):
    counted, count = [], class_lm.class_pairs
    monkeypatch.setattr(class_lm, "class_pairs", lambda *given: counted.append(count(*given)) or counted[-1])
    class_lm.learned(docs.select("text"))
    texts = [len((t or "").encode().split()) + 1 for _, t, *_ in rows]
    # neighbours are counted across texts too, but not from one batch of texts to the next
    assert sum(texts) - len(texts) <= counted[0].sum() < sum(texts)


def test_toxic_words_are_found_with_their_places(docs, nothing, spark):
    insults = ["grolfing", "grolfed", "snarkle"]  # made-up insults
    texts = [f"{prose(12)} {insults[i % 3]}, {prose(9)}" if i % 4 == 0 else prose(25) for i in range(240)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(1, None), (999, 1)], "doc_id long, toxic int")
    model = toxicity.learned(table, labels)
    for r in toxicity.tagged(table, model).collect():
        assert (r.score >= 0.3) == (r.row.doc_id % 4 == 0)
        assert all(re.fullmatch("|".join(insults) + r"[,]?|\w+,", r.row.text[s.start:s.end]) for s in r.spans)
    assert toxicity.without_toxic(docs, model).count() == docs.count()
    assert toxicity.learned(nothing, labels).weights == {}


def test_run_powers_equal_word_by_word_passes():
    model = toxicity.SpanModel({b"bad ": 6.0}, -3.0, np.array([[1.0, -0.5], [-0.7, 0.4]]))
    emissions = np.zeros(60)
    emissions[[0, 7, 8, 40]] = [6.0, 2.0, -1.0, 6.0]
    at, chance = toxicity.word_marginals(emissions, model)
    assert chance == pytest.approx(toxicity._marginals((emissions + model.bias)[None], model.transitions)[0][0][at])


def test_quality_rules_part_prose_from_noise(spark, docs, nothing):
    texts = [prose(40) if i % 3 else " ".join(["###"] * 40) for i in range(150)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = quality.learned(table, spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(100)], "doc_id long, quality int"))
    assert all((r.score >= 0.5) == (r.row.doc_id % 3 > 0) for r in quality.scored(table, model).collect())
    assert all(0 <= r.score <= 1 for r in quality.scored(docs, model).collect())
    assert quality.learned(nothing, spark.createDataFrame([], "doc_id long, quality int")).rules == ()


def test_languages_by_letters(spark, docs, nothing):
    texts = {"aa": "kana loma teri kano ", "bb": "schrift wurz pfelk strumpf "}
    table = spark.createDataFrame([(i, n, t * 3) for i in range(5) for n, t in texts.items()], "doc_id long, lang string, text string")
    profiles = language.prototypes(table)
    odd = spark.createDataFrame([("aa", "kano loma"), ("bb", "wurz"), ("und", "12 – 3"), ("und", ""), ("und", None)], "lang string, text string")
    assert all(r.lang_pred == r.row.lang and 0 <= r.score <= 1 for r in language.identified(odd, profiles).collect())
    assert {r.lang_pred for r in language.identified(docs, language.prototypes(nothing)).collect()} == {"und"}


def test_vectors_made_in_blocks_add_up_the_same(monkeypatch):
    texts = ["".join(chr(0x4E00 + rng.randrange(300)) for _ in range(12_000)), "kana loma", None]
    owner, grams, held = language.ngrams(texts)
    monkeypatch.setattr(language, "HELD_GRAMS", 10)
    made = language.ngrams(texts)[2]
    counts = np.bincount(grams).astype(np.float32)
    assert len(held) > language.BLOCK and held.held is not None and made.held is None
    assert (held.bundled(counts) == made.bundled(counts)).all()
    some = np.unique(grams[owner == 1])
    assert (made.bundled(counts[some], some) == held.bundled(counts[some], some)).all()
