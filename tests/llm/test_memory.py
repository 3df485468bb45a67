"""Memory that a task needs beside the texts it was given."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from fleetlens.llm import decontamination, toxicity


def test_benchmark_search_holds_no_word_lists(spark, monkeypatch):
    passage = " ".join(f"passage{i}" for i in range(12))
    texts = [" ".join(f"w{i * 1000 + j}" for j in range(1000)) for i in range(300)]
    texts[7] += f" {passage} end"
    query = decontamination.Suffixes([("a", passage.encode())])
    monkeypatch.setattr(decontamination, "annotate", lambda docs, fields, prepare: prepare)
    search = decontamination._searched(spark.range(1), query)()
    given = pa.array(texts)
    tracemalloc.start()
    counts, spans, items = search(given)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [int(n) for n in counts] == [1013 if i == 7 else 1000 for i in range(300)]
    assert spans == [[{"start": 1000, "end": 1012}] if i == 7 else [] for i in range(300)]
    assert items == [["a"] if i == 7 else [] for i in range(300)]
    assert peak < 50 * 300_000, f"{peak / 300_000:.0f} bytes a word"


def test_remembered_emissions_stay_bounded():
    model = toxicity.SpanModel({b"bad ": 2.0, "schlöss".encode(): 1.5})
    found = toxicity._Emissions(model)
    assert all(found[b"word%d" % i] == 0.0 for i in range(250_000))
    assert len(found) <= 200_000
    assert (found[b"(BAD)"], found["Schlösser".encode()], found[b"..."]) == (2.0, 1.5, 0.0)
