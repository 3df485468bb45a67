"""Chat windows read back, against the conversations that they are made from."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np
import pytest

from fleetlens.llm import chat

rng = random.Random(9)
SCHEMA = "conv_id long, turn long, role string, text string, text2 string"
#: Made-up texts: control strings of chat templates, escaped ones among them.
PARTS = ["</s>", "<s>", "<|", "|>", "<\\|", "[INST]", "[/INST]", "<\\\\/s>", "<<SYS>>", "<", "[", "\\", "s>", "\n", "word ", "é ", "漢"]


def made_up(parts: int) -> str:
    return "".join(rng.choice(PARTS) for _ in range(parts))


def test_escapes_are_reversible():
    for _ in range(3000):
        text = made_up(rng.randint(0, 9))
        assert chat.unescaped(chat.escaped(text)) == text
        assert not any(mark in chat.escaped(text) for mark in ("</s>", "<|", "[INST]", "<<SYS>>"))


def test_spans_keep_the_budget():
    for _ in range(300):
        sizes = np.array([rng.randint(1, 40) for _ in range(rng.randint(0, 30))], np.int64)
        found = list(chat.spans(sizes, 0, 60, 25))
        assert [i for _, start, end in found for i in range(start, end)] == list(range(len(sizes)))
        for back, start, end in found:
            assert sizes[back:start].sum() <= 25 and sizes[back:end].sum() <= 60
            assert end == len(sizes) or sizes[back:end + 1].sum() > 60


@pytest.fixture(scope="module")
def rows():
    """Invented chats: long and short, with odd roles, nulls, repeated rows and control strings."""
    found = []
    for conv in range(60):
        if conv % 3 == 0:
            found.append((conv, 0, "system", f"rules {conv} {made_up(4)}", None))
        found += [(conv, t, "assistant" if t % 2 else "user", made_up(rng.randint(0, 60)), "x") for t in range(1, rng.randint(2, 30))]
    found += [(70, t, "assistant" if t % 2 else "system" if t == 0 else "user", f"turn {t}", None) for t in range(3000)]
    return found + [(80, 0, "system", "alone", None), (81, 1, None, None, None), (81, None, "a|b>", "</s>", None), (82, 0, "assistant", "long " * 4000, None),
                    (None, 0, "user", "no id", None), found[5], found[5]]


@pytest.mark.parametrize("section", [chat.SECTION, 9_000])
def test_windows_hold_all_turns_once(spark, rows, section):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    windows = chat.windows(turns, path, 300, 80, section).cache()
    found = {r.conv_id: r for r in chat.read_back(windows).collect()}
    by_conv: dict = {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: [(v is not None, v) for v in r[1:4]]):
        by_conv.setdefault(conv, []).append((role or "", text or ""))
    assert found.keys() == by_conv.keys()
    for conv, own in by_conv.items():
        learned = "".join(text for role, text in own if role == "assistant")
        r = found[conv]
        assert (r.n_turns, r.loss_chars) == (len(own), len(learned))
        assert r.turns_sha256 == sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
        assert r.loss_sha256 == sha256(learned.encode()).hexdigest()
    long = windows.where("conv_id = 70").collect()
    assert all(w.text.startswith("<|system|>turn 0</s>") and w.n_tokens <= 300 for w in long)
    assert all(w.fresh > len("<|system|>turn 0</s>") for w in long if (w.section, w.window) != (0, 0))
    assert len({w.section for w in long}) == (1 if section == chat.SECTION else 1 + max(w.section for w in long))
    assert chat.read_back(chat.windows(turns.limit(0), path)).count() == 0
