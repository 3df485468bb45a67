"""Conversations as training windows of a bounded number of tokens.

Sums of the turns' tokens from the start of a conversation show where each window
can end with a whole turn. Every window begins with the system turn and, after the first, with
as many of the turns before it as the history allows. Only assistant texts that
no earlier window has had count for the loss.

A turn is written as ``<|role|>text</s>``. Control strings inside texts, those of
common chat templates too, get a backslash after their first character, one
more if they have some, so that reading back restores every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from fleetlens.llm.texts import written
from fleetlens.llm.token_files import encoder

BUDGET, HISTORY = 2048, 512
#: Characters of a conversation that one task formats together, and turns that a longer one is divided by.
SECTION, STEP = 4_000_000, 256

CONTROL = r"(?:\||/?s>|/?INST\]|/?SYS>>)"
PLAIN, ESCAPED = re.compile(rf"([<\[])(\\*{CONTROL})"), re.compile(rf"([<\[])\\(\\*{CONTROL})")
TURN = re.compile(r"<\|([^|]*)\|>(.*?)</s>", re.DOTALL)

WINDOWS = ("conv_id long, section long, window int, text string, n_tokens long, fresh int, "
           "loss array<struct<start: int, end: int>>")
ARROW_WINDOWS = pa.schema({
    "conv_id": pa.int64(), "section": pa.int64(), "window": pa.int32(), "text": pa.string(), "n_tokens": pa.int64(), "fresh": pa.int32(),
    "loss": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))})


def escaped(text: str) -> str:
    return PLAIN.sub(r"\1\\\2", text)


def unescaped(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def formatted(role: str | None, text: str | None) -> str:
    """One turn; a role is percent-encoded, a null role or text is an empty one."""
    return f"<|{quote(role or '', safe=' ')}|>{escaped(text or '')}</s>"


def spans(sizes: np.ndarray, first: int, budget: int, history: int) -> Iterator[tuple[int, int, int]]:
    """(repeated from, start, end) of windows over the turns from ``first`` on.

    The new turns and at most ``history`` tokens of turns before them stay within ``budget``. A turn
    over the budget has a window of its own.
    """
    sums = np.concatenate(([0], np.cumsum(sizes)))
    start = first
    while start < len(sizes):
        back = int(np.searchsorted(sums, sums[start] - history))
        if sums[start + 1] - sums[back] > budget:
            back = min(start, int(np.searchsorted(sums, sums[start + 1] - budget)))
        end = max(start + 1, int(np.searchsorted(sums, sums[back] + budget, "right")) - 1)
        yield back, start, end
        start = end


def _section_windows(section: int, turns: list[dict], budget: int, history: int) -> Iterator[dict]:
    opening, taken = "", 0
    if turns[0]["role"] == "system" and (section == 0 or turns[0]["kind"] == 0):
        system = turns.pop(0)
        opening, taken = system["turn"], system["size"]
    sizes = np.array([t["size"] for t in turns], np.int64)
    carried = sum(t["kind"] < 2 for t in turns)
    for number, (back, start, end) in enumerate(list(spans(sizes, carried, budget - taken, history)) or [(0, 0, 0)]):
        text, loss = opening + "".join(t["turn"] for t in turns[back:start]), []
        fresh = len(text) if section or number else 0
        for turn in turns[start:end]:
            if turn["role"] == "assistant":
                loss.append({"start": len(text) + turn["turn"].index("|>") + 2, "end": len(text) + len(turn["turn"]) - len("</s>")})
            text += turn["turn"]
        yield {"window": number, "text": text, "n_tokens": taken + int(sizes[back:end].sum()), "fresh": fresh, "loss": loss}


def _format(tokenizer: str, budget: int, history: int):
    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            rows = batch.to_pylist()
            written_out = [formatted(r["role"], r["text"]) for r in rows]
            for row, turn, size in zip(rows, written_out, encoder(tokenizer).encode([t.encode() for t in written_out])[1].tolist()):
                yield row | {"turn": turn, "size": size}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for (conv_id, section), own in groupby(turns(batches), lambda t: (t["conv_id"], t["section"])):
            for window in _section_windows(section, list(own), budget, history):
                held.append(window | {"conv_id": conv_id, "section": section})
                size += len(window["text"])
                if size > SECTION:
                    yield pa.RecordBatch.from_pylist(held, ARROW_WINDOWS)
                    held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, ARROW_WINDOWS)

    return run


def sectioned(turns: DataFrame, section: int = SECTION) -> DataFrame:
    """``turns`` with the ``section`` of their conversation and their ``kind`` in it:
    2 own turns, 1 the turns just before, 0 the system turn.

    Only conversations of more than ``section`` characters have several.
    """
    step = F.coalesce(F.floor(F.col("turn") / STEP), F.lit(-1 << 40))
    whole, so_far = Window.partitionBy("conv_id"), Window.partitionBy("conv_id").orderBy("step")
    sums = (turns.groupBy("conv_id", step.alias("step")).agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 20).alias("size"), F.min("turn").alias("least"))
            .withColumn("total", F.sum("size").over(whole)).where(F.col("total") > section))
    cut = sums.withColumn("section", F.floor((F.sum("size").over(so_far) - F.col("size")) / section))
    long = written(cut.select("conv_id", "step", "section", F.lead("section").over(so_far).alias("next"),
                              F.max("section").over(whole).alias("last"), F.min("least").over(whole).alias("least")), "sections")
    own = F.struct(F.coalesce("section", F.lit(0)).alias("section"), F.lit(2).alias("kind"))
    system = F.col("turn").eqNullSafe(F.col("least")) & (F.col("role") == "system")
    later = F.filter(F.sequence(F.lit(0).cast("long"), F.col("last")), lambda s: s > F.col("section"))
    places = (F.when(F.col("last").isNotNull() & system, F.concat(F.array(own), F.transform(later, lambda s: F.struct(s.alias("section"), F.lit(0).alias("kind")))))
              .when(F.col("next") > F.col("section"), F.array(own, F.struct(F.col("next").alias("section"), F.lit(1).alias("kind"))))
              .otherwise(F.array(own)))
    return (turns.withColumn("step", step).join(long, ["conv_id", "step"], "left")
            .select("conv_id", "turn", "role", "text", F.explode(places).alias("place")).select("*", "place.*").drop("place"))


def windows(turns: DataFrame, tokenizer: str, budget: int = BUDGET, history: int = HISTORY, section: int = SECTION) -> DataFrame:
    """Training windows of all conversations in ``turns`` (conv_id, turn, role, text).

    ``fresh`` is where in ``text`` the turns begin that no earlier window has; ``loss`` lists
    the places of assistant texts among them. Places count code points. A conversation
    starts with a system turn or has none. Rows with one turn number follow each other by role and text;
    those without a conv_id are one conversation. Null roles and texts count as empty.
    """
    placed = sectioned(turns, section)
    return (placed.repartition("conv_id", "section").sortWithinPartitions("conv_id", "section", "turn", "role", "text")
            .mapInArrow(_format(tokenizer, budget, history), WINDOWS))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    held: dict[str, list] = {name: [] for name in ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")}
    for conv_id, own in groupby(rows, lambda r: r["conv_id"]):
        count, learned, length, turns, loss = 0, 0, 0, sha256(), sha256()
        for row in own:
            length += len(row["text"])
            for role, text in TURN.findall(row["text"], row["fresh"]):
                count += 1
                turns.update(f"{unquote(role)}\n{unescaped(text)}\n".encode())
            for place in row["loss"]:
                text = unescaped(row["text"][place["start"]:place["end"]])
                learned += len(text)
                loss.update(text.encode())
        for name, value in zip(held, (conv_id, count, turns.hexdigest(), learned, loss.hexdigest(), length)):
            held[name].append(value)
        if len(held["conv_id"]) == 10_000:
            yield pa.RecordBatch.from_pydict(held)
            held = {name: [] for name in held}
    if held["conv_id"]:
        yield pa.RecordBatch.from_pydict(held)


def read_back(formatted_windows: DataFrame) -> DataFrame:
    """What ``windows`` hold of each conversation: its turns and the text under the
    loss mask, as counts and SHA-256 digests."""
    return (formatted_windows.repartition("conv_id").sortWithinPartitions("conv_id", "section", "window")
            .mapInArrow(_read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
