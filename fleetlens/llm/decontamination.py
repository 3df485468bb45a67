"""Benchmark passages in training texts, found with suffix arrays.

Each shard of training texts (a few megabytes within a task) gets an array of
its suffixes in order, by words. Every suffix of the benchmark is searched in it
by bisection; the suffixes around its place that share at least a window of
words with it are verbatim matches, which are then followed to their full
length. A suffix that runs into a word that no benchmark item has before a
window is full can't match and is left out of the array.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from fleetlens.llm.texts import annotate, text_bytes

WINDOW = 10
#: Benchmark text that tasks hold at once, in bytes; a larger benchmark is searched in several blocks.
BLOCK_BYTES = 32_000_000

#: Lower-cases ASCII letters and puts a space for ASCII characters that are neither letters nor digits.
WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class Suffixes:
    """All suffixes of benchmark items that begin a window, as word numbers."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW):
        self.words: dict[bytes, int] = {}
        text, self.start, self.width, self.item = [0], [], [], []
        self.names = sorted({name for name, _ in items})
        number = {name: i for i, name in enumerate(self.names)}
        for name, item in items:
            found = words_of(item)
            width = min(window, len(found))
            for i in range(len(found) - width + 1 if found else 0):
                self.start.append(len(text) + i)
                self.width.append(width)
                self.item.append(number[name])
            text += [self.words.setdefault(w, len(self.words) + 1) for w in found]
            text.append(0)
        self.text = np.array(text, np.int64)
        self.start, self.width, self.item = (np.array(x, np.int64) for x in (self.start, self.width, self.item))
        self.least = int(self.width.min()) if len(self.width) else 0
        self.longest = int(np.diff(np.flatnonzero(self.text == 0)).max()) if len(self.width) else 0


def suffix_array(text: np.ndarray, longest: int) -> np.ndarray:
    """Positions of ``text`` in the order of what follows, compared over at
    least ``longest`` words, by doubling."""
    rank, width = text, 1
    while True:
        after = np.zeros_like(rank)
        after[:-width] = rank[width:]
        key = rank * (int(rank.max()) + 1) + after if width < len(rank) else rank
        order = np.argsort(key, kind="stable")
        steps = np.concatenate(([0], np.diff(key[order]) != 0)).cumsum()
        rank = np.empty_like(steps)
        rank[order] = steps
        width *= 2
        if width >= min(longest, len(text)) or steps[-1] == len(text) - 1:
            return order


def _bound(shard: np.ndarray, order: np.ndarray, query: Suffixes, upper: bool) -> np.ndarray:
    """For each benchmark window, the first place in ``order`` whose suffix is
    not below it or, with ``upper``, is above it."""
    low, high = np.zeros(len(query.start), np.int64), np.full(len(query.start), len(order))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        at, asked, left = order[middle], query.start[open_], query.width[open_]
        below = np.full(len(open_), upper)
        same = np.arange(len(open_))
        depth = 0
        while same.size:
            same = same[(left[same] > depth)]
            mine, theirs = query.text[asked[same] + depth], shard[np.minimum(at[same] + depth, len(shard) - 1)]
            below[same[theirs < mine]] = True
            below[same[theirs > mine]] = False
            same = same[theirs == mine]
            depth += 1
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
    return low


def numbered(texts: Iterable[bytes], query: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """The benchmark's numbers of the words of all texts, 0 for other words and
    around each text, and where each text starts. Only one text's words exist at a time."""
    ids, starts = array("q", [0]), [1]
    for text in texts:
        ids.extend(map(query.words.get, words_of(text), repeat(0)))
        ids.append(0)
        starts.append(len(ids))
    return np.array(ids), np.array(starts)


def matches(ids: np.ndarray, starts: np.ndarray, query: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(document, first word, length, item) of all maximal verbatim matches in ``numbered`` texts."""
    none = np.zeros(0, np.int64)
    gaps = np.flatnonzero(ids == 0)
    runs = np.diff(gaps) > query.least
    if not query.least or not runs.any():
        return none, none, none, none
    inside = np.zeros(len(ids) + 1, np.int64)
    np.add.at(inside, gaps[:-1][runs], 1)
    np.add.at(inside, gaps[1:][runs] + 1, -1)
    places = np.flatnonzero(inside.cumsum()[:-1])
    # runs that touch share a gap; others are parted by the gap that ends them
    shard = ids[places]
    order = suffix_array(shard, query.longest)
    low, high = _bound(shard, order, query, False), _bound(shard, order, query, True)
    counts = high - low
    which = np.repeat(np.arange(len(counts)), counts)
    at = order[np.repeat(low, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)]
    length = query.width[which]
    going = np.arange(len(which))
    while going.size:
        mine = query.text[query.start[which[going]] + length[going]]
        going = going[(mine != 0) & (mine == shard[np.minimum(at[going] + length[going], len(shard) - 1)])]
        length[going] += 1
    first = places[at]
    document = np.searchsorted(starts, first, side="right") - 1
    return document, first - starts[document], length, query.item[which]


def _longest(spans: set[tuple[int, int]]) -> list[dict[str, int]]:
    """The spans that lie in no other, in order."""
    kept: list[dict[str, int]] = []
    for start, end in sorted(spans, key=lambda s: (s[0], -s[1])):
        if not kept or end > kept[-1]["end"]:
            kept.append({"start": start, "end": end})
    return kept


def _searched(docs: DataFrame, query: Suffixes) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(query)

    def prepare():
        query = shared.value

        def compute(texts: pa.Array) -> tuple[list, list, list]:
            ids, starts = numbered(text_bytes(texts), query)
            spans: list[set] = [set() for _ in range(len(texts))]
            items: list[set] = [set() for _ in range(len(texts))]
            for document, start, length, item in zip(*(x.tolist() for x in matches(ids, starts, query))):
                spans[document].add((start, start + length))
                items[document].add(item)
            return (np.diff(starts) - 1, [_longest(s) for s in spans],
                    [[query.names[i] for i in sorted(s)] for s in items])

        return compute

    return annotate(docs, "n_words long, spans array<struct<start: int, end: int>>, items array<string>", prepare)


def _covered(spans: Column) -> Column:
    """Words inside any of the spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(F.array_sort(spans), start, lambda done, s: F.struct(
        F.greatest(done["end"], s["end"]).alias("end"),
        (done["words"] + F.greatest(F.lit(0), s["end"] - F.greatest(done["end"], s["start"]))).alias("words")), lambda done: done["words"])


def marked(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each row of ``docs`` (as ``row``) with ``n_words``, the verbatim ``spans``
    (word offsets) it shares with the benchmark, the words in them (``n_hit``),
    the longest of them, and the ids of the ``items`` found, sorted as strings.

    A match is ``window`` consecutive words of an item, or the whole of a
    shorter one. Null texts and items have no words; an item id that repeats
    counts once.
    """
    items = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("string").alias("name"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    packed = docs
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).toPandas()
        query = Suffixes([(n, t.encode()) for n, t in sorted(zip(part["name"], part["text"]))], window)
        if block:  # the row so far becomes the next block's row, beside its text
            found = _searched(packed.withColumn("text", F.col("row.text")), query)
            packed = found.select("row.row", "n_words", F.concat("row.spans", "spans").alias("spans"), F.concat("row.items", "items").alias("items"))
        else:
            packed = _searched(packed, query)
    longest = F.coalesce(F.array_max(F.transform("spans", lambda s: s["end"] - s["start"])), F.lit(0))
    return packed.select("row", "n_words", "spans", _covered(F.col("spans")).alias("n_hit"), longest.alias("longest"),
                         F.array_sort(F.array_distinct("items")).alias("items"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that share no window of words with the benchmark."""
    return marked(docs, benchmark, window).where("n_hit = 0").select("row.*")
