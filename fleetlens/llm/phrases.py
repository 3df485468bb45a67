"""Phrases whose words occur together more often than by chance.

Documents are indexed in shards: the Burrows-Wheeler transform of a shard's word
ids is all that is stored, beside the words. A phrase is an interval of the
sorted suffixes; its extensions by one word to the left are found from the
transform, and those to the right lie side by side inside the interval. All
intervals of one length are extended at once. Counts are summed over the shards.

Pairs come first. A longer phrase can only be frequent if all its pairs are, so
each shard gets back those of its pairs that are frequent overall and extends
no others.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from fleetlens.llm.texts import text_bytes, written

#: Text in one shard, in bytes.
SHARD_BYTES = 16_000_000
LONGEST, LEAST_COUNT, TOP = 5, 100, 2000

BREAK = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
SPACE = BREAK | np.isin(np.arange(256), list(b" \t"))
LOWER = np.arange(256, dtype=np.uint8) + 32 * np.isin(np.arange(256), range(65, 91)).astype(np.uint8)


def word_ids(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """Word ids from 1 in text order, with a 0 after each piece, and the words."""
    data = LOWER[np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)]
    inside = ~SPACE[data]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    coded = words.dictionary_encode()
    pieces = np.cumsum(BREAK[data])[starts]
    ids = np.zeros(len(starts) + len(np.unique(pieces)), np.int32)
    ids[np.arange(len(starts)) + np.concatenate(([0], np.cumsum(np.diff(pieces) > 0)))[:len(starts)]] = coded.indices.to_numpy() + 1
    return ids, coded.dictionary


def transform(ids: np.ndarray) -> np.ndarray:
    """Burrows-Wheeler transform: the id before each suffix, in suffix order.

    Suffixes end with their piece; equal ones keep text order. They are sorted
    by twice as many ids in each turn, as long as some are still alike.
    """
    ends = np.flatnonzero(ids == 0)
    left = ends[np.searchsorted(ends, np.arange(len(ids)))] - np.arange(len(ids))
    firsts = np.concatenate(([0], np.cumsum(np.bincount(ids))[:-1])) if len(ids) else np.zeros(1, int)
    rank, alike, length = firsts[ids], np.arange(len(ids)), 1
    while len(alike):
        sizes = np.bincount(rank[alike], minlength=1)
        alike = alike[(sizes[rank[alike]] > 1) & (left[alike] >= length)]
        keys = rank[alike] << 32 | rank[alike + length]
        order = np.argsort(keys, kind="stable")
        keys, alike = keys[order], alike[order]
        new = np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)]
        group = np.concatenate(([True], keys[1:] >> 32 != keys[:-1] >> 32))[:len(keys)]
        place = np.arange(len(keys))
        rank[alike] = (keys >> 32) + np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
        length *= 2
    return ids[np.argsort(rank, kind="stable") - 1]


class PhraseIndex:
    """Intervals of equal phrases among the sorted suffixes of a shard."""

    def __init__(self, before: np.ndarray):
        self.first = np.sort(before)
        #: Place of the suffix that starts one word later.
        self.next = np.argsort(before, kind="stable")

    def extended(self, phrases: np.ndarray) -> np.ndarray:
        """Numbers from 1 for the phrases one word longer, from those at each
        suffix; 0 where the piece ends before."""
        rest = phrases[self.next]
        whole = (self.first > 0) & (rest > 0)
        new = whole & np.concatenate(([True], (self.first[1:] != self.first[:-1]) | (rest[1:] != rest[:-1])))[:len(rest)]
        return np.where(whole, np.cumsum(new), 0)

    def words(self, places: np.ndarray, count: int) -> list[np.ndarray]:
        """The first ``count`` word ids of the suffixes at ``places``."""
        found = []
        for _ in range(count):
            found.append(self.first[places])
            places = self.next[places]
        return found


def counted(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and count of each phrase number."""
    places = np.flatnonzero(phrases)
    _, at, counts = np.unique(phrases[places], return_index=True, return_counts=True)
    return places[at], counts


def pair_keys(words: np.ndarray, left: np.ndarray, right: np.ndarray, lang: str) -> np.ndarray:
    """A number for each pair of words of a language, alike in all shards."""
    hashes = pd.util.hash_array(np.array([lang, *words], object), categorize=False)
    with np.errstate(over="ignore"):
        mixed = (hashes[left] * np.uint64(0x9E3779B97F4A7C15) + hashes[right]) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ mixed >> np.uint64(29)) + hashes[0]).view(np.int64)


def _words_of(row: dict) -> np.ndarray:
    return np.array(row["words"].decode().split("\n"), object)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def built(texts: dict[str, list[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, own in texts.items():
            ids, words = word_ids(own)
            if len(words):
                yield pa.RecordBatch.from_pydict({
                    "shard": [uuid.uuid4().int >> 65], "lang": [lang], "n": [int(np.count_nonzero(ids))],
                    "words": [b"\n".join(words.to_pylist())], "before": [transform(ids).astype("<i4").tobytes()]})

    held, size = {}, 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
            held.setdefault(lang, []).append(text)
            size += len(text)
            if size >= SHARD_BYTES:
                yield from built(held)
                held, size = {}, 0
    yield from built(held)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            index = PhraseIndex(np.frombuffer(row["before"], "<i4"))
            places, counts = counted(index.extended(index.first))
            keys = pair_keys(_words_of(row), *index.words(places, 2), row["lang"])
            for start in range(0, len(keys), 100_000):
                own = keys[start:start + 100_000]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), row["shard"])), pa.array(own), pa.array(counts[start:start + 100_000])],
                                                 names=["shard", "pair", "n"])


def _phrases(longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                index, words = PhraseIndex(np.frombuffer(row["before"], "<i4")), _words_of(row)
                spelled = pa.array(words, pa.string())
                phrases = index.first
                for count in range(1, longest + 1):
                    if count > 1:
                        phrases = index.extended(phrases)
                    if count == 2:  # longer phrases are only built from pairs that are frequent everywhere
                        places, _ = counted(phrases)
                        kept = np.isin(pair_keys(words, *index.words(places, 2), row["lang"]), np.array(row["frequent"] or [], np.int64))
                        pair = phrases = np.where(np.concatenate(([False], kept))[phrases], phrases, 0)
                    elif count > 2:
                        phrases = np.where(pair > 0, phrases, 0)
                    places, counts = counted(phrases)
                    for start in range(0, len(places), 100_000):
                        parts = [spelled.take(pa.array(w - 1)) for w in index.words(places[start:start + 100_000], count)]
                        text = pc.binary_join_element_wise(*parts, " ")
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([row["lang"]] * len(text)), text, pa.array(counts[start:start + 100_000])], names=["lang", "phrase", "n"])

    return run


def indexed(docs: DataFrame) -> DataFrame:
    """(shard, lang, n, words, before): indexes over the words of ``docs``, each of one language.

    ASCII letters count in lower case. Null texts have no words; a null lang is ``und``.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.col("text").cast("string"))
    return texts.mapInArrow(_index, "shard long, lang string, n long, words binary, before binary")


def frequent_phrases(index: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """(lang, phrase, size, n) of all phrases of up to ``longest`` words, single
    ones included, that occur ``least`` times or more."""
    pairs = index.select("shard", "lang", "words", "before").mapInArrow(_pairs, "shard long, pair long, n long")
    # a pair has one row for each shard that holds it
    overall = F.sum("n").over(Window.partitionBy("pair"))
    back = pairs.withColumn("overall", overall).where(F.col("overall") >= least).groupBy("shard").agg(F.collect_list("pair").alias("frequent"))
    found = (index.join(back, "shard", "left").select("lang", "words", "before", "frequent")
             .mapInArrow(_phrases(longest), "lang string, phrase string, n long"))
    return (found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
            .select("lang", "phrase", F.size(F.split("phrase", " ")).alias("size"), "n"))


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    Phrases of 2 to ``longest`` words stay inside pieces, which end at
    punctuation and line breaks, and occur ``least`` times or more. The score is 1000 times the
    count ``a`` against what the counts ``l`` and ``r`` of the two parts lead to expect among
    ``n`` words, at the cut where that is least. Phrases that always occur
    inside a longer one are left out. Repeated rows count each time; no
    documents give no rows.
    """
    index = written(indexed(docs), "phrase-index")
    phrases = written(frequent_phrases(index, longest, least), "phrases")
    totals = index.groupBy("lang").agg(F.sum("n").alias("total"))
    words = F.split("phrase", " ")

    def joined(start, count):
        return F.array_join(F.slice(words, start, count), " ")

    size = F.col("size")
    cuts = phrases.where("size > 1").select(
        "lang", "phrase", F.col("n").alias("a"), size, F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", joined(F.lit(1), F.col("cut")).alias("first"), joined(F.col("cut") + 1, size - F.col("cut")).alias("rest"))
    parts = phrases.select("lang", "phrase", "n")
    cuts = (cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
            .join(totals, "lang"))
    cuts = cuts.select("lang", "phrase", "a", "total", "l", "r", "cut", F.expr(
        "(1000BD * cast(a as decimal(38,0)) * cast(total as decimal(38,0))) div (cast(l as decimal(38,0)) * cast(r as decimal(38,0)))").alias("score"))
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "total")).alias("best")).select("lang", "phrase", "best.*")
    inner = F.array(joined(F.lit(1), size - 1), joined(F.lit(2), size - 1))
    longer = (phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("within")))
    alone = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(F.col("within") < F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
