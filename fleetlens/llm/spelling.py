"""Spelling variants: words one edit apart, and the common form that each stands for.

Two words one edit apart agree before or behind the part that holds the edit, so
words are grouped by all but one half of their letters. Each group is a sorted
list. A word is compared with the whole list at once: words with a common
beginning share the rows of the edit matrix up to there, only the three cells
around the diagonal are kept, and a range of words is skipped as soon as
its common beginning is more than one edit away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from fleetlens.llm.texts import whole_groups, written

LEAST_LETTERS, LEAST_COUNT = 7, 2
#: A form occurs so many times as often as its variant, at least.
RATIO = 10
#: Words in a group, at most; those of larger groups are grouped by all but one letter.
CROWD = 50_000


def near_words(words: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of all words of a group that are one edit apart.

    ``words`` are sorted within their groups, without repeats.
    """
    width = max(map(len, words))
    letters = np.zeros((len(words), width + 2), np.uint32)
    letters[:, :width] = np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    new = np.concatenate(([True], groups[1:] != groups[:-1]))
    edges = np.append(np.flatnonzero(new), len(words))
    # one row for each word and range of words with a common beginning: three cells of the edit matrix
    word, at = np.arange(len(words)), np.cumsum(new) - 1
    start, end = edges[at], edges[at + 1]
    cells = np.tile(np.array([2, 0, 1], np.uint8), (len(words), 1))
    found = []
    for depth in range(width + 1):
        new[1:] |= letters[1:, depth] != letters[:-1, depth]
        edges = np.append(np.flatnonzero(new), len(words))
        first, last = np.searchsorted(edges, start), np.searchsorted(edges, end)
        row = np.repeat(np.arange(len(word)), last - first)
        inner = np.arange(len(row)) + np.repeat(first - np.concatenate(([0], np.cumsum(last - first)[:-1])), last - first)
        word, cells, start, end = word[row], cells[row], edges[inner], edges[inner + 1]
        letter = letters[start, depth]
        over = letter == 0  # the range is one whole word
        offset = lengths[word[over]] - depth + 1
        near = (offset >= 0) & (offset <= 2)
        near[near] = cells[over][near, offset[near]] == 1
        found.append((word[over][near], start[over][near]))
        own = letters[word]
        below = cells[:, 0] + (letter != own[:, depth - 1]) if depth else np.full(len(word), 2, np.uint8)
        below = np.minimum(below, cells[:, 1] + 1)
        level = np.minimum(cells[:, 1] + (letter != own[:, depth]), np.minimum(cells[:, 2], below) + 1)
        above = np.minimum(cells[:, 2] + (letter != own[:, min(depth + 1, width + 1)]), level + 1)
        cells = np.minimum(np.stack((below, level, above), axis=1), 2).astype(np.uint8)
        going = ~over & (cells.min(1) <= 1)
        word, start, end, cells = word[going], start[going], end[going], cells[going]
        if not len(word):
            break
    return tuple(np.concatenate(side) for side in zip(*found))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "length", "group"):
        cuts = [0, *(np.flatnonzero(np.diff(table["length"])) + 1), len(table["length"])]
        for a, b in zip(cuts[:-1], cuts[1:]):
            i, j = near_words(table["word"][a:b], table["group"][a:b])
            yield pa.RecordBatch.from_arrays([pa.array(table["word"][a:b][i], pa.string()), pa.array(table["word"][a:b][j], pa.string()),
                                              pa.array(table["n"][a:b][j])], names=["word", "near", "near_n"])


def _grouped(words: DataFrame, parts: Column) -> DataFrame:
    """``words`` by the letters outside each of their ``parts``, for a shorter
    word of the same ``length`` and of one letter less."""
    sized = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length"))
    length, part = F.col("length"), F.col("part")
    cut = sized.select("*", parts.alias("parts")).select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    before = F.floor(length * part / F.col("parts")).cast("int")
    behind = length - F.floor(length * (part + 1) / F.col("parts")).cast("int")
    return cut.select("length", F.xxhash64(part, F.col("parts"), F.col("word").substr(F.lit(1), before),
                                           F.when(behind > 0, F.col("word").substr(-behind, behind)).otherwise("")).alias("group"), "word", "n")


def near_pairs(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all distinct words (word, n) that differ by one
    inserted, deleted or replaced letter, in both directions."""
    halves = _grouped(words, F.lit(2))
    crowded = halves.groupBy("length", "group").count().where(F.col("count") > CROWD).select("length", "group")
    fine = _grouped(halves.join(crowded, ["length", "group"], "left_semi").select("word", "n").distinct(), F.col("length"))
    groups = halves.join(crowded, ["length", "group"], "left_anti").union(fine)
    return (groups.repartition("length", "group").sortWithinPartitions("length", "group", "word")
            .mapInArrow(_scan, "word string, near string, near_n long").distinct())


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) from each word ends.

    Each turn doubles the steps taken; ``forms`` must not lead in circles.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = written(roots.join(roots.toDF("root", "next"), "root", "left").select("word", "root", "next"), "forms")
        roots = further.select("word", F.coalesce("next", "root").alias("root"))
        if further.where(F.col("next").isNotNull()).isEmpty():
            return roots


def variants(words: DataFrame, letters: int = LEAST_LETTERS, least: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each distinct ``word`` of
    ``letters`` or more that occurs ``least`` times or more.

    ``words`` has one row for each occurrence. The form of a word is the most common word one edit
    away, the first in order of code points among equals, if it is ``ratio`` times as common; root
    is the last form in turn, or the word itself. Null and short words take no part.
    """
    if ratio <= 1:
        raise ValueError("a form must be more common than its variants")
    counts = written(words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n"))
                     .where(F.col("n") >= least), "words")
    best = near_pairs(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    near, common = F.col("best.near"), -F.col("best.col1")
    chosen = F.coalesce(common >= ratio * F.col("n"), F.lit(False))
    found = written(counts.join(best, "word", "left").select(
        "word", F.when(chosen, near).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, common).alias("form_n")), "forms")
    roots = last_forms(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
