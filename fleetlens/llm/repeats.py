"""Passages that documents repeat verbatim from earlier ones.

Windows of half the length come first. Of all the half windows inside a full one
only that with the least hash is looked at; two equal full windows have the same
one. A full window is a candidate only if this half also occurs in another
document. Candidates are then compared at twice the length, the full one, and a
window that starts in a document with a smaller id is removed. The halves that
occur in several documents are kept as a bitmap of bounded size: a false hit
costs a comparison, never a wrong removal.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fleetlens.llm.texts import annotate, pieces, text_bytes, whole_groups, written

WINDOW = 50
#: Bits of the bitmap for each half window that repeats, and its largest size as a power of two (128 MB).
BITS_EACH, MOST_BITS = 32, 30
#: Bits of the bitmap that one task builds and the driver receives at once.
SLICE_BITS = 23

SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: A random number for each byte, and odd multipliers for the place of bytes in a word and words in a window.
BYTE_VALUES = np.random.default_rng(3).integers(0, 1 << 64, 256, dtype=np.uint64)
BYTE_STEP, WORD_STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


class _Powers:
    """Powers of an odd number modulo 2**64 and of its inverse, as far as needed."""

    def __init__(self, base: int):
        self.base, self.up, self.down = base, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def upto(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < count:
            size = 1 << max(12, count.bit_length())
            both = []
            for base in (self.base, pow(self.base, -1, 1 << 64)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                both.append(np.multiply.accumulate(steps))
            self.up, self.down = both
        return self.up[:count], self.down[:count]


_byte_powers, _word_powers = _Powers(BYTE_STEP), _Powers(WORD_STEP)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of each number over all of it."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """Polynomial hash of each span of ``values``, the same wherever it lies."""
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_places(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends in the bytes of a text."""
    inside = np.concatenate(([False], ~SPACE[raw], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes."""
    return _spans(BYTE_VALUES[raw], starts, ends, _byte_powers)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of the text."""
    raw = np.frombuffer(text, np.uint8)
    return span_hashes(raw, *word_places(raw))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` words."""
    starts = np.arange(max(0, len(words) - width + 1))
    return _spans(words, starts, starts + width, _word_powers)


def least_halves(words: np.ndarray, window: int) -> np.ndarray:
    """For each full window, the least hash of the half windows inside it."""
    if len(words) < window:
        return np.zeros(0, np.uint64)
    least = window_hashes(words, window // 2)
    left, width = window - window // 2 + 1, 1
    while width < left:
        step = min(width, left - width)
        least = np.minimum(least[:len(least) - step], least[step:])
        width += step
    return least


def _halves(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in pieces(batch, batch.column(1)):
                found = [np.unique(least_halves(word_hashes(t), window)) for t in text_bytes(texts)]
                ids = np.repeat(part.column(0).to_numpy(), [len(x) for x in found])
                hashes = np.concatenate(found)
                # a half met in several documents here needs only its first and last for the others to see
                order = np.lexsort((ids, hashes))
                hashes, ids = hashes[order], ids[order]
                new = hashes[1:] != hashes[:-1]
                kept = np.concatenate(([True], new)) | np.concatenate((new, [True])) if len(hashes) else np.zeros(0, bool)
                yield pa.RecordBatch.from_arrays([pa.array(hashes[kept].view(np.int64)), pa.array(ids[kept])], names=["half", "doc_id"])

    return run


def repeated_halves(docs: DataFrame, window: int) -> np.ndarray:
    """Bitmap of the half windows that occur in more than one document."""
    repeated = (docs.mapInArrow(_halves(window), "half long, doc_id long").groupBy("half")
                .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("half"))
    repeated = written(repeated, "repeated-halves")
    bits = min(MOST_BITS, max(SLICE_BITS, (repeated.count() * BITS_EACH).bit_length()))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "slice"):
            for number in np.unique(table["slice"]):
                marks = np.zeros(1 << SLICE_BITS, bool)
                marks[table["place"][table["slice"] == number]] = True
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([np.packbits(marks).tobytes()])], names=["slice", "marks"])

    place = F.shiftrightunsigned("half", 64 - bits)
    placed = repeated.select(F.shiftright(place, SLICE_BITS).alias("slice"), place.bitwiseAND((1 << SLICE_BITS) - 1).alias("place")).distinct()
    slices = (placed.repartition("slice").sortWithinPartitions("slice").mapInArrow(build, "slice long, marks binary"))
    bitmap = np.zeros(1 << bits - 3, np.uint8)
    size = 1 << SLICE_BITS - 3
    for row in slices.toLocalIterator():
        bitmap[row["slice"] * size:(row["slice"] + 1) * size] = np.frombuffer(row["marks"], np.uint8)
    return bitmap


def _candidates(window: int, shared):
    """(hash, doc_id, place, settled) of full windows whose least half repeats.

    ``place`` holds a checksum of the text above the word offset, so that rows
    that share a doc_id stay apart. A window already met in an earlier document
    of the same batch is settled; others ask all documents. Rows stay in the
    order of the text, in which they take half the room.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        shift = np.uint64(64 - 3 - (len(bitmap).bit_length() - 1))
        for batch in batches:
            for part, texts in pieces(batch, batch.column(1)):
                hashes, places, counts = [], [], []
                for text in text_bytes(texts):
                    words = word_hashes(text)
                    bit = least_halves(words, window) >> shift
                    at = np.flatnonzero(bitmap[bit >> np.uint64(3)] >> (np.uint8(7) - (bit & np.uint64(7)).astype(np.uint8)) & 1)
                    hashes.append(window_hashes(words, window)[at])
                    places.append(at + (crc32(text) >> 1 << 32))
                    counts.append(len(at))
                ids = np.repeat(part.column(0).to_numpy(), counts)
                hashes, places = np.concatenate(hashes), np.concatenate(places)
                order = np.lexsort((ids, hashes))
                settled = np.empty(len(ids), bool)
                settled[order] = ids[order] > ids[order][np.searchsorted(hashes[order], hashes[order])]
                # settled rows only pass through: any key spreads them, so that a common window fills no task
                hashes[settled] = mix((ids ^ places)[settled].view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(ids), pa.array(places), pa.array(settled)],
                                                 names=["hash", "doc_id", "place", "settled"])

    return run


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows, sorted by hash and doc_id, whose window an earlier document has."""
    last, first = None, None
    for batch in batches:
        if not len(batch):
            continue
        hashes, ids, places, settled = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
        new = np.concatenate(([hashes[0] != last], hashes[1:] != hashes[:-1]))
        group = np.cumsum(new) - 1
        firsts = ids[new]
        if not new[0]:  # the run began in the batch before
            group, firsts = group + 1, np.concatenate(([first], firsts))
        found = settled | (ids > firsts[group])
        last, first = hashes[-1], firsts[-1]
        yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(places[found])], names=["doc_id", "place"])


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of ``docs``.

    A word goes if it lies in a run of ``window`` words that also starts in a
    document with a smaller doc_id; ``kept`` holds the other words joined by
    single spaces. Windows are judged on the texts as given. Null texts have no
    words. Rows without a doc_id keep all words and take none from others; rows
    that share a doc_id take none from each other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = docs.where("doc_id is not null and text is not null")
    shared = docs.sparkSession.sparkContext.broadcast(repeated_halves(known, window))
    asked = known.mapInArrow(_candidates(window, shared), "hash long, doc_id long, place long, settled boolean")
    found = (asked.repartition("hash").sortWithinPartitions("hash", "doc_id").mapInArrow(_repeated, "doc_id long, place long")
             .groupBy("doc_id").agg(F.collect_list("place").alias("places")))

    def prepare():
        def compute(rows: pa.Array) -> tuple[list, list, list]:
            counts, removed, kept = [], [], []
            for text, places in zip(text_bytes(rows.field("text")), rows.field("places")):
                words = text.split()
                places = places.values.to_numpy() if places.is_valid else np.zeros(0, np.int64)
                starts = places[places >> 32 == crc32(text) >> 1] & 0xFFFFFFFF
                cover = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
                gone = np.cumsum(cover)[:len(words)] > 0
                counts.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join([words[i] for i in np.flatnonzero(~gone)] if removed[-1] else words).decode())
            return counts, removed, kept

        return compute

    joined = docs.join(found, "doc_id", "left").select("doc_id", F.struct("text", "places").alias("found"))
    return annotate(joined, "n_words long, n_removed long, kept string", prepare, "found").select("row.doc_id", "n_words", "n_removed", "kept")
