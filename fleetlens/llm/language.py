"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A letter and its two
neighbours are bound into one vector by permuting theirs by place and
multiplying; a text, or a language, is the sum of its n-gram vectors. A text
gets the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fleetlens.llm.texts import annotate, pieces

DIMENSIONS = 512
SEED = 7
UNKNOWN = "und"


#: N-grams whose vectors are held together, at most, and made or added at once.
HELD_GRAMS, BLOCK = 100_000, 8192


@lru_cache(None)
def letter_table() -> np.ndarray:
    """True at the code points of letters."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


@lru_cache(100_000)
def letter_vector(code: int) -> np.ndarray:
    """The letter's vector; code 0 stands for whatever is between words."""
    return np.random.default_rng((SEED, code)).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


class GramVectors:
    """The vectors of numbered n-grams. Scripts with many letters have too many
    n-grams to hold all vectors, so these are made a block at a time when needed."""

    def __init__(self, letters: np.ndarray, kinds: np.ndarray):
        self.letters, self.kinds, self.size = letters, kinds, len(letters)
        self.held = self._made(slice(None)) if len(kinds) <= HELD_GRAMS else None

    def __len__(self) -> int:
        return len(self.kinds)

    def _made(self, which) -> np.ndarray:
        kinds, size = self.kinds[which], self.size
        return (np.roll(self.letters, 2, 1)[kinds // size ** 2] * np.roll(self.letters, 1, 1)[kinds // size % size]
                * self.letters[kinds % size]).astype(np.float32)

    def bundled(self, counts: np.ndarray, which: np.ndarray | None = None) -> np.ndarray:
        """Sum of the vectors of all n-grams, or of those numbered ``which``, as often as ``counts`` says."""
        total = np.zeros(DIMENSIONS, counts.dtype)
        for start in range(0, len(counts), BLOCK):
            block = slice(start, start + BLOCK)
            at = block if which is None else which[block]
            total += counts[block] @ (self._made(at) if self.held is None else self.held[at])
        return total


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, GramVectors]:
    """Every letter with its two neighbours: the text it is in, its n-gram's
    number, and the vectors by n-gram number."""
    lowered = [(t or "").lower() for t in texts]
    codes = np.frombuffer(("\n" + "\n".join(lowered) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts) + 1), [1, *(len(t) + 1 for t in lowered)]) - 1
    codes = np.where(letter_table()[codes], codes, 0)
    kept = np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))
    codes, owner = codes[kept], owner[kept]
    seen = np.zeros(0x110000, bool)
    seen[codes] = True
    letters = np.flatnonzero(seen)
    slots = np.zeros(0x110000, np.int64)
    slots[letters] = np.arange(len(letters))
    slots, size = slots[codes], len(letters)
    grams = (slots[:-2] * size + slots[1:-1]) * size + slots[2:]
    centred = codes[1:-1] != 0
    grams, owner = grams[centred], owner[1:-1][centred]
    if size ** 3 <= 20_000_000:
        kinds = np.flatnonzero(np.bincount(grams, minlength=1))
        number = np.zeros(size ** 3, np.int32)
        number[kinds] = np.arange(len(kinds))
        grams = number[grams]
    else:
        kinds, grams = np.unique(grams, return_inverse=True)
    table = np.stack([letter_vector(int(c)) for c in letters]) if size else np.zeros((1, DIMENSIONS), np.int8)
    return owner, grams, GramVectors(table, kinds)


def prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """One unit vector for each value of ``lang`` with at least one letter of text.

    Tasks bundle their documents; only one vector per language and task is
    summed and one per language collected.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part, texts in pieces(batch, batch.column(0)):
                names, index = np.unique(part.column(1).to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
                owner, grams, vectors = ngrams(texts.to_pylist())
                for i, name in enumerate(names):
                    counts = np.bincount(grams[index[owner] == i], minlength=len(vectors))
                    sums[name] = sums.get(name, 0) + vectors.bundled(counts.astype(np.float64))
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
                                         names=["lang", "vector"])

    known = docs.where("lang is not null and text is not null").select(F.col("text").cast("string"), F.col("lang").cast("string"))
    sums = (known.mapInArrow(run, "lang string, vector array<double>").select("lang", F.posexplode("vector"))
            .groupBy("lang", "pos").agg(F.sum("col").alias("value"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "value"))).alias("values")).collect())
    bundles = {r["lang"]: np.array([v["value"] for v in r["values"]]) for r in sums}
    return {k: v / np.linalg.norm(v) for k, v in sorted(bundles.items()) if v.any()}


def identified(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Each row of ``docs`` (as ``row``) with ``lang_pred`` and its cosine ``score``.

    Texts that are null or have no letter, and all texts if no profile was
    learned, get ``und`` and 0. Equal cosines go to the first name.
    """
    names = list(profiles)
    table = np.stack([profiles[n] for n in names], axis=1).astype(np.float32) if names else None

    def prepare():
        def compute(texts: pa.Array) -> tuple[list[str], list[float]]:
            found, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            if table is None:
                return found, scores
            owner, grams, vectors = ngrams(texts.to_pylist())
            edges = np.searchsorted(owner, np.arange(len(texts) + 1))
            for i in np.flatnonzero(np.diff(edges)):
                counts = np.bincount(grams[edges[i]:edges[i + 1]])
                present = np.flatnonzero(counts)
                bundle = vectors.bundled(counts[present].astype(np.float32), present)
                cosines = bundle @ table / max(float(np.linalg.norm(bundle)), 1e-9)
                best = int(cosines.argmax())
                found[i], scores[i] = names[best], min(1.0, max(0.0, float(cosines[best])))
            return found, scores

        return compute

    return annotate(docs, "lang_pred string, score double", prepare)
