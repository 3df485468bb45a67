"""Near-duplicate groups from 64-bit SimHash fingerprints and covering anchors.

Two fingerprints that differ in at most three bits agree, in one of their
32-bit halves, up to one bit. The anchors of a half are the words of a
covering code: the perfect Hamming code on 31 bits (covering radius one) beside
one free bit. A fingerprint lives at its nearest anchor and is replicated to
every anchor within the covering radius plus the one bit that a half may
differ, so two linked fingerprints always meet at the home of either of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetlens.llm.components import component_roots
from fleetlens.llm.texts import annotate, text_bytes, whole_groups, written

MAX_BITS = 3
SHINGLE_WORDS = 3
HASH_SEED = 42
#: Fingerprints compared at once at one anchor; larger groups are cut into
#: blocks, and each pair of blocks meets in a task of its own.
BLOCK = 4096

#: Set bits of each byte value, most significant first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(words: list[bytes]) -> int:
    """SimHash of word shingles, repeats included; 0 without words."""
    from xxhash import xxh64_intdigest

    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    width = min(SHINGLE_WORDS, len(words))
    spans = zip(starts[:len(words) - width + 1].tolist(), (ends[width - 1:] - 1).tolist())
    hashes = np.array([xxh64_intdigest(line[a:b], HASH_SEED) for a, b in spans], dtype=">u8")
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    set_bits = (counts @ BYTE_BITS).ravel() * 2 > len(hashes)
    return int.from_bytes(np.packbits(set_bits).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (as ``row``) with its fingerprint as a signed long.

    ASCII letters count in lower case. Null, empty and blank texts get 0.
    """
    def prepare():
        return lambda texts: [[fingerprint(t.lower().split()) for t in text_bytes(texts)]]

    return annotate(docs, "fingerprint long", prepare)


def syndrome(halves: np.ndarray) -> np.ndarray:
    """Position (1 to 31) of the bit that leads to the nearest code word; 0 at one."""
    found = np.zeros(len(halves), np.int64)
    for bit in range(31):
        found ^= np.where(halves >> bit & 1, bit + 1, 0)
    return found


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(index, anchor, is home) for all anchors near enough to each fingerprint."""
    index, anchor, home = [], [], []
    rows = np.arange(len(prints))
    for half in (0, 1):
        bits = (prints.view(np.uint64) >> np.uint64(32 * half)).astype(np.int64) & 0xFFFFFFFF
        to_word = syndrome(bits)
        flip = np.concatenate(([0], 1 << np.arange(31)))
        nearest = bits ^ flip[to_word]

        def add(who: np.ndarray, where: np.ndarray, is_home: bool) -> None:
            index.append(who)
            anchor.append(where | half << 32)
            home.append(np.full(len(who), is_home))

        add(rows, nearest, True)
        add(rows, nearest ^ 1 << 31, False)
        off = to_word > 0
        for first in range(1, 32):  # words two flips away: the pair of flips has the same syndrome
            second = to_word ^ first
            pair = off & (first < second)
            add(rows[pair], bits[pair] ^ flip[first] ^ flip[second[pair]], False)
    return np.concatenate(index), np.concatenate(anchor), np.concatenate(home)


def links_at(prints: np.ndarray, home: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints connected at one anchor: a spanning
    forest, not all pairs. Only pairs with one member at home are compared."""
    left = np.arange(len(prints))
    found: list[tuple[int, int]] = []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
            if not home[at]:
                near &= home[left]
            found += [(int(prints[x]), int(prints[at])) for x in left[near]]
            queue += left[near].tolist()
            left = left[~near]
    return found


def _replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 50_000):
            prints = batch.column(0).slice(start, 50_000).to_numpy(zero_copy_only=False)
            index, anchor, home = anchors(prints)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(prints[index]), pa.array(home)],
                                             names=["anchor", "fingerprint", "home"])


def _compare(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor", "part"):
            changes = (np.diff(table["anchor"]) != 0) | (np.diff(table["part"]) != 0)
            edges = np.concatenate(([0], np.flatnonzero(changes) + 1, [len(table["anchor"])]))
            homes = np.concatenate(([0], np.cumsum(table["home"])))
            met = (np.diff(edges) > 1) & (np.diff(homes[edges]) > 0)
            found: list[tuple[int, int]] = []
            for a, b in zip(edges[:-1][met].tolist(), edges[1:][met].tolist()):
                found += links_at(table["fingerprint"][a:b], table["home"][a:b], max_bits)
            ends = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["node", "other"])

    return run


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (node, other) that connect all distinct fingerprints within
    ``max_bits`` (3 at most) of each other, directly or over further links."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the anchors cover up to {MAX_BITS} differing bits")
    copies = prints.mapInArrow(_replicate, "anchor long, fingerprint long, home boolean")
    crowded = written(copies.groupBy("anchor").count().where(F.col("count") > BLOCK), "anchors")
    blocks = F.ceil(F.col("count") / BLOCK)
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    meets = F.transform(F.sequence(F.lit(0), blocks - 1), lambda b: F.least(own, b) * blocks + F.greatest(own, b))
    parted = copies.join(crowded, "anchor", "left").select(
        "anchor", F.explode(F.when(F.col("count").isNull(), F.array(F.lit(0).cast("long"))).otherwise(meets)).alias("part"),
        "fingerprint", "home")
    return (parted.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
            .mapInArrow(_compare(max_bits), "node long, other long"))


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; component_id is the smallest doc_id reachable over links. Texts
    without words share fingerprint 0 and are linked like any others. Repeated
    rows stay; a null doc_id is never a component's name unless all are null.
    """
    marked = written(fingerprints(docs.select("doc_id", "text"))
                     .select(F.col("row.doc_id").alias("doc_id"), "fingerprint"), "fingerprints")
    firsts = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = component_roots(fingerprint_links(firsts.select("fingerprint"), max_bits))
    grouped = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = written(grouped.join(names, "root").select("fingerprint", "component_id"), "components")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest
    doc_id, nulls last, and of these the one with the smallest hash of its text.

    Unrelated texts that share a doc_id are groups of their own and all stay.
    """
    def key(doc_id: str, text: str) -> list[Column]:
        return [F.col(doc_id).isNull().alias("none"), F.coalesce(F.col(doc_id), F.lit(0)).alias("id"), F.xxhash64(text).alias("hash")]

    names = ["none", "id", "hash"]
    marked = written(fingerprints(docs.select("doc_id", "text")).select("fingerprint", *key("row.doc_id", "row.text")), "fingerprints")
    firsts = written(marked.groupBy("fingerprint").agg(F.min(F.struct(*names)).alias("first")), "fingerprints")
    roots = component_roots(fingerprint_links(firsts.select("fingerprint"), max_bits))
    kept = (firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .groupBy(F.coalesce("root", "fingerprint")).agg(F.min("first").alias("first")).select("first.*"))
    packed = docs.select(*key("doc_id", "text"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    one = Window.partitionBy(*names).orderBy(F.lit(0))  # rows that are left are equal in id and text
    return (packed.join(kept, names, "left_semi").withColumn("place", F.row_number().over(one))
            .where("place = 1").select("row.*"))
