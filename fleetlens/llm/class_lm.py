"""Class-based bigram language model with classes found by exchange clustering.

The probability of a word is that of its class after the previous class, times
that of the word within its class. The most frequent words are exchanged between
classes one by one. Every other word of the training texts then moves to the class
that makes the frequent words beside it likeliest. Words that training never
met take the commonest class of their ending.

All training texts take part in choosing classes and in counting how these follow
each other. The texts are dealt into parts, and each part is counted with the classes that
the other parts choose, so that a class that fits a rare word only by chance does
not count as knowledge.

Words are known by 64-bit hashes. Their sorted list lies in files of the shared
folder, one for each range of hashes, that tasks map into memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from fleetlens.llm.repeats import span_hashes, word_places
from fleetlens.llm.texts import annotate, pieces, text_bytes, whole_groups, written
from fleetlens.llm.token_files import mapped, opened
from fleetlens.session import shared_dir

#: Stands for the end of a text, in place of a word's hash.
END = 0
#: Words exchanged one by one before all others join, and groups of unseen words by ending.
SINGLE_WORDS, ENDINGS = 500, 140
CLASSES = 24
SWEEPS = 12
#: Bytes of text hashed together, and words that a task gathers before it passes their counts on.
HASHED_BYTES, GATHERED_WORDS = 1_000_000, 1_000_000
#: Parts of the training texts; each is counted with the classes that the others choose.
PARTS = 5
#: Stands for the class of a word's ending where the other parts choose none.
BY_ENDING = CLASSES


def hashed(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes of the words of some texts after another, each text closed by END,
    with the group of each word's ending and the place where each text begins."""
    def of(group: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        raw = np.frombuffer(b"\n".join([*group, b""]).lower(), np.uint8)
        starts, ends = word_places(raw)
        last = np.zeros(len(ends), np.uint64)
        for back in (1, 2, 3):
            last = last * np.uint64(256) + np.where(ends - back >= starts, raw[np.maximum(ends - back, 0)], 0).astype(np.uint64)
        stops = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in group]))
        groups = (last * np.uint64(0x9E3779B1) >> np.uint64(16)) % np.uint64(ENDINGS)
        return (np.insert(span_hashes(raw, starts, ends).view(np.int64), stops, END), np.insert(groups.astype(np.int64), stops, 0),
                np.concatenate(([0], stops[:-1] + np.arange(1, len(stops)))))

    group, size = [], 0
    for text in text_bytes(texts):
        group.append(text)
        size += len(text)
        if size > HASHED_BYTES:
            yield of(group)
            group, size = [], 0
    if group:
        yield of(group)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def passed_on() -> pa.RecordBatch:
        words, first, n = np.unique(np.concatenate([w for w, _ in gathered]), return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(np.concatenate([e for _, e in gathered])[first].astype(np.int64)), pa.array(n)],
                                          names=["word", "ending", "n"])

    gathered, size = [], 0
    for batch in batches:
        for _, texts in pieces(batch, batch.column(0)):
            for words, endings, _ in hashed(texts):
                gathered.append((words, endings.astype(np.uint8)))
                size += len(words)
                if size > GATHERED_WORDS:
                    yield passed_on()
                    gathered, size = [], 0
    if gathered:
        yield passed_on()


def by_part(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.Array]]:
    """The texts of each part in a batch of (text, part)."""
    for rows, _ in pieces(batch, batch.column(0)):
        for part in range(PARTS):
            yield part, rows.filter(pc.equal(rows.column(1), part)).column(0)


def ids_of(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Place of each word in the sorted ``known``; -1 if it is not there."""
    if not len(known):
        return np.full(len(words), -1)
    own, back = np.unique(words, return_inverse=True)
    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
    return np.where(known[at] == own, at, -1)[back]


def frequent_pairs(texts: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How often each of the ``frequent`` words (sorted) follows each."""
    size = len(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for batch in batches:
            for _, part in pieces(batch, batch.column(0)):
                for words, _, _ in hashed(part):
                    at = ids_of(words, frequent)
                    both = (at[:-1] >= 0) & (at[1:] >= 0)
                    pairs += np.bincount(at[:-1][both] * size + at[1:][both], minlength=size * size)
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(pairs[seen])], names=["pair", "n"])

    found = texts.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    return np.bincount(found["pair"].to_numpy(np.int64), found["n"].to_numpy(np.float64), minlength=size * size).reshape(size, size)


def word_classes(texts: DataFrame, frequent: np.ndarray, classes: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """(word, class, apart) for each word that stands beside a frequent one somewhere in ``texts`` (text, part).

    Each word goes where its frequent neighbours are likeliest; the
    ``frequent`` ones keep their ``classes``. ``apart`` holds, as digits of one
    number, the classes that the word has without each part.
    """
    member = np.eye(CLASSES)[classes]
    table = member.T @ pairs @ member
    sizes = np.log(table.sum(1) + CLASSES) + np.log(table.sum(0) + CLASSES)
    gains = np.concatenate((np.log(table + 1.0), np.log(table.T + 1.0))) - sizes / 2
    slots = PARTS * 2 * CLASSES

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed_on() -> pa.RecordBatch:
            own, back = np.unique(np.concatenate([w for w, _ in gathered]), return_inverse=True)
            keys, n = np.unique(back * slots + np.concatenate([s for _, s in gathered]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(own[keys // slots]), pa.array(keys % slots), pa.array(n)], names=["word", "slot", "n"])

        gathered, size = [], 0
        for batch in batches:
            for part, own_texts in by_part(batch):
                for words, _, _ in hashed(own_texts):
                    at = ids_of(words, frequent)
                    beside = np.where(at >= 0, classes[at], -1)
                    for own, slot in ((words[1:], beside[:-1]), (words[:-1], np.where(beside[1:] >= 0, beside[1:] + CLASSES, -1))):
                        gathered.append((own[slot >= 0], slot[slot >= 0] + part * 2 * CLASSES))
                        size += len(gathered[-1][0])
                    if size > GATHERED_WORDS:
                        yield passed_on()
                        gathered, size = [], 0
        if gathered:
            yield passed_on()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "word"):
            new = np.concatenate(([True], rows["word"][1:] != rows["word"][:-1]))
            own = rows["word"][new]
            counts = np.bincount((np.cumsum(new) - 1) * slots + rows["slot"], rows["n"], minlength=len(own) * slots).reshape(len(own), PARTS, -1)
            every, at = counts.sum(1), ids_of(own, frequent)
            apart = np.zeros(len(own), np.int64)
            for part in range(PARTS):
                others = every - counts[:, part]
                best = np.where(others.any(1), (others @ gains).argmax(1), BY_ENDING)
                apart += np.where(at >= 0, classes[at], best) * (CLASSES + 1) ** part
            best = np.where(at >= 0, classes[at], (every @ gains).argmax(1))
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(best), pa.array(apart)], names=["word", "class", "apart"])

    return (texts.mapInArrow(gather, "word long, slot long, n long").repartition("word").sortWithinPartitions("word")
            .mapInArrow(choose, "word long, class long, apart long"))


@dataclass
class Vocabulary:
    """Counts and classes of the training words, in one file for each range of hashes."""

    folder: str
    #: File name, number of words and first word of each range, in order.
    ranges: list[tuple[str, int, int]]
    words: int
    tokens: int

    def lookup(self):
        """A function from word hashes to their counts, classes and classes without each part; 0, -1 and -1 for unknown words."""
        files = []
        for name, size, _ in self.ranges:
            data = mapped(f"{self.folder}/{name}", "<i8")
            files.append(data.reshape(4, size))
        firsts = np.array([first for _, _, first in self.ranges], np.int64)

        def found(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            own, back = np.unique(words, return_inverse=True)
            counts, classes, apart = np.zeros(len(own), np.int64), np.full(len(own), -1), np.full(len(own), -1)
            edges = np.append(np.searchsorted(own, firsts), len(own))
            for (known, n, at, without), a, b in zip(files, edges[:-1], edges[1:]):
                place = np.minimum(np.searchsorted(known, own[a:b]), len(known) - 1)
                hit = known[place] == own[a:b]
                counts[a:b][hit], classes[a:b][hit], apart[a:b][hit] = n[place[hit]], at[place[hit]], without[place[hit]]
            return counts[back], classes[back], apart[back]

        return found


def stored(words: DataFrame) -> Vocabulary:
    """Write (word, n, class, apart), one row each word, as a vocabulary."""
    folder = shared_dir(words.sparkSession, "vocabulary")
    store, at = opened(folder)
    store.create_dir(at, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[c.to_numpy() for c in batch.columns] for batch in batches if len(batch)]
        if held:
            columns, name = [np.concatenate(c) for c in zip(*held)], uuid.uuid4().hex
            with opened(folder)[0].open_output_stream(f"{at}/{name}") as out:
                out.write(np.concatenate(columns).astype("<i8").tobytes())
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "name": name, "words": len(columns[0]),
                                               "first": int(columns[0][0]), "tokens": int(columns[1].sum())}])

    ranges = sorted(words.select("word", "n", "class", "apart").repartitionByRange("word").sortWithinPartitions("word")
                    .mapInArrow(write, "part long, name string, words long, first long, tokens long").collect())
    return Vocabulary(folder, [(r["name"], r["words"], r["first"]) for r in ranges], sum(r["words"] for r in ranges), sum(r["tokens"] for r in ranges))


def exchange_clusters(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of each unit, from the counts of neighbouring units.

    Units start in turn in all classes, by frequency. Each is then moved to the
    class that most raises the likelihood of the class bigrams, until a sweep
    moves none. Ties go to the lower class.
    """
    def entropy(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1.0))

    pairs = pairs.astype(np.float64)
    size = len(pairs)
    total = pairs.sum(1)
    at = np.empty(size, np.int64)
    at[np.argsort(-total, kind="stable")] = np.arange(size) % classes
    member = np.eye(classes)[at]
    after, before = pairs @ member, pairs.T @ member
    table = member.T @ after
    for _ in range(sweeps):
        moved = 0
        for unit in range(size):
            old, own = at[unit], pairs[unit, unit]
            ahead, behind = after[unit].copy(), before[unit].copy()
            ahead[old] -= own
            behind[old] -= own
            table[old] -= ahead
            table[:, old] -= behind
            table[old, old] -= own
            rows = (entropy(table + ahead) - entropy(table)).sum(1)
            columns = (entropy(table + behind[:, None]) - entropy(table)).sum(0)
            same = np.diag(table)
            corner = (entropy(same + ahead + behind + own) - entropy(same + ahead) - entropy(same + behind) + entropy(same))
            sums_out, sums_in = table.sum(1) + behind, table.sum(0) + ahead  # the others' pairs with the unit stay
            n_out, n_in = ahead.sum() + own, behind.sum() + own
            gain = (rows + columns + corner - entropy(sums_out + n_out) + entropy(sums_out)
                    - entropy(sums_in + n_in) + entropy(sums_in))
            new = int(gain.argmax())
            if gain[new] <= gain[old] + 1e-6:
                new = old
            table[new] += ahead
            table[:, new] += behind
            table[new, new] += own
            if new != old:
                at[unit] = new
                moved += 1
                after[:, old] -= pairs[:, unit]
                after[:, new] += pairs[:, unit]
                before[:, old] -= pairs[unit]
                before[:, new] += pairs[unit]
        if not moved:
            break
    return at


#: What scoring adds to each row.
SCORES = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")


@dataclass
class ClassModel:
    """What scoring needs beside the vocabulary: a class for each ending, and how much
    likelier than by its frequency each class is after each, as a log10."""

    vocabulary: Vocabulary
    endings: np.ndarray
    lifts: np.ndarray

    @property
    def tokens(self) -> int:
        return self.vocabulary.tokens


def class_pairs(texts: DataFrame, vocabulary: Vocabulary, endings: np.ndarray) -> np.ndarray:
    """How often each class follows each in ``texts`` (text, part), by the classes that the other parts choose."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, pairs = vocabulary.lookup(), np.zeros(CLASSES ** 2, np.int64)
        for batch in batches:
            for part, own_texts in by_part(batch):
                for words, ending, _ in hashed(own_texts):
                    at = lookup(words)[2] // (CLASSES + 1) ** part % (CLASSES + 1)
                    at = np.where(at == BY_ENDING, endings[ending], at)
                    pairs += np.bincount(at[:-1] * CLASSES + at[1:], minlength=CLASSES ** 2)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES ** 2)), pa.array(pairs)], names=["pair", "n"])

    found = texts.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    return np.bincount(found["pair"].to_numpy(np.int64), found["n"].to_numpy(np.float64), minlength=CLASSES ** 2).reshape(CLASSES, CLASSES)


def learned(docs: DataFrame) -> ClassModel:
    """Count, cluster and smooth over all texts of ``docs`` (null counts as empty)."""
    texts = docs.select(F.col("text").cast("string")).withColumn("part", F.pmod(F.xxhash64("text"), F.lit(PARTS)))
    counts = written(texts.mapInArrow(_word_counts, "word long, ending long, n long")
                     .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")
    frequent = np.sort(np.array([r["word"] for r in counts.orderBy(F.col("word") != END, F.desc("n"), "word").limit(SINGLE_WORDS).collect()], np.int64))
    if not len(frequent):
        return ClassModel(stored(counts.withColumns({"class": F.lit(0).cast("long"), "apart": F.lit(0).cast("long")})), np.zeros(ENDINGS, np.int64), np.zeros((CLASSES, CLASSES)))
    pairs = frequent_pairs(texts, frequent)
    chosen = word_classes(texts, frequent, exchange_clusters(pairs), pairs)
    known = written(counts.join(chosen, "word", "left"), "word-classes")
    alike = np.zeros((ENDINGS, CLASSES))
    sizes = np.zeros((ENDINGS, CLASSES + 1))
    for r in known.groupBy("ending", "class").agg(F.count("*").alias("words"), F.sum(F.col("n") + 1).alias("weight")).collect():
        at = CLASSES if r["class"] is None else r["class"]
        sizes[r["ending"], at] = r["weight"]
        if at < CLASSES:
            alike[r["ending"], at] = r["words"]
    alike += alike.sum(0) / (alike.sum() + 1)  # endings never met take the class of most words
    endings = alike.argmax(1)
    share = sizes[:, :CLASSES].sum(0) + np.bincount(endings, sizes[:, CLASSES], minlength=CLASSES) + 1.0
    share /= share.sum()
    by_ending = F.element_at(F.array(*[F.lit(int(c)) for c in endings]), F.col("ending").cast("int") + 1).cast("long")
    nowhere = F.lit(sum(BY_ENDING * (CLASSES + 1) ** part for part in range(PARTS))).cast("long")
    vocabulary = stored(known.select("word", "n", F.coalesce("class", by_ending).alias("class"), F.coalesce("apart", nowhere).alias("apart")))
    table = class_pairs(texts, vocabulary, endings) + 10.0 * share
    return ClassModel(vocabulary, endings, np.log10(table / table.sum(1, keepdims=True) / share))


def scored(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Each row of ``docs`` (as ``row``) with its tokens (words and one end),
    those seen in training, log10 probability under the classes (``score``) and
    under single-word counts (``base_score``), and ``perplexity``.

    A word seen c times has weight c + 1, an unseen one 1; a null text is an
    empty one.
    """
    vocabulary, unseen, lifts = model.vocabulary, model.endings, model.lifts
    total = float(np.log10(vocabulary.tokens + vocabulary.words + 1))

    def prepare():
        lookup = vocabulary.lookup()
        end = lookup(np.array([END]))[1][0]
        end = end if end >= 0 else unseen[0]

        def score(texts: pa.Array) -> list[np.ndarray]:
            found = []
            for words, endings, starts in hashed(texts):
                counts, at, _ = lookup(words)
                at = np.where(at >= 0, at, unseen[endings])
                at[words == END] = end
                n_tokens = np.diff(starts, append=len(words))
                weights = np.add.reduceat(np.log10(counts + 1.0), starts) - n_tokens * total
                found.append((n_tokens, np.add.reduceat((counts > 0).astype(np.int64), starts), weights,
                              weights + np.add.reduceat(lifts[np.concatenate(([end], at[:-1])), at], starts)))
            return [np.concatenate(x) for x in zip(*found)] or [np.zeros(0)] * 4

        return score

    marked = annotate(docs, "n_tokens long, n_known long, base_score double, score double", prepare)
    return marked.select("row", "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score",
                         F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
