"""Token ids of whole documents in flat binary files.

A folder holds, for each part, ``tokens-*.bin`` (the ids of its documents one
after another, little-endian unsigned integers, 16 bits wide where the
vocabulary allows, else 32) and ``documents-*.bin`` (64-bit integers: the
document ids, then the starts of the documents within the part and its length).
The Parquet table ``manifest`` names the parts in order of document id, with the
number of ids in all parts before each. Files can be memory-mapped as they are.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.llm.texts import pieces, text_bytes

#: Spellings whose ids a worker remembers, as long as it lives: later jobs find that memory taken.
REMEMBERED = 300_000
#: Bytes of text encoded at once; the places of pieces and ids take many times as much.
TEXT_BYTES = 2_000_000
#: Marks a row without a document id in ``documents-*.bin``.
NO_ID = np.iinfo(np.int64).min

#: A word that byte-level tokenizers never split before the vocabulary is applied.
PLAIN = re.compile(rb"[ ]?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+")
MARKS = b".,;:!?"
BYTES = np.arange(256)
GAP = np.isin(BYTES, list(b" \n"))
VISIBLE_ASCII = (BYTES > 32) & (BYTES < 127)
LETTER_OR_DIGIT = np.array([chr(b).isalnum() and b < 128 for b in BYTES])
#: Second bytes of À to ÿ without the signs × and ÷.
LATIN = (BYTES >= 0x80) & (BYTES < 0xC0) & (BYTES != 0x97) & (BYTES != 0xB7)

#: How byte-level vocabularies spell bytes: visible Latin-1 characters stand for
#: themselves, all other bytes for the code points from 256 on, in order.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
OTHERS = [b for b in range(256) if b not in VISIBLE]
SPELLED = {b: chr(b) for b in VISIBLE} | {b: chr(256 + i) for i, b in enumerate(OTHERS)}


class Encoder(dict):
    """Token ids of many texts at once; as a dictionary, the bytes of the ids by spelling.

    Byte-level tokenizers split a text before white space that follows something
    visible, and before punctuation that follows a letter or digit, whatever
    the rest of the text. Texts are cut there, and only distinct pieces are
    encoded. Other tokenizers get whole texts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        steps = json.loads(self.tokenizer.to_str())
        split = steps["pre_tokenizer"] or {}
        self.byte_level = (steps["normalizer"] is None and split.get("type") == "ByteLevel"
                           and split["use_regex"] and not split["add_prefix_space"])
        special = "".join(t["content"] for t in steps["added_tokens"])
        self.marks = np.isin(BYTES, [m for m in MARKS if chr(m) not in special])
        if any(t["lstrip"] or t["rstrip"] or GAP[list(t["content"].encode())].any() for t in steps["added_tokens"]):
            self.byte_level = False

    def __missing__(self, piece: bytes) -> bytes:
        if self.byte_level and piece[:1] == b"\n" and PLAIN.fullmatch(piece, 1) and piece[1:2] != b" ":
            ids = self[b"\n"] + self[piece[1:]]
        elif self.byte_level and PLAIN.fullmatch(piece):
            spelled = "".join(map(SPELLED.__getitem__, piece))
            ids = np.array([t.id for t in self.model.tokenize(spelled)], self.kind).tobytes()
        else:
            ids = np.array(self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids, self.kind).tobytes()
        if len(self) < REMEMBERED and len(piece) < 100:
            self[piece] = ids
        return ids

    def starts(self, data: np.ndarray) -> np.ndarray:
        """Whether a piece may start at each byte but the first."""
        last, now = data[:-1], data[1:]
        latin = LATIN[last]
        latin[1:] &= data[:-2] == 0xC3
        latin[:1] = False
        return GAP[now] & (VISIBLE_ASCII[last] | latin) | self.marks[now] & (LETTER_OR_DIGIT[last] | latin)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each has."""
        edges = np.concatenate(([0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))))
        data = np.frombuffer(b"".join(texts), np.uint8)
        if not len(data):
            return np.zeros(0, self.kind), np.zeros(len(texts), np.int64)
        cut = np.zeros(len(data) + 1, bool)
        if self.byte_level:
            cut[1:-1] = self.starts(data)
        cut[edges] = True
        places = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)]).dictionary_encode()
        found = [self[piece] for piece in pieces.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // self.kind.itemsize
        which = pieces.indices.to_numpy()
        counts = sizes[which]
        ends = np.cumsum(counts)
        ids = np.frombuffer(b"".join(found), self.kind)[np.repeat((np.cumsum(sizes) - sizes)[which] - ends + counts, counts) + np.arange(ends[-1])]
        return ids, np.diff(np.concatenate(([0], ends))[np.searchsorted(places, edges)])


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Write the texts of ``docs`` to ``folder``, in ascending order of doc_id.

    Each document is followed by ``end_id``; a null text is an empty one. Rows
    without a doc_id come first; rows that share one follow each other. A task
    that runs twice writes other files, and the manifest names those of the run
    that counted. A folder that already holds token files is left as it is, with
    a ``FileExistsError``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        name, ids, lengths = uuid.uuid4().hex, [], [np.zeros(0, np.int64)]
        store, at = opened(folder)
        with store.open_output_stream(f"{at}/tokens-{name}.bin") as out:
            for batch in batches:
                for part, texts in pieces(batch, batch.column(1), TEXT_BYTES):
                    found, counts = encode.encode(text_bytes(texts))
                    out.write(np.insert(found, np.cumsum(counts), end_id).tobytes())
                    lengths.append(counts + 1)
                    ids.append(part.column(0).fill_null(NO_ID).to_numpy())
        if ids:
            edges = np.cumsum(np.concatenate(([0], *lengths)))
            with store.open_output_stream(f"{at}/documents-{name}.bin") as out:
                out.write(np.concatenate([*ids, edges]).astype("<i8").tobytes())
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "name": name, "documents": len(edges) - 1,
                                               "tokens": int(edges[-1]), "width": encode.kind.itemsize}])

    store, at = opened(folder)
    if store.get_file_info(f"{at}/manifest").type != fs.FileType.NotFound:
        raise FileExistsError(f"{folder} holds token files")
    store.create_dir(at, recursive=True)
    spread = F.xxhash64("text")
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange(F.col("doc_id"), spread).sortWithinPartitions(F.col("doc_id"), spread))
    kinds = "part long, name string, documents long, tokens long, width long"
    parts = sorted(ordered.mapInArrow(run, kinds).collect())
    bases = accumulate((p["tokens"] for p in parts), initial=0)
    listed = [(*p, base) for p, base in zip(parts, bases)]
    (docs.sparkSession.createDataFrame(listed, f"{kinds}, base long").coalesce(1)
     .write.parquet(f"{folder}/manifest"))


def mapped(path: str, kind: str) -> np.ndarray:
    """A file as an array: mapped into memory where the store allows."""
    store, at = opened(path)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(at, kind, "r")
    with store.open_input_file(at) as file:
        return np.frombuffer(file.read(), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document in ``folder``: the
    ids of all documents before it, its own, and their checksum as 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                tokens = mapped(f"{folder}/tokens-{part['name']}.bin", f"<u{part['width']}")
                index = mapped(f"{folder}/documents-{part['name']}.bin", "<i8")
                ids, edges = index[:part["documents"]], index[part["documents"]:]
                for start in range(0, len(ids), 10_000):
                    cut = edges[start:start + 10_001]
                    sums = [crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(cut[:-1], cut[1:])]
                    own = ids[start:start + 10_000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own, mask=own == NO_ID), pa.array(cut[:-1] + part["base"]), pa.array(np.diff(cut)), pa.array(sums, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"])

    parts = spark.read.parquet(f"{folder}/manifest")
    count = max(1, parts.count())
    return (parts.repartition(count, "part").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))
