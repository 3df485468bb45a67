"""Reading whole texts in Arrow batches, and tables written to cut lineage."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from fleetlens.session import shared_dir

#: A word is a run of anything but ASCII white space, which is also what
#: ``bytes.split()`` separates.
WORD = r"[^\x20\x09-\x0D]+"

#: Texts handled together inside an Arrow batch, in bytes: bounds a task's memory.
PIECE_BYTES = 8_000_000


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, and
    safe from lost executors."""
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 of each text; a null text counts as empty."""
    return [b"" if t is None else t for t in texts.cast(pa.binary()).to_pylist()]


def pieces(batch: pa.RecordBatch, texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each."""
    rows = max(1, int(len(batch) * size / max(1, texts.nbytes)))
    for start in range(0, len(batch), rows):
        yield batch.slice(start, rows), texts.slice(start, rows)


def annotate(docs: DataFrame, fields: str, prepare: Callable[[], Callable], text: str = "text") -> DataFrame:
    """Add computed fields beside each row.

    The result holds the untouched input row as the struct ``row``, so that
    its columns may have any name, and then ``fields`` (DDL). ``prepare`` runs
    once in each task and returns a function from an Arrow array of texts to
    one list or array per field.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    added = T.StructType.fromDDL(fields)
    schema = T.StructType([*packed.schema.fields, *added.fields])
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        compute = prepare()
        kinds = [to_arrow_type(f.dataType) for f in added.fields]
        for batch in batches:
            for part, texts in pieces(batch, batch.column(0).field(at)):
                values = [pa.array(v, k) for v, k in zip(compute(texts), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *values], names=schema.names)

    return packed.mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[dict[str, np.ndarray]]:
    """Columns of batches that arrive sorted by ``keys``, cut anew so that no
    run of equal keys is split."""
    kept: dict[str, np.ndarray] | None = None
    for batch in batches:
        table = {n: batch.column(i).to_numpy(zero_copy_only=False) for i, n in enumerate(batch.schema.names)}
        if kept is not None:
            table = {n: np.concatenate((kept[n], v)) for n, v in table.items()}
        changes = np.flatnonzero(np.any([table[k][1:] != table[k][:-1] for k in keys], axis=0))
        cut = changes[-1] + 1 if len(changes) else 0
        if cut:
            yield {n: v[:cut] for n, v in table.items()}
        kept = {n: v[cut:] for n, v in table.items()}
    if kept is not None and len(kept[keys[0]]):
        yield kept
