"""Arrow plumbing shared by the operators that read whole texts in Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphshard.plans.workspace import new_folder

#: Bytes of text that a task works on at once; a longer text is worked on alone.
PIECE_BYTES = 1 << 20
#: Rows of the filter in ``likely_rows``; each stands for 64 hash values.
_SLOTS = 1 << 20


def pieces(batch: pa.RecordBatch, text: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of at most ``limit`` bytes of text (or items of lists), one row at least."""
    if not batch.num_rows:
        return
    length = pc.list_value_length if pa.types.is_list(batch.column(text).type) else pc.binary_length
    sizes = pc.fill_null(length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    start = size = 0
    for row, n in enumerate(sizes.tolist()):
        if size and size + n > limit:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += n
    yield batch.slice(start)


def add_columns(docs: DataFrame, fields: T.StructType, compute: Callable[[pa.RecordBatch], list[pa.Array]],
                text: str = "text", drop: tuple[str, ...] = (), at_once: int = PIECE_BYTES) -> DataFrame:
    """Add the columns ``fields``, which ``compute`` gives for each slice of ``at_once`` bytes of text.

    A new column replaces an input column of the same name (names differ by more than case).
    The columns named in ``drop`` are left out of the result.
    """
    gone = {f.name.lower() for f in fields} | {name.lower() for name in drop}
    kept = [f for f in docs.schema if f.name.lower() not in gone]
    given, names = docs.columns, [f.name for f in kept] + fields.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(pa.RecordBatch.from_arrays(batch.columns, names=given), text, at_once):
                columns = [piece.column(f.name) for f in kept]
                yield pa.RecordBatch.from_arrays(columns + list(compute(piece)), names=names)

    numbered = docs.toDF(*[f"c{i}" for i in range(len(given))])  # mapInArrow can't take names with dots
    return numbered.mapInArrow(run, T.StructType(kept + list(fields)))


def named(names: Iterable[str]) -> list[Column]:
    """The columns of these names, which may hold dots."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in names]


def text_key(text: str = "text") -> Column:
    """A hash that tells apart rows which share an id but not their text."""
    return F.xxhash64(F.col(text))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder that all executors share, and read it back."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def likely_rows(docs: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The documents among the ``wanted`` ones, and few others.

    The hash values in use are broadcast, a bit for each, in ``_SLOTS`` numbers of 64 bits at most.
    """
    def place(table: DataFrame) -> tuple[Column, Column]:
        code = F.xxhash64(*[table[k] for k in keys])
        return F.pmod(F.shiftright(code, 6), F.lit(_SLOTS)), code.bitwiseAND(F.lit(63)).cast("int")

    slot, bit = place(wanted)
    used = F.broadcast(wanted.groupBy(slot.alias("slot")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits")))
    slot, bit = place(docs)
    return docs.join(used, (slot == used["slot"]) & (F.getbit(used["bits"], bit) == 1), "left_semi")


def rows_of(docs: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The inner join of documents with the ``wanted`` ones among them.

    Most documents that aren't wanted are dropped before the shuffle.
    """
    return likely_rows(docs, wanted, keys).join(wanted, keys)


def lists(flat: pa.Array, counts) -> pa.ListArray:
    """An array of lists from their joined elements and each list's length."""
    import numpy as np

    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), flat)
