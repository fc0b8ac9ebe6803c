"""Run a vectorised function over one text column and keep the rest of each row.

The function sees plain numpy or Python values of a bounded slice of rows, so
one Spark task never holds more than a slice, whatever the size of its partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 2 << 20


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and the offsets of the texts in it; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def text_slices(batch: pa.RecordBatch, column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about max_bytes of text each; a longer text is a slice of its own."""
    _, offsets = text_bytes(column)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def with_text_results(docs: DataFrame, fields: list[StructField],
                      compute: Callable[[pa.Array], list[pa.Array]], text: str = "text",
                      max_bytes: int = SLICE_BYTES) -> DataFrame:
    """``row`` (all columns of docs as one struct) and the computed fields.

    compute gets the text column of some rows and returns one array per field. The
    input columns stay inside ``row``, so their names never clash with the new ones.
    """
    kept = docs.select(F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("row"))
    schema = StructType([*kept.schema.fields, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, batch.column(0).field(text), max_bytes):
                row = part.column(0)
                yield pa.RecordBatch.from_arrays([row, *compute(row.field(text))], names=schema.names)

    return kept.mapInArrow(run, schema)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions starts[0], starts[0] + 1, ... of all given ranges, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def list_array(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """A list column whose rows take the given numbers of values in turn."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), values)
