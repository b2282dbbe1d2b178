"""Small helpers for functions that Spark calls with Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the whole text as UTF-8 bytes (NULL: empty), named ``doc_id``
    and ``text``, so other columns of ``docs`` never clash with those of a result."""
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))


def slices(batch: pa.RecordBatch, column: str = "text", most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with about ``most`` bytes in ``column``, so that long
    texts don't add up in a worker's memory."""
    ends = np.cumsum(np.asarray(pc.binary_length(batch.column(column)).fill_null(0), dtype="i8"))
    start = 0
    while start < len(ends):
        seen = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, seen + most, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def int_lists(parts: list[bytes], width: int = 4) -> pa.Array:
    """A list array from little-endian integers, one bytes object a row."""
    offsets = np.zeros(len(parts) + 1, "i4")
    np.cumsum([len(p) // width for p in parts], out=offsets[1:])
    values = pa.array(np.frombuffer(b"".join(parts), f"<i{width}"))
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def list_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The flat values of a list column and the n + 1 offsets of its rows."""
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy(zero_copy_only=False), offsets


def map_rows(table: DataFrame, make: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], schema: str,
             rows: int = 4096, most: int = 16 << 20) -> DataFrame:
    """``table.mapInArrow`` for a function that makes one row after another. They are sent in
    batches of at most ``rows``, or of about ``most`` characters."""
    fields = T.StructType.fromDDL(schema)
    arrow = to_arrow_schema(fields)

    def batches(given: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in make(given):
            held.append(row)
            size += sum(len(value) for value in row if isinstance(value, str))
            if len(held) == rows or size > most:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), arrow, strict=True)], schema=arrow)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), arrow, strict=True)], schema=arrow)

    return table.mapInArrow(batches, fields)
