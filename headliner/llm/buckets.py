"""Shuffling many small entries as a few packed rows.

A task turns a chunk of texts into millions of entries of a key and some numbers. Instead of a row
for each, it writes one row for each bucket of keys, with every number column packed as bytes.
Spark shuffles those rows by bucket, and one call then sees all entries of a bucket as arrays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries that a bucket should hold; a call needs some hundred bytes for each.
BUCKET_ENTRIES = 1_500_000


def bucket_count(texts: DataFrame, text: str = "text", bytes_per_entry: float = 6.0) -> int:
    """Buckets for about one entry in `bytes_per_entry` bytes of text."""
    size = texts.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, math.ceil(size / bytes_per_entry / BUCKET_ENTRIES))


def pack(keys: np.ndarray, buckets: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row a bucket that has entries: its number and each column as bytes."""
    bucket = (keys % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    used, counts = np.unique(bucket, return_counts=True)
    ends = np.concatenate(([0], np.cumsum(counts)))
    arrays = [pa.array(used, pa.int32())]
    for values in columns.values():
        values = np.ascontiguousarray(values[order])
        offsets = (ends * (values.nbytes // max(1, len(values)))).astype(np.int32)
        arrays.append(pa.BinaryArray.from_buffers(
            pa.binary(), len(used), [None, pa.py_buffer(offsets), pa.py_buffer(values)]))
    return pa.RecordBatch.from_arrays(arrays, ["bucket", *columns])


def schema(*columns: str) -> str:
    return "bucket int, " + ", ".join(f"{c} binary" for c in columns)


def unpack(rows: pa.Table, column: str, kind: type | str) -> np.ndarray:
    """All entries of a packed column of a bucket, in the order of the rows."""
    return np.frombuffer(b"".join(rows[column].to_pylist()), dtype=kind)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 2_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the arrays worked out for one stay small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
