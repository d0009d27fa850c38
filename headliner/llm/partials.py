"""Folding one summary a partition into a single one, in a tree of tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame

T = TypeVar("T")


def fold_partitions(rows: DataFrame, summarise: Callable[[Iterator[pa.RecordBatch]], T],
                    combine: Callable[[T, T], T], nothing: T) -> T:
    """Summarise the batches of each partition and combine the results.

    A summary must have a size that does not depend on the number of rows. The driver combines
    only about as many of them as the square root of the number of partitions.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"part": [pickle.dumps(summarise(batches))]},
                                         schema=pa.schema([("part", pa.binary())]))

    parts = rows.mapInArrow(packed, "part binary").rdd.map(lambda row: pickle.loads(row["part"]))
    return parts.treeAggregate(nothing, combine, combine)
