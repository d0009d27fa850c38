"""Choosing whole groups so that every class gets close to its share at once.

A group holds records of several classes and is taken or left as a whole. Groups with the same
records of each class are interchangeable, so they count as one kind, of which a number is taken.
The wanted number of a kind is rarely whole. What is left over is moved between kinds along directions
that keep the sum of every class, until it is whole nearly everywhere; this happens in many tasks at a
time. Only at the end are classes let go, and just those of which no more is open than the largest group
holds. So no class misses its share by as much as the size of the largest group.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headliner.session import ensure_checkpoint_dir

#: Kinds of groups that one task balances; each task leaves at most as many open as there are classes.
BLOCK_KINDS = 5_000
CLOSE = 1e-9


def settle(amounts: np.ndarray, part: np.ndarray, largest: float | None = None) -> np.ndarray:
    """Move the parts (0 to 1) of some kinds to 0 or 1 without changing any class's sum.

    `amounts` has a row for each kind and a column for each class. At most as many parts as there are
    classes stay between 0 and 1. With `largest`, the most records of a group, all parts become whole,
    and each class changes by less than that.
    """
    part = part.astype(float).copy()
    while True:
        part[part < CLOSE], part[part > 1 - CLOSE] = 0, 1
        left = np.flatnonzero((part > 0) & (part < 1))
        held = np.flatnonzero(amounts[left].sum(axis=0) > (largest or 0) * (1 + CLOSE))
        if len(left) <= len(held) or not len(left):
            return part
        some = left[:len(held) + 1]
        if len(held):
            way = np.linalg.svd(amounts[np.ix_(some, held)].T)[2][-1]
        else:
            way = np.where(part[some] < 0.5, -1.0, 1.0)
        moving = np.abs(way) > 1e-12
        room = np.full(len(some), np.inf)
        room[moving] = np.where(way > 0, 1 - part[some], part[some])[moving] / np.abs(way[moving])
        first = int(np.argmin(room))
        part[some] += room[first] * way
        part[some[first]] = way[first] > 0


def take_share(kinds: DataFrame, key: str, wanted: str, largest: int, out: str) -> DataFrame:
    """Add `out`: how many groups of each kind to take, near the fractional column `wanted`.

    `kinds` has one row for each `key`, with `amounts`: the records of each class in one such group.
    For every class the records taken differ from those wanted by less than `largest`.
    """
    ensure_checkpoint_dir(kinds.sparkSession)
    whole = F.floor(F.col(wanted) + CLOSE)
    kinds = kinds.withColumn(out, whole.cast("long")) \
        .withColumn("_part", F.greatest(F.lit(0.0), F.col(wanted) - whole)).checkpoint()
    left, done = kinds.select(key, "amounts", "_part").where(F.col("_part") > CLOSE), []
    while True:
        blocks = max(1, math.ceil(left.count() / BLOCK_KINDS))

        def balanced(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(key, ignore_index=True)
            rows["_part"] = settle(np.stack(rows["amounts"]).astype(float), rows["_part"].to_numpy(),
                                   largest if blocks == 1 else None)
            return rows

        moved = left.groupBy(F.pmod(F.xxhash64(key), F.lit(blocks))).applyInPandas(balanced, left.schema).checkpoint()
        done.append(moved.where("_part = 1").select(key))
        if blocks == 1:
            break
        left = moved.where("_part > 0 AND _part < 1")
    more = done[0]
    for found in done[1:]:
        more = more.unionByName(found)
    return kinds.drop("_part").join(more.withColumn("_more", F.lit(1)), key, "left") \
        .withColumn(out, F.col(out) + F.coalesce("_more", F.lit(0))).drop("_more")
