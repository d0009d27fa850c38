"""Exact ranks within groups, without putting a whole group into one task.

A window partitioned by class alone sends every row of a class to one task,
and one class may hold a third of the corpus. Instead each row gets a *spread
bucket* that is monotone in the ranking order (for a random order, ``floor(u *
B)``). Rows are ranked inside (group, bucket), and a small table of counts per
(group, bucket), prefix-summed over buckets, supplies each bucket's offset.
The counts table has at most groups x B rows, so it is broadcast after its size
is checked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256
ROWS_PER_BUCKET = 2_000_000
BROADCAST_ROW_LIMIT = 2_000_000


def buckets_for(largest_group: int, rows_per_bucket: int = ROWS_PER_BUCKET,
                minimum: int = DEFAULT_BUCKETS) -> int:
    """Spread buckets so that a group of ``largest_group`` rows has about
    ``rows_per_bucket`` rows per bucket, never fewer than ``minimum`` buckets."""
    return max(int(minimum), math.ceil(max(int(largest_group), 0) / int(rows_per_bucket)))


def bits_for(largest_group: int, rows_per_bucket: int = ROWS_PER_BUCKET, minimum: int = 9) -> int:
    """Top-bit count of a 64-bit key that gives about ``rows_per_bucket`` rows per bucket."""
    needed = math.ceil(math.log2(max(2, math.ceil(max(int(largest_group), 1) / rows_per_bucket))))
    return min(62, max(int(minimum), needed))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    The table is cached first, so the count does not recompute it. Beyond the
    limit the plain table is returned and the planner picks a shuffle join.
    """
    cached = df.cache()
    if cached.count() <= max_rows:
        return F.broadcast(cached)
    return cached


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating nulls as equal; keeps one copy of each key column."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys])


def exact_rank(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str],
               bucket: Column, out: str = "rank") -> DataFrame:
    """Add ``out`` = 0-based rank of each row within its group, in ``order_cols`` order.

    ``bucket`` must be non-decreasing along the order within a group; ties in the
    order must be broken by ``order_cols`` so ranks are deterministic.
    """
    group_cols = list(group_cols)
    d = df.withColumn("_rk_bucket", bucket)
    keys = group_cols + ["_rk_bucket"]
    counts = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rk_n"))
    before = Window.partitionBy(*group_cols).orderBy("_rk_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_rk_n").over(before), F.lit(0))
                            .alias("_rk_offset"))
    local = Window.partitionBy(*keys).orderBy(*order_cols)
    ranked = d.withColumn("_rk_local", F.row_number().over(local) - 1)
    joined = null_safe_join(ranked, bounded_broadcast(offsets), keys)
    return joined.withColumn(out, (F.col("_rk_offset") + F.col("_rk_local")).cast("bigint")).drop(
        "_rk_bucket", "_rk_offset", "_rk_local")


def random_bucket(u: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Spread bucket for an order by a uniform draw ``u`` in (0, 1)."""
    return F.floor(u * F.lit(buckets)).cast("int")


def key_bucket(key: Column | str, bits: int = 9) -> Column:
    """Spread bucket for an order by a 64-bit integer key: its top ``bits`` bits.

    An arithmetic shift keeps the order of signed keys. Keys packed into a narrow
    range share a bucket, which stays correct but ranks that range in one task.
    """
    c = F.col(key) if isinstance(key, str) else key
    return F.shiftright(c.cast("bigint"), 63 - bits)
