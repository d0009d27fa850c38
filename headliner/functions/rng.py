"""Seeded uniform draws that do not depend on partitioning or task retries.

A draw is ``(first 13 hex digits of md5("seed:purpose:key...") + 0.5) / 2^52``,
so it lies strictly inside (0, 1). Every decision gets its own ``purpose`` so
draws for different steps are independent, and the same expression can be
written in any SQL engine that has md5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2 ** 52)


def uniform(seed: int | str, purpose: str, *keys: Column | str) -> Column:
    """Uniform draw in (0, 1) keyed by seed, purpose and the given key columns."""
    parts = [F.lit(str(seed)), F.lit(purpose)]
    for key in keys:
        col = F.col(key) if isinstance(key, str) else key
        parts.append(col.cast("string"))
    digest = F.md5(F.concat_ws(":", *parts))
    top = F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint").cast("double")
    return (top + F.lit(0.5)) / F.lit(_SCALE)


def uniform_sql(seed: int | str, purpose: str, *key_sql: str) -> str:
    """The same draw as a Spark SQL expression, for use inside higher-order functions."""
    joined = ", ".join([f"'{seed}'", f"'{purpose}'"] + [f"CAST({k} AS STRING)" for k in key_sql])
    return (f"((CAST(CAST(conv(substring(md5(concat_ws(':', {joined})), 1, 13), 16, 10) AS BIGINT)"
            f" AS DOUBLE) + 0.5) / {_SCALE!r})")
