"""Exact stratified splits, exact per-class samples, class weights, resampling, batches.

All draws come from :func:`headliner.functions.rng.uniform`, so the chosen rows
depend only on the seed and the record keys, never on partitioning. Per-class
quotas are computed on the class table (one row per class) and ranks come from
:func:`headliner.operators.ranking.exact_rank`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headliner.functions.rng import uniform
from headliner.operators.ranking import (bits_for, bounded_broadcast, buckets_for, exact_rank,
                                         key_bucket, null_safe_join, random_bucket)

SPLITS = ("train", "valid", "test")


def largest_remainder(classes: DataFrame, class_col: str, n_col: str, target_col: str,
                      out: str) -> DataFrame:
    """Allocate ``target`` places over classes in proportion to ``n``.

    Each class gets ``n * target`` divided by ``total`` without its remainder; the places
    left go one each to the largest remainders, ties by class name in code-point order.
    All of it is whole numbers, so equal remainders are equal.
    ``classes`` holds one row per class and a constant ``target_col``.
    """
    everything = Window.partitionBy()
    total = F.sum(n_col).over(everything)
    d = classes.withColumns({
        "_lr_total": F.greatest(total, F.lit(1)).cast("decimal(38,0)"),
        "_lr_share": F.col(n_col).cast("decimal(19,0)") * F.col(target_col).cast("decimal(18,0)")})
    d = d.withColumns({"_lr_floor": F.expr("_lr_share div _lr_total"),
                       "_lr_rem": F.col("_lr_share") % F.col("_lr_total")})
    d = d.withColumn("_lr_left", F.col(target_col) - F.sum("_lr_floor").over(everything))
    order = Window.orderBy(F.desc("_lr_rem"), F.col(class_col).asc_nulls_first())
    d = d.withColumn("_lr_pos", F.row_number().over(order))
    d = d.withColumn(out, (F.col("_lr_floor") + (F.col("_lr_pos") <= F.col("_lr_left")).cast("int"))
                     .cast("bigint"))
    return d.drop("_lr_total", "_lr_share", "_lr_floor", "_lr_rem", "_lr_left", "_lr_pos")


def split_quotas(class_counts: DataFrame, class_col: str, train_prop: float) -> DataFrame:
    """Per class: n, train, valid and test quotas of the two-stage stratified split.

    Holdout is ``ceil((1 - p) * N)``; test is ``ceil(holdout / 2)`` and valid is
    allocated first from each class's holdout rows.
    """
    holdout_share = 1.0 - float(train_prop)
    everything = Window.partitionBy()
    d = class_counts.withColumn("_N", F.sum("n").over(everything))
    d = d.withColumn("_H", F.ceil(F.lit(holdout_share) * F.col("_N")).cast("bigint"))
    d = d.withColumn("_T", F.col("_N") - F.col("_H"))
    d = largest_remainder(d, class_col, "n", "_T", "train")
    d = d.withColumn("hold", F.col("n") - F.col("train"))
    d = d.withColumn("_V", F.col("_H") - F.ceil(F.col("_H") / F.lit(2.0)).cast("bigint"))
    d = largest_remainder(d, class_col, "hold", "_V", "valid")
    d = d.withColumn("test", F.col("hold") - F.col("valid"))
    return d.select(class_col, "n", "train", "valid", "test")


def within_ranks(records: DataFrame, class_col: str, key_col: str, draw: Column, ranks: DataFrame,
                 names: Sequence[str]) -> DataFrame:
    """Add ``_within``: for each of ``names``, whether a row is among that many lowest draws of its class.

    ``ranks`` has one row for each class: its size ``n``, and a number of rows for each name. Only the
    draw at each of those ranks is looked for, so the records are neither sorted nor shuffled: draws are
    counted in narrow ranges, and just the range that holds a rank is sorted. Ties go by key.
    """
    draws = records.select(class_col, key_col, draw.alias("_u"))
    buckets = buckets_for(ranks.agg(F.max("n")).first()[0] or 0)
    draws = draws.withColumn("_range", random_bucket(F.col("_u"), buckets))
    counts = draws.groupBy(class_col, "_range").agg(F.count(F.lit(1)).alias("_n"))
    lower = Window.partitionBy(class_col).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(lower), F.lit(0)))
    wanted = ranks.select(class_col, F.inline(F.array(*[
        F.struct(F.lit(name).alias("_name"), F.col(name).alias("_rank")) for name in names])))
    hit = null_safe_join(counts, wanted, [class_col]) \
        .where((F.col("_before") < F.col("_rank")) & (F.col("_rank") <= F.col("_before") + F.col("_n"))) \
        .select(class_col, "_range", "_name", (F.col("_rank") - F.col("_before")).alias("_place"))
    order = Window.partitionBy(class_col, "_name").orderBy("_u", key_col)
    last = null_safe_join(draws, bounded_broadcast(hit), [class_col, "_range"]) \
        .withColumn("_row", F.row_number().over(order)).where("_row = _place")
    cuts = last.groupBy(class_col).agg(*[F.max(F.when(
        F.col("_name") == name, F.struct(F.col("_u").alias("u"), F.col(key_col).alias("key")))).alias(f"_{name}")
        for name in names])
    joined = null_safe_join(records.withColumn("_u", draw), bounded_broadcast(cuts), [class_col], "left")

    def within(name: str) -> Column:
        u, key = F.col(f"_{name}.u"), F.col(f"_{name}.key")
        return F.coalesce((F.col("_u") < u) | ((F.col("_u") == u) & (F.col(key_col) <= key)), F.lit(False))

    return joined.withColumn("_within", F.struct(*[within(n).alias(n) for n in names])) \
        .drop("_u", *[f"_{n}" for n in names])


def stratified_split(records: DataFrame, class_col: str, key_col: str,
                     train_prop: float = 0.8, seed: int = 42, out: str = "split") -> DataFrame:
    """Assign every record to train, valid or test with exact per-class quotas.

    ``records`` must have one row per ``key_col``. The rows of a class are ordered
    by a seeded draw on the key; the first ``train`` go to train, the next
    ``valid`` to valid, the rest to test.
    """
    counts = records.groupBy(class_col).agg(F.count(F.lit(1)).alias("n"))
    quotas = split_quotas(counts, class_col, train_prop).withColumn("valid", F.col("train") + F.col("valid"))
    ranks = bounded_broadcast(quotas.select(class_col, "n", "train", "valid"))
    chosen = within_ranks(records, class_col, key_col, uniform(seed, "split", key_col), ranks, ("train", "valid"))
    split = (F.when(F.col("_within.train"), F.lit("train")).when(F.col("_within.valid"), F.lit("valid"))
             .otherwise(F.lit("test")))
    return chosen.withColumn(out, split).drop("_within")


def sample_per_class(records: DataFrame, class_col: str, key_col: str, frac: float,
                     seed: int = 42, purpose: str = "sample") -> DataFrame:
    """Exactly ``round_half_even(frac * n)`` rows of each class, without replacement."""
    counts = records.groupBy(class_col).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_take", F.bround(F.lit(float(frac)) * F.col("_n"), 0).cast("bigint"))
    takes = bounded_broadcast(counts.select(class_col, F.col("_n").alias("n"), F.col("_take").alias("take")))
    return within_ranks(records, class_col, key_col, uniform(seed, purpose, key_col), takes, ("take",)) \
        .where("_within.take").drop("_within")


def class_weights(records: DataFrame, class_col: str, balance: float = 0.3) -> DataFrame:
    """Each record's resampling weight ``(1/n_c)^balance`` and its class probability.

    A draw picks class c with probability ``n_c^(1-balance) / sum_k n_k^(1-balance)``.
    """
    counts = records.groupBy(class_col).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("weight", F.pow(F.lit(1.0) / F.col("_n"), F.lit(float(balance))))
    mass = F.pow(F.col("_n").cast("double"), F.lit(1.0 - float(balance)))
    counts = counts.withColumn("class_prob", mass / F.sum(mass).over(Window.partitionBy()))
    return null_safe_join(records, bounded_broadcast(counts.select(class_col, "weight", "class_prob")),
                          [class_col])


def resample_index(records: DataFrame, class_col: str, key_col: str, balance: float = 0.3,
                   seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(class intervals, ranked records) that every resampling epoch draws from.

    Class intervals: one row per class with its size and its slice [lo, hi) of
    (0, 1), of width proportional to ``n_c^(1-balance)``; checked for size and
    broadcast. Ranked records: each record with a fixed random rank within its
    class. Neither depends on the epoch, so a training loop builds them once.
    """
    counts = records.groupBy(class_col).agg(F.count(F.lit(1)).alias("_n"))
    mass = F.pow(F.col("_n").cast("double"), F.lit(1.0 - float(balance)))
    everything = Window.partitionBy()
    ordered = Window.orderBy(F.col(class_col).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0)
    classes = counts.withColumn("_p", mass / F.sum(mass).over(everything))
    classes = classes.withColumn("_hi", F.sum("_p").over(ordered))
    classes = classes.withColumn("_lo", F.col("_hi") - F.col("_p"))
    # The last class closes the interval at 1 so rounding never leaves a gap.
    classes = classes.withColumn(
        "_hi", F.when(F.col("_hi") >= F.max("_hi").over(everything), F.lit(2.0)).otherwise(F.col("_hi")))
    classes = bounded_broadcast(classes.select(class_col, "_n", "_lo", "_hi"))
    buckets = buckets_for(classes.agg(F.max("_n")).first()[0] or 0)
    u = uniform(seed, "resample-order", key_col)
    ranked = exact_rank(records.withColumn("_u", u), [class_col], ["_u", key_col],
                        random_bucket(F.col("_u"), buckets), out="_rank").drop("_u")
    return classes, ranked


def draw_from_index(classes: DataFrame, ranked: DataFrame, class_col: str, n_draws: int,
                    seed: int = 42, epoch: int = 1) -> DataFrame:
    """``n_draws`` draws with replacement: a class by its interval, then a rank uniformly in it.

    Draws are keyed by (seed, epoch, draw number); the draw table is joined to
    the ranked records on (class, rank), a key spread evenly over the records.
    """
    spark = ranked.sparkSession
    draws = spark.range(int(n_draws)).withColumnRenamed("id", "draw")
    draws = draws.withColumn("_u1", uniform(seed, f"resample-class:{epoch}", "draw"))
    draws = draws.withColumn("_u2", uniform(seed, f"resample-row:{epoch}", "draw"))
    picked = draws.join(classes, (F.col("_u1") >= F.col("_lo")) & (F.col("_u1") < F.col("_hi")))
    picked = picked.withColumn("_rank", F.floor(F.col("_u2") * F.col("_n")).cast("bigint"))
    picked = picked.select("draw", class_col, "_rank")
    return null_safe_join(picked, ranked, [class_col, "_rank"]).drop("_rank")


def weighted_resample(records: DataFrame, class_col: str, key_col: str, balance: float = 0.3,
                      seed: int = 42, epoch: int = 1, size: int | None = None) -> DataFrame:
    """Draw ``size`` records (default: as many as there are) with replacement.

    Each draw picks a class with probability proportional to ``n_c^(1-balance)``
    (the class weight times its size), then a record uniformly within it. Draws
    are keyed by (seed, epoch, draw number), so another epoch draws afresh.
    Output: ``draw`` plus the chosen record's columns.
    """
    classes, ranked = resample_index(records, class_col, key_col, balance, seed)
    n_draws = records.count() if size is None else int(size)
    return draw_from_index(classes, ranked, class_col, n_draws, seed, epoch)


def assign_batches(rows: DataFrame, group_cols: list[str], order_col: str, size: int = 128,
                   bucket_bits: int | None = None) -> DataFrame:
    """Cut each group's rows, ordered by ``order_col`` (a 64-bit integer), into batches.

    Adds ``position`` (from 0) and ``batch = floor(position / size)``; only the
    last batch of a group may be short. Without ``bucket_bits`` the spread is
    sized from the largest group.
    """
    if bucket_bits is None:
        sizes = rows.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
        bucket_bits = bits_for(sizes.agg(F.max("_n")).first()[0] or 0)
    ranked = exact_rank(rows, group_cols, [order_col], key_bucket(order_col, bucket_bits),
                        out="position")
    return ranked.withColumn("batch", F.floor(F.col("position") / F.lit(int(size))).cast("bigint"))


def holdout_sizes(n: int, train_prop: float) -> tuple[int, int, int]:
    """(train, valid, test) totals of the split rule for ``n`` records."""
    holdout = math.ceil((1.0 - train_prop) * n)
    test = math.ceil(holdout / 2)
    return n - holdout, holdout - test, test
