"""Mixing document sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a seeded shuffled order. A document's virtual finish
time is the number of words its source has sent up to and including it, divided by the source's
target. All documents are ordered by that time and taken until the total budget is spent, so each
source has sent its share at any point of the order. A source whose target exceeds its size is
sent again, up to `MOST_REPEATS` times in all.

The budget is the number of words of all documents. Sources, by code point with null last, weigh
5, 2 and 1 in turn. A target stops at `MOST_REPEATS` times the source's size; what is left goes to
the other sources by weight.

Null texts have no words. Rows that agree in id and source count as one document. A document
without words is taken as often as its place in the order says, at no cost.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headliner.llm.words import WORD_CLASS
from headliner.session import ensure_checkpoint_dir
from headliner.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
SEED = 17
#: Documents that one task orders; longer queues are cut into more slices.
SLICE_ROWS = 500_000
KEY = ["doc_id", "source"]


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Size and target of each source; windows here run over one row a source."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    sources = sources.withColumn("weight", F.get(
        F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights)))
    # Fill the sources that reach their limit first. The level at which the rest is shared rises
    # until the next source would stay below its limit, so the true level is the highest one.
    limit = most_repeats * F.col("source_size")
    fill = Window.partitionBy(F.lit(0)).orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy(F.lit(0))
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return sources.withColumn("level", level).withColumn("level", F.max("level").over(whole)).select(
        "source", "source_size",
        F.least(limit.cast("double"), F.col("level") * F.col("weight")).alias("target"))


def _running_words(rows: DataFrame, queue: list[str], slice_: Column, order: list[str],
                   words: str) -> DataFrame:
    """Add `sent`: words of the queue up to each row, ties included.

    `slice_` must not fall along the order. Each slice is summed by itself and starts from the
    total of the slices before it, so no task needs a whole queue.
    """
    rows = rows.withColumn("slice", slice_)
    totals = rows.groupBy(*queue, "slice").agg(F.sum(words).alias("_words"))
    earlier = Window.partitionBy(*(queue or [F.lit(0)])).orderBy("slice") \
        .rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*(F.col(c).alias(f"_{c}") for c in [*queue, "slice"]),
                           F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_start"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*queue, "slice"]]
    within = Window.partitionBy(*queue, "slice").orderBy(*order)
    return rows.withColumn("_own", F.sum(words).over(within)).join(starts, same) \
        .withColumn("sent", F.col("_start") + F.col("_own")) \
        .drop("slice", "_own", "_start", "_slice", *(f"_{c}" for c in queue))


def schedule(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
             most_repeats: int = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """For each document: size, source_size, target, finish time and `copies` that the mix takes."""
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_CLASS)).cast("long")
    sized = docs.select(*KEY, size.alias("size")).groupBy(*KEY).agg(F.sum("size").alias("size")) \
        .checkpoint()
    slices = max(1, math.ceil(sized.count() / SLICE_ROWS)) * 8
    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40))
    queued = _running_words(
        sized.withColumn("place", place), ["source"],
        F.floor(F.col("place") * slices / (1 << 40)), ["place", "doc_id"], "size")
    targets = source_targets(sized, weights, most_repeats).withColumnRenamed("source", "_source")
    queued = queued.join(targets, F.col("source").eqNullSafe(F.col("_source"))) \
        .drop("_source", "place").checkpoint()

    def finish(copy: Column | int) -> Column:
        return F.coalesce((copy * F.col("source_size") + F.col("sent"))
                          / F.nullif("target", F.lit(0.0)), F.lit(0.0))

    sent = queued.select("size", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))).alias("copy"),
                         "source_size", "sent", "target") \
        .select("size", finish(F.col("copy")).alias("finish")).where("finish <= 2")
    budget = queued.agg(F.sum("size")).first()[0] or 0
    taken = _running_words(sent, [], F.floor(F.col("finish") * slices * 64), ["finish"], "size")
    last = taken.where(F.col("sent") <= budget).agg(F.max("finish")).first()[0] or 0.0
    copies = sum((finish(k) <= last).cast("int") for k in range(most_repeats))
    return queued.select(*KEY, "size", "source_size", "target", finish(0).alias("finish"),
                         copies.alias("copies"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                most_repeats: int = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """The mixed corpus: each taken document as often as it is sent, in the order of the mix."""
    plan = schedule(docs, weights, most_repeats, seed).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.posexplode(
            F.array_repeat(F.col("source_size") / F.nullif("target", F.lit(0.0)), F.col("copies")))
        .alias("_copy", "_lap"), "finish")
    rows = docs.select("doc_id", "source", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    order = F.col("finish") + F.col("_copy") * F.coalesce("_lap", F.lit(0.0))
    return rows.join(plan, same).withColumn("_order", order) \
        .repartitionByRange("_order", "_id").sortWithinPartitions("_order", "_id").select("_row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document."""
    return schedule(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "source", "finish")
