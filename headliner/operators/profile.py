"""Corpus profiling: preview, distinct values, class shares, length statistics, histograms.

Every statistic is one aggregation with map-side partial aggregates. Quartiles
use the exact ``percentile`` aggregate, whose state is a value-to-count map; text
lengths are small integers with few distinct values, so the state stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headliner.functions.text import char_length, word_count

LENGTH_MEASURES = ("headline_chars", "description_chars", "headline_words",
                   "description_words", "total_words")


def length_measures(articles: DataFrame, headline: str = "headline",
                    description: str = "short_description") -> DataFrame:
    """The five length measures of each article: characters and words of each field."""
    hw = word_count(headline)
    dw = word_count(description)
    return articles.select(
        "*",
        char_length(headline).alias("headline_chars"),
        char_length(description).alias("description_chars"),
        hw.alias("headline_words"),
        dw.alias("description_words"),
        (hw + dw).alias("total_words"),
    )


def _stack(measures: Sequence[str], cols_of: dict[str, list[Column]], names: list[str]) -> Column:
    """``stack`` one struct per measure into rows."""
    args = []
    for m in measures:
        args.append(F.lit(m))
        args.extend(cols_of[m])
    return F.stack(F.lit(len(measures)), *args).alias("measure", *names)


def preview(articles: DataFrame, n: int = 5, order_col: str = "article_id",
            columns: Sequence[str] = ("article_id", "headline", "category", "date")) -> DataFrame:
    """The ``n`` rows with the smallest key, each with the table's row and column counts."""
    total_columns = len(articles.columns)
    total_rows = articles.count()
    first = articles.orderBy(F.col(order_col).asc_nulls_last()).limit(n).select(*columns)
    return first.select("*", F.lit(total_rows).cast("bigint").alias("total_rows"),
                        F.lit(total_columns).cast("int").alias("total_columns"))


def distinct_counts(df: DataFrame, columns: Sequence[str], count_null: bool = True) -> DataFrame:
    """Distinct non-null values per column, plus one if ``count_null`` and a null occurs.

    Each column's distinct values are found by its own aggregation, so no column
    multiplies the rows of another.
    """
    parts = []
    for c in columns:
        values = df.select(F.col(c).alias("_v")).groupBy("_v").agg(F.lit(1).alias("_one"))
        agg = values.agg(
            (F.count("_v") + (F.lit(count_null) & F.max(F.col("_v").isNull())).cast("bigint"))
            .cast("bigint").alias("distinct"))
        parts.append(agg.select(F.lit(c).alias("column_name"), "distinct"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_distribution(df: DataFrame, class_col: str) -> DataFrame:
    """Count and share per value, ranked by count descending then value."""
    counts = df.groupBy(F.col(class_col).alias("category")).agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    order = Window.orderBy(F.desc("n"), F.col("category").asc_nulls_first())
    return counts.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "category", "n",
        (F.col("n") / F.sum("n").over(everything)).alias("share"),
    )


def describe(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per measure.

    All measures are summarised by one global aggregation and then stacked.
    """
    aggs = []
    for m in measures:
        v = F.col(m).cast("double")
        aggs += [
            F.count(v).alias(f"{m}__count"),
            F.avg(v).alias(f"{m}__mean"),
            F.stddev_samp(v).alias(f"{m}__std"),
            F.min(v).alias(f"{m}__min"),
            F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"{m}__q"),
            F.max(v).alias(f"{m}__max"),
        ]
    wide = df.agg(*aggs)
    names = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]
    cols_of = {}
    for m in measures:
        q = F.col(f"{m}__q")
        cols_of[m] = [F.col(f"{m}__count").cast("bigint"), F.col(f"{m}__mean"),
                      F.col(f"{m}__std"), F.col(f"{m}__min"),
                      q.getItem(0), q.getItem(1), q.getItem(2), F.col(f"{m}__max")]
    return wide.select(_stack(measures, cols_of, names))


def histogram(df: DataFrame, measures: Sequence[str], bins: int = 20) -> DataFrame:
    """Equal-width bins per measure over its own [min, max]; empty bins count 0.

    ``x`` falls in ``least(floor((x - min) * bins / (max - min)), bins - 1)``, so the
    maximum lands in the last bin; a constant measure puts everything in the
    middle bin. The per-measure range table has one row per measure and is
    broadcast, so no measure's rows gather in one task.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("x")) for m in measures
    ])).alias("_m")).select("_m.*").where(F.col("x").isNotNull())
    ranges = long.groupBy("measure").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    ranges = ranges.cache()
    width = F.col("hi") - F.col("lo")
    binned = long.join(F.broadcast(ranges), "measure").withColumn(
        "bin",
        F.when(width == 0, F.lit(bins // 2)).otherwise(
            F.least(F.floor((F.col("x") - F.col("lo")) * F.lit(bins) / width), F.lit(bins - 1))
        ).cast("int"))
    counts = binned.groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("measure", "lo", "hi",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    lower = F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(
        F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / F.lit(bins))
    return grid.join(counts, ["measure", "bin"], "left").select(
        "measure", F.col("bin").cast("int"), lower.alias("lower"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def top_values(df: DataFrame, value_col: str, k: int = 20, out: str | None = None) -> DataFrame:
    """The ``k`` most frequent values with their counts, ties by value; rank from 1."""
    name = out or value_col
    counts = df.groupBy(F.col(value_col).alias(name)).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.col(name).asc()).limit(k)
    order = Window.orderBy(F.desc("n"), F.col(name).asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), name, "n")


def class_sizes_summary(df: DataFrame, class_col: str) -> DataFrame:
    """Number of classes (null counts as a class), largest and smallest sizes, largest share."""
    counts = df.groupBy(F.col(class_col).alias("_c")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(
        F.count(F.lit(1)).cast("bigint").alias("classes"),
        F.max("_n").cast("bigint").alias("largest"),
        F.min("_n").cast("bigint").alias("smallest"),
        (F.max("_n") / F.sum("_n")).alias("largest_share"),
    )
