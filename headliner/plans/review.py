"""Checks of the editorial categories and of how a classifier ages.

Both jobs judge records only with classifiers that never saw them: other folds, or earlier years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headliner.functions.rng import uniform
from headliner.functions.text import argmax
from headliner.operators import bayes as B
from headliner.operators import evaluation as E
from headliner.plans.common import KEY, labelled_records
from headliner.session import work_path

BILLION = 1_000_000_000


def _saved_records(spark: SparkSession, data_dir: str, name: str, *columns, where: str = "true"
                   ) -> tuple[DataFrame, list[str]]:
    """Distinct articles with ``text``, ``category`` and its ``label``, saved once; and the class names."""
    rows = labelled_records(spark, data_dir, columns=("headline", "short_description", "link", "date")) \
        .where(where).select(KEY, "text", F.col("label_category").alias("category"), *columns)
    path = work_path(spark, name)
    rows.write.parquet(path)
    saved = spark.read.parquet(path)
    names = [r["category"] for r in saved.select("category").distinct().orderBy("category").collect()]
    label = F.array_position(F.lit(names).cast("array<string>"), F.col("category")) - 1
    return saved.withColumn("label", label.cast("int")), names


def suspect_labels(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Each article's category against the one suggested by classifiers that never saw the article.

    Articles with one link share a fold. A class is suggested only if its probability reaches the
    mean that articles filed under it get for it, so classes that are hard to tell have a lower bar.
    """
    fold = F.floor(uniform(seed, "fold", F.col("link")) * folds).cast("int")
    records, names = _saved_records(spark, data_dir, "suspect_records", fold.alias("part"))
    others = {f: [p for p in range(folds) if p != f] for f in range(folds)}
    weights, priors = B.fit_bayes(records, others, len(names))
    path = work_path(spark, "suspect_scores")
    # Kept as whole billionths, so that means and comparisons are exact in any order of the rows.
    B.class_probabilities(records.withColumn("model", F.col("part")), KEY, weights, priors, len(names)) \
        .select(KEY, F.col("part").alias("fold"), "category", "label", F.transform(
            "probabilities", lambda p: F.round(p * BILLION).cast("long")).alias("shares")) \
        .withColumn("own", F.get("shares", F.col("label"))).write.parquet(path)
    scored = spark.read.parquet(path)
    own = {r["label"]: r for r in scored.groupBy("label").agg(
        F.sum("own").alias("total"), F.count(F.lit(1)).alias("n")).collect()}
    sums, sizes = ([own[c][part] for c in range(len(names))] for part in ("total", "n"))
    bars = F.arrays_zip(F.lit(sums).cast("array<long>").alias("total"), F.lit(sizes).cast("array<long>").alias("n"))
    reached = F.zip_with("shares", bars, lambda p, bar: F.when(p * bar["n"] >= bar["total"], p).otherwise(-1))
    best, name = F.array_max("_reached"), F.get(F.lit(names).cast("array<string>"), argmax("_reached"))
    return scored.withColumn("_reached", reached).select(
        KEY, "fold", "category", (F.col("own") / BILLION).alias("own_probability"),
        F.when(best >= 0, name).alias("suggested"),
        F.when(best >= 0, best / BILLION).alias("suggested_probability")).withColumn(
            "suspect", F.coalesce(F.col("suggested") != F.col("category"), F.lit(False)))


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each year's articles are sorted by a classifier that learnt from all earlier years."""
    records, names = _saved_records(spark, data_dir, "backtest_records", F.year("date").alias("part"),
                                    where="date IS NOT NULL")
    years = [r["part"] for r in records.select("part").distinct().orderBy("part").collect()]
    weights, priors = B.fit_bayes(records, {y: years[:i] for i, y in enumerate(years) if i}, len(names))
    tested = records.where(F.col("part") > (years[0] if years else 0)).withColumn("model", F.col("part"))
    path = work_path(spark, "backtest_predictions")
    B.class_probabilities(tested, KEY, weights, priors, len(names)).select(
        F.col("part").alias("year"), "label", argmax("probabilities").alias("prediction")).write.parquet(path)
    scored = spark.read.parquet(path)
    group = ["year"]
    accuracy = E.accuracy(scored, group).select("year", F.col("rows").cast("long").alias("test_rows"), "accuracy")
    f1 = E.weighted_f1(E.class_metrics(E.confusion(scored, group), group), group)
    # One row for each year and class from here on.
    sizes = records.groupBy("part", "label").agg(F.count(F.lit(1)).alias("n"))
    grid = sizes.select(F.col("part").alias("year")).distinct() \
        .withColumn("label", F.explode(F.lit(list(range(len(names)))).cast("array<int>"))) \
        .join(sizes.withColumnRenamed("part", "year"), ["year", "label"], "left").fillna(0, ["n"])
    before = Window.partitionBy("label").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    grid = grid.withColumn("learnt", F.coalesce(F.sum("n").over(before), F.lit(0)))
    majority = grid.groupBy("year").agg(
        F.sum("learnt").alias("train_rows"),
        (F.max_by("n", F.struct("learnt", -F.col("label"))) / F.sum("n")).alias("majority_accuracy"))
    return majority.join(accuracy, "year").join(f1, "year").select(
        "year", "train_rows", "test_rows", "majority_accuracy", "accuracy", "weighted_f1")
