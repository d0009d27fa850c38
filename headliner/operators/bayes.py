"""Naive Bayes classifiers for many training sets from one count of the terms.

Records belong to parts (folds, years), and each classifier learns from its own choice of parts. Terms
are counted once for each part and class; the counts of a training set are sums over its parts. So
neither texts nor terms are read again for another classifier, and nothing outside its parts can
reach it: vocabulary, term weights and class shares all come from those sums.

Log weights are whole multiples of 2**-20, so that sums over terms don't depend on their order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headliner.functions.text import terms
from headliner.operators.ranking import bounded_broadcast
from headliner.session import ensure_checkpoint_dir

SCALE = float(1 << 20)
#: Whole-number log weight of a class that was never seen.
NEVER = -(1 << 50)


def document_terms(records: DataFrame, keep: Sequence[str], text: str = "text") -> DataFrame:
    """Each distinct term of a text as one row, with the columns ``keep``."""
    return records.select(*keep, F.explode(F.array_distinct(terms(text))).alias("term"))


def _logs(share: Column) -> Column:
    return F.round(F.log(share) * SCALE).cast("long")


def fit_bayes(records: DataFrame, training_parts: Mapping[int, Sequence[int]], classes: int,
              min_df: int = 3, max_features: int = 5000, smoothing: float = 0.1
              ) -> tuple[DataFrame, DataFrame]:
    """(term weights, class weights) of one classifier for each entry of ``training_parts``.

    ``records`` has ``part``, ``label`` (from 0) and ``text``. A vocabulary holds the terms found in
    at least ``min_df`` training records, then the ``max_features`` most frequent, ties by term. Both
    results have ``model`` and ``w``, an array with one whole-number log weight for each class.
    """
    spark = records.sparkSession
    ensure_checkpoint_dir(spark)
    uses = F.broadcast(spark.createDataFrame(
        [(m, p) for m, parts in training_parts.items() for p in parts], "model int, part int"))
    counts = document_terms(records, ["part", "label"]).groupBy("part", "label", "term") \
        .agg(F.count(F.lit(1)).alias("n"))
    frequent = counts.groupBy("term").agg(F.sum("n").alias("all")).where(F.col("all") >= min_df)
    counts = counts.join(frequent.select("term"), "term").join(uses, "part") \
        .groupBy("model", "term", "label").agg(F.sum("n").alias("n")).checkpoint()
    found = counts.groupBy("model", "term").agg(F.sum("n").alias("df")).where(F.col("df") >= min_df)
    vocabulary = None
    for model in training_parts:  # a limit for each keeps the ranking out of a single task
        best = found.where(F.col("model") == model).orderBy(F.desc("df"), "term").limit(max_features)
        vocabulary = best if vocabulary is None else vocabulary.unionByName(best)
    if vocabulary is None:
        vocabulary = found
    kept = counts.join(bounded_broadcast(vocabulary.select("model", "term")), ["model", "term"])
    every = F.sequence(F.lit(0), F.lit(max(0, classes - 1)))

    def packed(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
        """``value`` of all classes in one array; absent ones are 0."""
        entries = F.map_from_entries(F.collect_list(F.struct("label", value)))
        return rows.groupBy(*keys).agg(entries.alias("_m")).select(
            *keys, F.transform(every, lambda c: F.coalesce(F.element_at("_m", c), F.lit(0))).alias(value))

    totals = packed(kept.groupBy("model", "label").agg(F.sum("n").alias("total")), ["model"], "total") \
        .join(vocabulary.groupBy("model").agg(F.count(F.lit(1)).alias("width")), "model")
    weights = packed(kept, ["model", "term"], "n").join(F.broadcast(totals), "model").select(
        "model", "term", F.zip_with("n", "total", lambda n, total: _logs(
            (n + smoothing) / (total + smoothing * F.col("width")))).alias("w"))
    sizes = records.groupBy("part", "label").agg(F.count(F.lit(1)).alias("n")).join(uses, "part") \
        .groupBy("model", "label").agg(F.sum("n").alias("n"))
    priors = packed(sizes, ["model"], "n").select("model", F.transform("n", lambda n: F.when(
        n > 0, _logs(n / F.aggregate("n", F.lit(0).cast("long"), lambda a, b: a + b))).otherwise(NEVER)).alias("w"))
    return weights, priors


def class_probabilities(records: DataFrame, key: str, weights: DataFrame, priors: DataFrame,
                        classes: int, out: str = "probabilities") -> DataFrame:
    """Add each record's probability of every class under the classifier named by its ``model``.

    Terms that the classifier doesn't know count for nothing. A class that it never saw gets 0, and so
    do all classes if it had no training rows. ``key`` must be unique.
    """
    sums = [F.sum(F.get("w", F.lit(c))).alias(f"_{c}") for c in range(classes)]
    found = document_terms(records, [key, "model"]).join(bounded_broadcast(weights), ["model", "term"]) \
        .groupBy(key).agg(*sums).select(key, F.array(*[f"_{c}" for c in range(classes)]).alias("_sums"))
    scored = records.join(F.broadcast(priors.withColumnRenamed("w", "_prior")), "model", "left") \
        .join(found, key, "left")
    zeros = F.array_repeat(F.lit(0).cast("long"), classes)
    scored = scored.withColumn("_s", F.zip_with("_prior", F.coalesce("_sums", zeros), lambda a, b: a + b))
    scored = scored.withColumn("_e", F.transform(
        "_s", lambda s: F.exp((s - F.array_max("_s")) / SCALE)))
    total = F.aggregate("_e", F.lit(0.0), lambda a, b: a + b)
    shares = F.when(F.col("_prior").isNull(), F.array_repeat(F.lit(0.0), classes)) \
        .otherwise(F.transform("_e", lambda e: e / total))
    return scored.withColumn(out, shares).drop("_prior", "_sums", "_s", "_e")
