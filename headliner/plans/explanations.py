"""Why a classifier filed an article where it did."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.operators import models as M
from headliner.plans.common import KEY
from headliner.plans.training import fit_on_train, saved_logistic
from headliner.session import work_path


def term_coefficients(model, vocabulary: DataFrame) -> DataFrame:
    """(term_id, term, coefficients): what each term of the vocabulary adds to each class's score."""
    spark = vocabulary.sparkSession
    rows = [(i, c.tolist()) for i, c in enumerate(model.coefficientMatrix.toArray().T)]
    return spark.createDataFrame(rows, "term_id int, coefficients array<double>") \
        .join(vocabulary.select("term_id", "term"), "term_id")


def ranked_terms(term_ids: pa.Array, weights: pa.Array, best: pa.Array, second: pa.Array, terms: pa.Array,
                 coefficients: np.ndarray) -> pa.Array:
    """What each term of an article adds to the lead of class ``best`` over ``second``, largest first.

    ``terms`` are in code-point order, by which ties are broken.
    """
    article, term = pc.list_parent_indices(term_ids).to_numpy(), term_ids.flatten().to_numpy()
    a, b = (c.to_numpy()[article] for c in (best, second))
    added = weights.flatten().to_numpy() * (coefficients[term, a] - coefficients[term, b])
    order = np.lexsort((term, -added, article))
    ends = np.searchsorted(article, np.arange(len(term_ids) + 1))
    rank = np.arange(len(article)) - ends[article] + 1
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(rank, pa.int32()), terms.take(pa.array(term[order])), pa.array(added[order])],
        ["rank", "term", "contribution"]))


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each term of an article adds to the lead of its predicted class over the next best one.

    The logistic baseline is fitted on the train split and saved; all articles are explained. Those
    without a term of the vocabulary have no rows. Everything about an article is worked out from its
    own vector, so equal texts get equal explanations.
    """
    fit = fit_on_train(spark, data_dir)
    pipeline, vocabulary, labels = M.load_bundle(spark, saved_logistic(fit))
    # Saved, so that no later column makes Spark vectorise and score a text again.
    path = work_path(spark, "scored_vectors")
    pipeline.transform(fit.examples.select("row_id", "category", "text")).select(
        F.col("row_id").cast("long").alias(KEY), "category", vector_to_array("rawPrediction").alias("scores"),
        F.unwrap_udt(M.FEATURES).alias("vector")).write.parquet(path)
    order = F.array_sort(F.transform("scores", lambda x, i: F.struct((-x).alias("less"), i.alias("label"))))
    scored = spark.read.parquet(path).select(
        KEY, "category", F.slice(order, 1, 2).alias("best"),
        F.col("vector.indices").alias("term_ids"), F.col("vector.values").alias("weights"))
    first, second = F.get("best", F.lit(0)), F.get("best", F.lit(1))
    known = term_coefficients(pipeline.stages[-1], vocabulary).orderBy("term_id").collect()
    terms, coefficients = pa.array([r["term"] for r in known], pa.string()), np.array([r["coefficients"] for r in known])
    rank = F.arrow_udf(lambda *columns: ranked_terms(*columns, terms, coefficients),
                       "array<struct<rank:int,term:string,contribution:double>>")
    found = scored.select(KEY, "category", first["label"].alias("_a"), second["label"].alias("_b"),
                          (second["less"] - first["less"]).alias("margin"), "term_ids", "weights").where("_b IS NOT NULL")
    names = labels.select("label", F.col("category").alias("name"))
    return found.withColumn("terms", rank("term_ids", "weights", "_a", "_b")) \
        .join(F.broadcast(names.toDF("_a", "predicted")), "_a") \
        .join(F.broadcast(names.toDF("_b", "runner_up")), "_b") \
        .select(KEY, "category", "predicted", "runner_up", "margin", F.inline("terms"))
