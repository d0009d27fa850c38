"""Classify articles as they arrive with a saved model bundle.

The stream keeps the ids it has classified as state, without a time limit, so an article that comes
again gets no second prediction. A prediction depends on the article's text and the bundle alone, so
batches, their order, stops and restarts do not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headliner.functions.text import combine_text
from headliner.operators import models as M
from headliner.streaming.articles import KEY, started

PREDICTIONS = f"{KEY} long, predicted string, probability double"


def classify_texts(articles: DataFrame, bundle: tuple) -> DataFrame:
    """``article_id``, the predicted class and its probability; a null text has no known terms."""
    model, _, labels = bundle
    return M.predictions(model, articles.select(KEY, "text"), labels, [KEY]) \
        .select(KEY, "predicted", "probability")


def start_classification(articles: DataFrame, model_path: str, output: str, checkpoint: str,
                         available_now: bool = True, processing_time: str | None = None
                         ) -> StreamingQuery:
    """Start a stream from ``articles``, a streaming table, into the predictions under ``output``.

    The bundle is loaded once and never fitted. Each micro-batch replaces its own folder, so a
    batch replayed after a failure gives one prediction for each article.
    """
    bundle = M.load_bundle(articles.sparkSession, model_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        classify_texts(batch, bundle).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    texts = articles.select(KEY, combine_text("headline", "short_description").alias("text"))
    return started(texts.dropDuplicates([KEY]).writeStream.foreachBatch(write), checkpoint,
                   available_now, processing_time)


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Every prediction made so far, one for each article id."""
    return spark.read.schema(PREDICTIONS).parquet(output).select(KEY, "predicted", "probability")
