"""Features by split, baseline classifiers, the network trainer and test evaluation.

Every job starts from the prepared examples (saved by split) and a vocabulary
fitted on the train split only, so valid and test rows never shape the
features. Models are saved as bundles (model, vocabulary, label dictionary)
under the job's work folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headliner.functions.text import STOP_WORDS
from headliner.operators import evaluation as E
from headliner.operators import models as M
from headliner.operators import network as N
from headliner.operators import sampling as S
from headliner.operators import tfidf as TF
from headliner.operators.dataset import PrepareConfig
from headliner.operators.vectorize import vectorizer
from headliner.plans.common import KEY, article_texts
from headliner.plans.splitting import PREPARE_DATASET_SQL, prepared
from headliner.session import work_path
from headliner.sources import stores
from headliner.sources.tables import ARTICLES_SCHEMA
from headliner.streaming.classification import classify_texts, read_predictions, start_classification

SPLIT_KEYS = ["row_id", "split"]

FEATURE_SCHEMA = T.StructType([
    T.StructField("row_id", T.StringType()),
    T.StructField("term_id", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("split", T.StringType()),
])


@dataclass
class Fitted:
    """Prepared examples, their label dictionary, the train-split vocabulary and the job folder."""

    examples: DataFrame
    labels: DataFrame
    vocabulary: DataFrame
    path: str


def fit_on_train(spark: SparkSession, data_dir: str, cfg: PrepareConfig = PrepareConfig(),
                 min_df: int = 3, max_features: int = 5000) -> Fitted:
    """Prepare the examples and fit the vocabulary and idf on the train split only.

    N (for idf), document frequencies, the frequency floor and the size cap
    all come from train rows. The vocabulary is written next to the examples
    and read back, so later stages start from a saved table.
    """
    examples, labels, path = prepared(spark, data_dir, cfg)
    return fit_examples(examples, labels, path, min_df, max_features)


def fit_examples(examples: DataFrame, labels: DataFrame, path: str, min_df: int = 3,
                 max_features: int = 5000) -> Fitted:
    """Fit the vocabulary and idf on the train rows of saved ``examples`` and save it under ``path``."""
    spark = examples.sparkSession
    train = examples.where(F.col("split") == "train")
    tokens = TF.analyze_text(train, SPLIT_KEYS, "text", STOP_WORDS)
    vocab = TF.fit_idf(TF.fit_ngram_vocabulary(tokens, SPLIT_KEYS, min_df, max_features), train.count())
    vocab.select(*M.VOCABULARY_SCHEMA.fieldNames()).write.mode("overwrite").parquet(
        f"{path}/vocabulary")
    vocab = spark.read.schema(M.VOCABULARY_SCHEMA).parquet(f"{path}/vocabulary").cache()
    return Fitted(examples, labels, vocab, path)


def build_tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights of every prepared example under the train-split vocabulary, saved by split."""
    fit = fit_on_train(spark, data_dir)
    tokens = TF.analyze_text(fit.examples, SPLIT_KEYS, "text", STOP_WORDS)
    counts = TF.vocabulary_counts(tokens, fit.vocabulary, SPLIT_KEYS)
    weights = TF.tfidf_transform(counts, fit.vocabulary, SPLIT_KEYS)
    stores.write_examples(weights.select(*FEATURE_SCHEMA.fieldNames()), f"{fit.path}/features")
    saved = stores.read_examples(spark, f"{fit.path}/features", FEATURE_SCHEMA)
    return saved.select("row_id", "split", "term_id", "weight")


def _train_rows(fit: Fitted, most: int | None = None) -> DataFrame:
    train = fit.examples.where(F.col("split") == "train").select("row_id", "text", "label")
    if most is not None:
        train = _bounded(train, most)
    return M.vectors(train, fit.vocabulary).select("row_id", "label", M.FEATURES)


def _fit_logistic(fit: Fitted, max_iter: int = 1000):
    train = _train_rows(fit).persist(StorageLevel.MEMORY_AND_DISK)
    model = M.fit_logistic(train, max_iter=max_iter)
    train.unpersist()
    return M.with_classifier(vectorizer(fit.vocabulary), model)


def _fit_trees(fit: Fitted, rounds: int, depth: int, seed: int, most: int | None = None):
    """Boosted trees fitted on the whole train split, or on about ``most`` of its rows."""
    model = M.fit_boosted_trees(_train_rows(fit, most), fit.vocabulary.count(), fit.labels.count(),
                                rounds=rounds, depth=depth, seed=seed)
    return M.with_classifier(vectorizer(fit.vocabulary), model)


def _as_article(pred: DataFrame) -> DataFrame:
    extra = ["probability"] if "probability" in pred.columns else []
    return pred.select(F.col("row_id").cast("bigint").alias("article_id"), "split", "category",
                       "predicted", *extra)


def train_logistic(spark: SparkSession, data_dir: str, max_iter: int = 1000) -> DataFrame:
    """Fit the logistic baseline on the train split and predict every distinct article.

    The model is saved with its vocabulary and labels; the output has each
    article's split, true class, predicted class and that class's probability.
    """
    fit = fit_on_train(spark, data_dir)
    pipeline = _fit_logistic(fit, max_iter)
    M.save_bundle(f"{fit.path}/logistic", pipeline, fit.vocabulary, fit.labels)
    pred = M.predictions(pipeline, fit.examples, fit.labels, ["row_id", "split", "category"])
    return _as_article(pred)


def train_boosted_trees(spark: SparkSession, data_dir: str, rounds: int = 10, depth: int = 4,
                        seed: int = 42) -> DataFrame:
    """Fit the boosted-tree baseline on the train split and predict every distinct article."""
    fit = fit_on_train(spark, data_dir)
    pipeline = _fit_trees(fit, rounds, depth, seed)
    M.save_bundle(f"{fit.path}/boosted_trees", pipeline, fit.vocabulary, fit.labels)
    pred = M.predictions(pipeline, fit.examples, fit.labels, ["row_id", "split", "category"],
                         with_probability=False)
    return _as_article(pred)


def baseline_metrics(pred: DataFrame) -> DataFrame:
    """rows, accuracy and weighted F1 per model and split from (model, split, label, prediction)."""
    group = ["model", "split"]
    acc = E.accuracy(pred, group).select(*group, F.col("rows").cast("bigint"), "accuracy")
    f1 = E.weighted_f1(E.class_metrics(E.confusion(pred, group), group), group)
    return acc.join(f1, group)


def train_baselines(spark: SparkSession, data_dir: str, rounds: int = 10, depth: int = 4,
                    seed: int = 42) -> DataFrame:
    """Fit both baselines, save them and their predictions, and score train and valid."""
    fit = fit_on_train(spark, data_dir)
    scored = []
    for name, pipeline in (("logistic", _fit_logistic(fit)),
                           ("boosted_trees", _fit_trees(fit, rounds, depth, seed))):
        M.save_bundle(f"{fit.path}/{name}", pipeline, fit.vocabulary, fit.labels)
        rows = fit.examples.where(F.col("split").isin("train", "valid"))
        pred = M.predictions(pipeline, rows, fit.labels, ["row_id", "split", "label"],
                             with_probability=False)
        stores.write_examples(pred.select("row_id", "label", "prediction", "predicted", "split"),
                              f"{fit.path}/{name}/predictions")
        saved = spark.read.parquet(f"{fit.path}/{name}/predictions")
        scored.append(saved.select(F.lit(name).alias("model"), "split", "label", "prediction"))
    metrics = baseline_metrics(scored[0].unionByName(scored[1]))
    return metrics.select("model", "split", "rows", "accuracy", "weighted_f1")


def model_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the logistic baseline as a bundle, reload it in a new session and score valid again."""
    fit = fit_on_train(spark, data_dir)
    pipeline = _fit_logistic(fit)
    path = f"{fit.path}/logistic"
    M.save_bundle(path, pipeline, fit.vocabulary, fit.labels)
    valid = fit.examples.where(F.col("split") == "valid").select("row_id", "text")
    before = M.predictions(pipeline, valid, fit.labels, ["row_id"], with_probability=False)
    # The reload happens in a separate session that shares nothing but the files.
    fresh = spark.newSession()
    model, _, labels = M.load_bundle(fresh, path)
    rows = fresh.read.parquet(f"{fit.path}/examples").where(F.col("split") == "valid")
    after = M.predictions(model, rows.select("row_id", "text"), labels, ["row_id"],
                          with_probability=False)
    after.select("row_id", "predicted").write.mode("overwrite").parquet(f"{path}/rescored")
    after = spark.read.parquet(f"{path}/rescored")
    return before.select("row_id", F.col("predicted").alias("prediction_before")).join(
        after.select("row_id", F.col("predicted").alias("prediction_after")), "row_id")


def score_new_articles(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every distinct article that the model has not learnt from with a saved model bundle.

    With ``model_path`` those are all articles of the table. Without it the logistic baseline is
    fitted and saved first, and the articles outside its train split are scored. Articles with a
    null text are scored as an all-zero feature vector.
    """
    if model_path is None:
        fit = fit_on_train(spark, data_dir)
        model_path = saved_logistic(fit)
        unseen = fit.examples.where(F.col("split") != "train").select(
            F.col("row_id").cast("bigint").alias(KEY), "text")
    else:
        unseen = article_texts(spark, data_dir)
    return classify_texts(unseen, M.load_bundle(spark, model_path)) \
        .withColumnRenamed("probability", "score")


def saved_logistic(fit: Fitted) -> str:
    """Fit the logistic baseline and save it as a bundle; returns the bundle's path."""
    path = f"{fit.path}/logistic"
    M.save_bundle(path, _fit_logistic(fit), fit.vocabulary, fit.labels)
    return path


def classify_incoming_articles(spark: SparkSession, data_dir: str, model_path: str | None = None,
                               path: str | None = None) -> DataFrame:
    """Read the articles as a stream, classify each once with a saved bundle and return all predictions.

    Predictions and the stream's checkpoint lie under ``path``; a later call with the same ``path``
    only classifies articles that have arrived since. Without ``model_path`` the logistic baseline
    is fitted and saved first.
    """
    model_path = model_path or saved_logistic(fit_on_train(spark, data_dir))
    path = path or work_path(spark, "incoming")
    # A stream takes a single file only from a pattern; this one matches the table's name alone.
    articles = spark.readStream.schema(ARTICLES_SCHEMA).parquet(f"{data_dir.rstrip('/')}/articles.parque[t]")
    start_classification(articles, model_path, f"{path}/predictions", f"{path}/checkpoint").awaitTermination()
    return read_predictions(spark, f"{path}/predictions")


_STOP = ", ".join(f"'{w}'" for w in STOP_WORDS)

# Reference statement: train-split vocabulary, weights of every prepared example.
BUILD_TFIDF_FEATURES_SQL = rf"""
WITH prep AS ({PREPARE_DATASET_SQL}),
tok AS (SELECT row_id, split,
               list_filter(coalesce(regexp_extract_all(lower(text), '[\p{{L}}\p{{N}}_]{{2,}}'),
                                    []::VARCHAR[]),
                           lambda t: NOT list_contains([{_STOP}], t)) AS tokens
        FROM prep),
grams AS (
  SELECT row_id, split, unnest(tokens) AS term FROM tok
  UNION ALL
  SELECT row_id, split, unnest(list_transform(range(1, len(tokens)),
                                              lambda i: tokens[i] || ' ' || tokens[i + 1]))
  FROM tok WHERE len(tokens) >= 2
  UNION ALL
  SELECT row_id, split,
         unnest(list_transform(range(1, len(tokens) - 1),
                               lambda i: tokens[i] || ' ' || tokens[i + 1] || ' ' || tokens[i + 2]))
  FROM tok WHERE len(tokens) >= 3),
counts AS (SELECT row_id, split, term, count(*) AS count FROM grams GROUP BY ALL),
stats AS (SELECT term, count(*) AS doc_freq, sum(count) AS term_freq FROM counts
          WHERE split = 'train' GROUP BY term HAVING count(*) >= 3),
kept AS (SELECT * FROM stats ORDER BY term_freq DESC, term LIMIT 5000),
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id,
                 ln((1 + (SELECT count(*) FROM prep WHERE split = 'train')) / (1 + doc_freq)) + 1
                   AS idf
          FROM kept),
raw AS (SELECT c.row_id, c.split, v.term_id, c.count * v.idf AS raw
        FROM counts c JOIN vocab v USING (term))
SELECT row_id, split, term_id, raw / sqrt(sum(raw * raw) OVER (PARTITION BY row_id)) AS weight
FROM raw
"""


# ----------------------------------------------------------------------------- network

@dataclass
class NetworkRun:
    """Per-epoch history, the folder of the best model and its predictions of train and valid."""

    history: DataFrame
    best_model_path: str
    scored: DataFrame


def _bounded(rows: DataFrame, most: int, seed: int = 42) -> DataFrame:
    """``rows``, or about ``most`` of them drawn in proportion from each class."""
    n = rows.count()
    return rows if n <= most else S.sample_per_class(rows, "label", "row_id", most / n, seed, "fit")


def network_rows(fit: Fitted) -> DataFrame:
    """Save and return the sparse features of all examples; valid rows have their ``position``."""
    examples = fit.examples.select("row_id", "split", "label", "text")
    valid = examples.where("split = 'valid'").select("row_id", F.col("row_id").cast("bigint").alias("_key"))
    places = S.assign_batches(valid, [], "_key").select("row_id", "position")
    rows = M.vectors(examples.join(places, "row_id", "left"), fit.vocabulary)
    N.sparse_columns(rows.select("row_id", "split", "label", "position", M.FEATURES)) \
        .write.mode("overwrite").partitionBy("split").parquet(f"{fit.path}/network_rows")
    return fit.examples.sparkSession.read.parquet(f"{fit.path}/network_rows")


def train_network(fit: Fitted, settings: N.NetworkSettings = N.NetworkSettings(), patience: int = 5,
                  rows: DataFrame | None = None, path: str | None = None) -> NetworkRun:
    """Train with class-balanced resampling and early stopping, and save the best epoch's model.

    Every train row takes part in the fit and every valid row counts for the validation loss.
    Losses are means of batch means. ``rows`` is an earlier result of :func:`network_rows` for the same ``fit``.
    """
    spark = fit.examples.sparkSession
    path = path or f"{fit.path}/network"
    rows = network_rows(fit) if rows is None else rows
    width, classes = fit.vocabulary.count(), fit.labels.count()
    measured = []

    def more(epochs: N.Epochs) -> int:
        """Measure the new epochs on valid rows; how many must follow before training can end."""
        if not epochs:
            return patience + 1
        packed = {e: weights for e, _, weights in epochs[len(measured):]}
        valid = N.score_epochs(rows.where("split = 'valid'"), packed, width)
        batches = valid.groupBy("epoch", F.floor(F.col("position") / settings.batch_size)).agg(
            F.avg("loss").alias("loss"), F.count(F.lit(1)).alias("n"),
            F.sum((F.col("prediction") == F.col("label")).cast("int")).alias("hits"))
        measured.extend(batches.groupBy("epoch").agg(
            F.avg("loss").alias("loss"), (F.sum("hits") / F.sum("n")).alias("accuracy")).orderBy("epoch").collect())
        _, best = N.stopping_point([r["loss"] for r in measured], patience)
        return best + patience - len(measured)

    epochs = N.fit_epochs(rows.where("split = 'train'"), width, classes, settings, more)
    train_loss, packed = {e: loss for e, loss, _ in epochs}, {e: weights for e, _, weights in epochs}
    last, best = N.stopping_point([r["loss"] for r in measured], patience)
    history = [(r["epoch"], train_loss[r["epoch"]], r["loss"], r["accuracy"],
                r["epoch"] == best) for r in measured[:last]]
    spark.createDataFrame(history, "epoch int, train_loss double, val_loss double, "
                                   "val_accuracy double, is_best boolean") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/history")
    spark.createDataFrame([(last, best, *history[best - 1][2:4], last - best == patience)],
                          "epochs int, best_epoch int, best_val_loss double, "
                          "best_val_accuracy double, stopped_early boolean") \
        .write.mode("overwrite").parquet(f"{path}/summary")
    weights = packed[best]
    spark.createDataFrame([(best, weights)], "epoch int, weights binary") \
        .write.mode("overwrite").parquet(f"{path}/weights")
    fit.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")
    stores.write_label_dictionary(fit.labels, f"{path}/labels")
    scored = N.score_epochs(rows.where("split <> 'test'"), {best: weights}, width)
    return NetworkRun(spark.read.parquet(f"{path}/history"), path, scored)


def network_predictions(examples: DataFrame, path: str) -> DataFrame:
    """``row_id``, ``label``, ``prediction`` and ``loss`` of labelled texts under a saved network."""
    spark = examples.sparkSession
    vocabulary = spark.read.schema(M.VOCABULARY_SCHEMA).parquet(f"{path}/vocabulary")
    best = spark.read.parquet(f"{path}/weights").first()
    rows = M.vectors(examples.select("row_id", "label", "text"), vocabulary)
    rows = N.sparse_columns(rows.select("row_id", "label", M.FEATURES))
    return N.score_epochs(rows, {best["epoch"]: best["weights"]}, vocabulary.count())


def train_neural_classifier(spark: SparkSession, data_dir: str, max_epochs: int = 10,
                            patience: int = 5) -> DataFrame:
    """Per-epoch losses, validation accuracy and the best epoch of the network trainer."""
    run = train_network(fit_on_train(spark, data_dir), N.NetworkSettings(epochs=max_epochs), patience)
    return run.history.select("epoch", "train_loss", "val_loss", "val_accuracy", "is_best")


def evaluate_test_split(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Per-class precision, recall, F1 and support of a saved network on the test split,
    with accuracy, macro and weighted average rows.

    Without ``model_path`` a network is trained and saved first.
    """
    if model_path is None:
        fit = fit_on_train(spark, data_dir)
        examples, model_path = fit.examples, train_network(fit).best_model_path
    else:
        examples, _, _ = prepared(spark, data_dir)
    labels = stores.read_label_dictionary(spark, f"{model_path}/labels")
    pred = network_predictions(examples.where("split = 'test'"), model_path) \
        .withColumn("split", F.lit("test"))
    metrics = E.class_metrics(E.confusion(pred, ["split"]), ["split"])
    named = metrics.join(F.broadcast(labels), "label", "left")
    report = E.report_averages(named, ["split"])
    return report.select("category", "precision", "recall", "f1", "support")
