"""Evaluation jobs over per-epoch model scores and the runs' label dictionaries."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headliner.operators import evaluation as E
from headliner.operators.ranking import bounded_broadcast
from headliner.operators.sampling import assign_batches as batches_of
from headliner.plans.common import tables

RUN = ["run_id"]
GROUP = ["run_id", "epoch", "split"]


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.scored_rows(tables(spark, data_dir).epoch_scores)


def class_names(spark: SparkSession, data_dir: str, label: str = "label", out: str = "category"
                ) -> DataFrame:
    """Name of each class code of each run."""
    maps = tables(spark, data_dir).label_maps
    return bounded_broadcast(maps.select("run_id", F.col("label").alias(label),
                                         F.col("category").alias(out)))


def _final_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = E.last_epoch_rows(_scored(spark, data_dir))
    return rows.where(F.col("split") == "valid")


def _report(rows: DataFrame, names: DataFrame, group_cols: list[str],
            swap_roles: bool = False) -> DataFrame:
    metrics = E.class_metrics(E.confusion(rows, group_cols), group_cols, swap_roles=swap_roles)
    return metrics.join(names, ["run_id", "label"], "left")


def argmax_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored row with the position of its highest logit as the prediction."""
    scores = tables(spark, data_dir).epoch_scores
    return E.with_prediction(scores).select("run_id", "epoch", "split", "article_id", "label",
                                            "prediction")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct predictions per run, epoch and split."""
    return E.accuracy(_scored(spark, data_dir), GROUP)


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 averaged by true class size per run, epoch and split."""
    rows = _scored(spark, data_dir)
    return E.weighted_f1(E.class_metrics(E.confusion(rows, GROUP), GROUP), GROUP)


def class_report(spark: SparkSession, data_dir: str, swap_roles: bool = False) -> DataFrame:
    """Precision, recall, F1 and support per class on each run's final validation scores."""
    rep = _report(_final_valid(spark, data_dir), class_names(spark, data_dir), RUN, swap_roles)
    return rep.select("run_id", "label", "category", "precision", "recall", "f1", "support")


def report_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class report plus accuracy, macro and weighted average rows per run."""
    rep = _report(_final_valid(spark, data_dir), class_names(spark, data_dir), RUN)
    return E.report_averages(rep, RUN)


def weak_classes(spark: SparkSession, data_dir: str, max_f1: float | None = 0.7) -> DataFrame:
    """Classes whose final validation F1 is below ``max_f1``, weakest first."""
    rep = class_report(spark, data_dir)
    if max_f1 is not None:
        rep = rep.where(F.col("f1") < F.lit(float(max_f1)))
    order = Window.partitionBy("run_id").orderBy("f1", "category")
    return rep.select("run_id", F.row_number().over(order).cast("int").alias("rank"), "category",
                      "f1", "support")


def confusion_matrix_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The confusion matrix with the class codes beside their names, which are null if the run lacks them."""
    conf = E.confusion(_final_valid(spark, data_dir), RUN)
    conf = conf.join(class_names(spark, data_dir, "label", "true_category"), ["run_id", "label"], "left")
    return conf.join(class_names(spark, data_dir, "prediction", "predicted_category"),
                     ["run_id", "prediction"], "left")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each (true, predicted) class pair on each run's final validation scores."""
    return confusion_matrix_codes(spark, data_dir).select("run_id", "true_category", "predicted_category", "n")


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and true class of every row of each run's last epoch, with names."""
    rows = E.last_epoch_rows(_scored(spark, data_dir))
    rows = rows.join(class_names(spark, data_dir, "label", "true_category"), ["run_id", "label"], "left")
    rows = rows.join(class_names(spark, data_dir, "prediction", "predicted_category"),
                     ["run_id", "prediction"], "left")
    return rows.select("run_id", "split", "article_id", "label", "prediction", "true_category",
                       "predicted_category")


def epoch_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy per run and epoch for train and valid, as the mean of batch means."""
    return E.epoch_losses(_scored(spark, data_dir))


def early_stopping(spark: SparkSession, data_dir: str, patience: int = 1) -> DataFrame:
    """Stop epoch, best epoch and best validation loss per run."""
    return E.early_stopping(epoch_losses(spark, data_dir), patience=patience)


def narrow_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored rows' narrow projection, persisted for jobs that aggregate it several times."""
    return E.narrow_scores(_scored(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Losses and validation accuracy per run and epoch, with the change in validation loss."""
    rows = narrow_scores(spark, data_dir)
    losses = E.epoch_losses(rows)
    acc = E.accuracy(rows.where(F.col("split") == "valid"), ["run_id", "epoch"]).select(
        "run_id", "epoch", F.col("accuracy").alias("val_accuracy"))
    j = losses.join(acc, ["run_id", "epoch"], "left")
    prev = F.lag("val_loss").over(Window.partitionBy("run_id").orderBy("epoch"))
    return j.select("run_id", "epoch", "train_loss", "val_loss", "val_accuracy",
                    (F.col("val_loss") - prev).alias("val_loss_change"))


def summarise_runs(rows: DataFrame, patience: int = 1) -> DataFrame:
    """Epochs, best epoch, and accuracy and macro metrics at it, for each run of scored rows."""
    stops = E.early_stopping(E.epoch_losses(rows), patience=patience)
    epochs = rows.groupBy("run_id").agg(F.max("epoch").cast("int").alias("epochs"))
    best = stops.join(epochs, "run_id").select("run_id", "epochs", "best_epoch")
    at_best = rows.join(bounded_broadcast(best.select("run_id", F.col("best_epoch").alias("epoch"))),
                        ["run_id", "epoch"])
    metrics = E.class_metrics(E.confusion(at_best, ["run_id", "split"]), ["run_id", "split"])
    macro = metrics.groupBy("run_id", "split").agg(
        (F.sum("tp") / F.sum("true_n")).alias("accuracy"), F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"), F.avg("f1").alias("f1"))
    out = best
    for split in ("train", "valid"):
        part = macro.where(F.col("split") == split).select(
            "run_id", *[F.col(m).alias(f"{split}_{m}") for m in ("accuracy", "precision", "recall",
                                                                  "f1")])
        out = out.join(part, "run_id", "left")
    return out


def run_summary(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """One row per run: epochs, best epoch, and train/valid accuracy and macro metrics.

    The summary is also appended to a tuning log store in long form (one row
    per run and key), replacing any earlier entry of the same run.
    """
    from headliner.session import work_path
    from headliner.sources.tuning_logs import summary_to_long, write_log_runs

    summary = summarise_runs(narrow_scores(spark, data_dir))
    path = log_path or work_path(spark, "run_summary_log")
    stored = write_log_runs(summary_to_long(summary, sweep="scored_runs"), path)
    return stored.groupBy("run_stamp").agg(F.count(F.lit(1)).alias("_k")).select(
        F.col("run_stamp").alias("run_id")).join(summary, "run_id")


def best_epoch_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class validation report at each run's best epoch and at its last epoch."""
    rows = narrow_scores(spark, data_dir)
    stops = E.early_stopping(E.epoch_losses(rows), patience=1)
    last = rows.groupBy("run_id").agg(F.max("epoch").cast("int").alias("last"))
    kinds = stops.join(last, "run_id").select(
        "run_id", F.explode(F.array(
            F.struct(F.lit("best").alias("kind"), F.col("best_epoch").alias("epoch")),
            F.struct(F.lit("last").alias("kind"), F.col("last").alias("epoch")))).alias("_k")
    ).select("run_id", "_k.kind", "_k.epoch")
    valid = rows.where(F.col("split") == "valid").join(bounded_broadcast(kinds), ["run_id", "epoch"])
    rep = _report(valid, class_names(spark, data_dir), ["run_id", "kind", "epoch"])
    return rep.select("run_id", "kind", F.col("epoch").cast("int"), "category", "precision",
                      "recall", "f1", "support")


def report_store(spark: SparkSession, data_dir: str, run_id: str | None = None,
                 path: str | None = None) -> DataFrame:
    """Save each run's final class report partitioned by run and read one run back.

    ``run_id`` defaults to the first run in code-point order.
    """
    from headliner.session import work_path
    from headliner.sources.stores import read_partition, write_partitioned

    rep = class_report(spark, data_dir).select("run_id", "category", "precision", "recall", "f1",
                                               "support")
    out = path or work_path(spark, "report_store")
    write_partitioned(rep, out, "run_id")
    name = run_id or tables(spark, data_dir).label_maps.agg(F.min("run_id")).first()[0]
    saved = read_partition(spark, out, REPORT_SCHEMA, "run_id", name)
    return saved.select("run_id", "category", "precision", "recall", "f1", "support")


REPORT_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
    T.StructField("support", T.LongType()),
    T.StructField("run_id", T.StringType()),
])


def assign_batches(spark: SparkSession, data_dir: str, size: int = 128) -> DataFrame:
    """Fixed-size batches of each run, epoch and split, rows ordered by article id."""
    rows = tables(spark, data_dir).epoch_scores.select(*E.SCORE_KEYS).distinct()
    out = batches_of(rows, GROUP, "article_id", size=size)
    return out.select("run_id", "epoch", "split", "article_id", "position", "batch")


_SCORED = """
scored AS (
  SELECT DISTINCT ON (run_id, epoch, split, article_id) run_id, epoch, split, batch_id, article_id,
         label, logits, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS prediction
  FROM epoch_scores WHERE logits IS NOT NULL),
last AS (SELECT run_id, max(epoch) AS last FROM scored GROUP BY run_id),
final_valid AS (SELECT s.* FROM scored s JOIN last l ON s.run_id = l.run_id AND s.epoch = l.last
                WHERE s.split = 'valid')
"""


def metrics_sql(source: str, group: str) -> str:
    return f"""
conf AS (SELECT {group}, label, prediction, count(*) AS n FROM {source} GROUP BY ALL),
sides AS (SELECT {group}, label AS cls, n AS t, 0 AS p,
                 CASE WHEN label = prediction THEN n ELSE 0 END AS tp FROM conf
          UNION ALL SELECT {group}, prediction, 0, n, 0 FROM conf),
cm AS (SELECT {group}, cls, sum(tp) AS tp, sum(t) AS true_n, sum(p) AS pred_n FROM sides GROUP BY ALL),
cm2 AS (SELECT *, CASE WHEN pred_n > 0 THEN tp / pred_n ELSE 0 END AS precision,
               CASE WHEN true_n > 0 THEN tp / true_n ELSE 0 END AS recall FROM cm),
metrics AS (SELECT *, CASE WHEN precision + recall > 0
                           THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
            FROM cm2)
"""


ARGMAX_LABEL_SQL = """
SELECT run_id, epoch, split, article_id, label,
       CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS prediction
FROM epoch_scores
"""

ACCURACY_SQL = f"""
WITH {_SCORED}
SELECT run_id, epoch, split, count(*) AS rows,
       CAST(sum(CASE WHEN label = prediction THEN 1 ELSE 0 END) AS BIGINT) AS correct,
       sum(CASE WHEN label = prediction THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM scored GROUP BY ALL
"""

WEIGHTED_F1_SQL = f"""
WITH {_SCORED}, {metrics_sql('scored', 'run_id, epoch, split')}
SELECT run_id, epoch, split, sum(f1 * true_n) / sum(true_n) AS weighted_f1 FROM metrics GROUP BY ALL
"""

CLASS_REPORT_SQL = f"""
WITH {_SCORED}, {metrics_sql('final_valid', 'run_id')}
SELECT m.run_id, CAST(m.cls AS INTEGER) AS label, lm.category, m.precision, m.recall, m.f1,
       CAST(m.true_n AS BIGINT) AS support
FROM metrics m LEFT JOIN label_maps lm ON m.run_id = lm.run_id AND m.cls = lm.label
"""

REPORT_AVERAGES_SQL = f"""
WITH {_SCORED}, {metrics_sql('final_valid', 'run_id')},
rep AS (SELECT m.*, lm.category FROM metrics m
        LEFT JOIN label_maps lm ON m.run_id = lm.run_id AND m.cls = lm.label)
SELECT run_id, category, precision, recall, f1, CAST(true_n AS BIGINT) AS support FROM rep
UNION ALL
SELECT run_id, 'accuracy', NULL, sum(tp) / sum(true_n), NULL, 0 FROM rep GROUP BY run_id
UNION ALL
SELECT run_id, 'macro avg', avg(precision), avg(recall), avg(f1), sum(true_n) FROM rep GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum(precision * true_n) / sum(true_n), sum(recall * true_n) / sum(true_n),
       sum(f1 * true_n) / sum(true_n), sum(true_n) FROM rep GROUP BY run_id
"""

WEAK_CLASSES_SQL = f"""
WITH {_SCORED}, {metrics_sql('final_valid', 'run_id')},
rep AS (SELECT m.run_id, lm.category, m.f1, CAST(m.true_n AS BIGINT) AS support FROM metrics m
        LEFT JOIN label_maps lm ON m.run_id = lm.run_id AND m.cls = lm.label WHERE m.f1 < 0.7)
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY f1, category) AS INTEGER) AS rank,
       category, f1, support
FROM rep
"""

CONFUSION_MATRIX_SQL = f"""
WITH {_SCORED}
SELECT f.run_id, t.category AS true_category, p.category AS predicted_category, count(*) AS n
FROM final_valid f
LEFT JOIN label_maps t ON f.run_id = t.run_id AND f.label = t.label
LEFT JOIN label_maps p ON f.run_id = p.run_id AND f.prediction = p.label
GROUP BY ALL
"""

PREDICTION_TABLE_SQL = f"""
WITH {_SCORED}
SELECT s.run_id, s.split, s.article_id, s.label, s.prediction, t.category AS true_category,
       p.category AS predicted_category
FROM scored s JOIN last l ON s.run_id = l.run_id AND s.epoch = l.last
LEFT JOIN label_maps t ON s.run_id = t.run_id AND s.label = t.label
LEFT JOIN label_maps p ON s.run_id = p.run_id AND s.prediction = p.label
"""

_LOSSES = """
row_loss AS (
  SELECT run_id, epoch, split, batch_id,
         list_max(logits) + ln(list_sum(list_transform(logits, lambda v: exp(v - list_max(logits)))))
           - logits[label + 1] AS loss
  FROM scored),
batch AS (SELECT run_id, epoch, split, batch_id, avg(loss) AS bl FROM row_loss GROUP BY ALL),
losses AS (SELECT run_id, epoch, avg(CASE WHEN split = 'train' THEN bl END) AS train_loss,
                  avg(CASE WHEN split = 'valid' THEN bl END) AS val_loss
           FROM batch GROUP BY ALL)
"""

EPOCH_LOSSES_SQL = f"""
WITH {_SCORED}, {_LOSSES}
SELECT run_id, epoch, train_loss, val_loss FROM losses
"""

_STOPPING = """
pos AS (SELECT run_id, epoch, val_loss, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS p,
               min(val_loss) OVER (PARTITION BY run_id ORDER BY epoch
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best
        FROM losses),
imp AS (SELECT *, (prev_best IS NULL OR val_loss < prev_best) AS improved FROM pos),
since AS (SELECT *, p - max(CASE WHEN improved THEN p END) OVER (PARTITION BY run_id ORDER BY epoch
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS since FROM imp),
stop AS (SELECT run_id, min(CASE WHEN since = 1 THEN epoch END) AS stop_epoch, max(epoch) AS max_epoch
         FROM since GROUP BY run_id),
best AS (SELECT s.run_id, CAST(coalesce(st.stop_epoch, st.max_epoch) AS INTEGER) AS last_epoch,
                CAST(arg_max(s.epoch, s.p) AS INTEGER) AS best_epoch, arg_max(s.val_loss, s.p) AS best_val_loss,
                st.stop_epoch IS NOT NULL AS stopped_early
         FROM since s JOIN stop st ON s.run_id = st.run_id
         WHERE s.improved AND s.epoch <= coalesce(st.stop_epoch, st.max_epoch)
         GROUP BY s.run_id, st.stop_epoch, st.max_epoch)
"""

EARLY_STOPPING_SQL = f"""
WITH {_SCORED}, {_LOSSES}, {_STOPPING}
SELECT run_id, last_epoch, best_epoch, best_val_loss, stopped_early FROM best
"""

LEARNING_CURVES_SQL = f"""
WITH {_SCORED}, {_LOSSES},
acc AS (SELECT run_id, epoch, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS val_accuracy
        FROM scored WHERE split = 'valid' GROUP BY ALL)
SELECT l.run_id, l.epoch, l.train_loss, l.val_loss, a.val_accuracy,
       l.val_loss - lag(l.val_loss) OVER (PARTITION BY l.run_id ORDER BY l.epoch) AS val_loss_change
FROM losses l LEFT JOIN acc a ON l.run_id = a.run_id AND l.epoch = a.epoch
"""

RUN_SUMMARY_SQL = f"""
WITH {_SCORED}, {_LOSSES}, {_STOPPING},
ep AS (SELECT run_id, CAST(max(epoch) AS INTEGER) AS epochs FROM scored GROUP BY run_id),
at_best AS (SELECT s.* FROM scored s JOIN best b ON s.run_id = b.run_id AND s.epoch = b.best_epoch),
{metrics_sql('at_best', 'run_id, split')},
macro AS (SELECT run_id, split, sum(tp) / sum(true_n) AS accuracy, avg(precision) AS precision,
                 avg(recall) AS recall, avg(f1) AS f1 FROM metrics GROUP BY ALL)
SELECT b.run_id, ep.epochs, b.best_epoch,
       t.accuracy, t.precision, t.recall, t.f1, v.accuracy, v.precision, v.recall, v.f1
FROM best b JOIN ep ON b.run_id = ep.run_id
LEFT JOIN macro t ON t.run_id = b.run_id AND t.split = 'train'
LEFT JOIN macro v ON v.run_id = b.run_id AND v.split = 'valid'
"""

BEST_EPOCH_CLASS_REPORT_SQL = f"""
WITH {_SCORED}, {_LOSSES}, {_STOPPING},
kinds AS (SELECT run_id, 'best' AS kind, best_epoch AS epoch FROM best
          UNION ALL SELECT run_id, 'last', CAST(last AS INTEGER) FROM last),
v AS (SELECT s.*, k.kind FROM scored s JOIN kinds k ON s.run_id = k.run_id AND s.epoch = k.epoch
      WHERE s.split = 'valid'),
{metrics_sql('v', 'run_id, kind, epoch')}
SELECT m.run_id, m.kind, CAST(m.epoch AS INTEGER) AS epoch, lm.category, m.precision, m.recall, m.f1,
       CAST(m.true_n AS BIGINT) AS support
FROM metrics m LEFT JOIN label_maps lm ON m.run_id = lm.run_id AND m.cls = lm.label
"""

ASSIGN_BATCHES_SQL = """
WITH r AS (SELECT DISTINCT run_id, epoch, split, article_id FROM epoch_scores)
SELECT run_id, epoch, split, article_id,
       row_number() OVER (PARTITION BY run_id, epoch, split ORDER BY article_id) - 1 AS position,
       (row_number() OVER (PARTITION BY run_id, epoch, split ORDER BY article_id) - 1) // 128 AS batch
FROM r
"""

REPORT_STORE_SQL = f"""
WITH {_SCORED}, {metrics_sql('final_valid', 'run_id')}
SELECT m.run_id, lm.category, m.precision, m.recall, m.f1, CAST(m.true_n AS BIGINT) AS support
FROM metrics m LEFT JOIN label_maps lm ON m.run_id = lm.run_id AND m.cls = lm.label
WHERE m.run_id = (SELECT min(run_id) FROM label_maps)
"""
