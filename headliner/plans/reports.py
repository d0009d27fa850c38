"""All evaluation reports of every training run, saved so that a run is replaced as a whole.

The store has one partition for each run. It holds the run's reports in long form (report, item,
measure, value), so saving a run again swaps all of its reports at once and leaves other runs alone,
also when the new save has fewer reports than the old one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headliner.operators import evaluation as E
from headliner.plans import evaluation as P
from headliner.session import work_path
from headliner.sources import stores

#: Names of the results tables by split, and of the class reports.
RESULTS = {"train": "train_results", "valid": "val_results"}
CLASS_REPORTS = {"train": "train_class_report", "valid": "valid_class_report"}
CELLS = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("measure", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("run_id", T.StringType()),
])
SUMMARY = ["epochs", "best_epoch", *[f"{split}_{m}" for split in ("train", "valid")
                                     for m in ("accuracy", "precision", "recall", "f1")]]


def report_cells(table: DataFrame, report: Column, item: Column, measures: list[str]) -> DataFrame:
    """One row for each cell of a report table, null cells included."""
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                      for m in measures])
    return table.select("run_id", report.alias("report"), item.cast("string").alias("item"),
                        F.inline(cells))


def _by_split(names: dict[str, str]) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), F.col("split"))


def run_reports(scores: DataFrame, names: DataFrame, detailed: bool = True) -> DataFrame:
    """The reports of all runs in ``scores`` in long form; only the summaries unless ``detailed``.

    ``names`` has ``run_id, label, category``. A class without a name is listed by its code, and a
    split without scored rows has no class report and no results.
    """
    cells = report_cells(P.summarise_runs(scores), F.lit("summary"), F.lit("run"), SUMMARY)
    if not detailed:
        return cells
    last = E.last_epoch_rows(scores)
    group = ["run_id", "split"]
    metrics = E.class_metrics(E.confusion(last, group), group).join(names, ["run_id", "label"], "left")
    named = metrics.withColumn("category", F.coalesce("category", F.col("label").cast("string")))
    return cells.unionByName(report_cells(
        E.report_averages(named, group), _by_split(CLASS_REPORTS), F.col("category"),
        ["precision", "recall", "f1", "support"])).unionByName(report_cells(
            E.epoch_losses(scores), F.lit("losses_per_epoch"), F.col("epoch"), ["train_loss", "val_loss"])
    ).unionByName(report_cells(last, _by_split(RESULTS), F.col("article_id"), ["label", "prediction"]))


def read_reports(spark: SparkSession, path: str, run_id: str | None = None, report: str | None = None
                 ) -> DataFrame:
    """Saved reports; a run is found by its partition, a report by the statistics of the files."""
    rows = stores.read_partition(spark, path, CELLS, "run_id", run_id)
    return rows if report is None else rows.where(F.col("report") == report)


def save_run_reports(spark: SparkSession, data_dir: str, detailed: bool = True, path: str | None = None
                     ) -> DataFrame:
    """Save every run's summary, class reports, losses and results, and read the store back."""
    scores, names = P.narrow_scores(spark, data_dir), P.class_names(spark, data_dir)
    path = path or work_path(spark, "run_reports")
    stores.write_partitioned(run_reports(scores, names, detailed).sortWithinPartitions("run_id", "report"),
                             path, "run_id")
    scores.unpersist()
    return read_reports(spark, path).select("run_id", "report", "item", "measure", "value")


# Reference statement: each report from the statement of its own job, one row for each cell.
SAVE_RUN_REPORTS_SQL = f"""
WITH summary(run_id, {', '.join(SUMMARY)}) AS ({P.RUN_SUMMARY_SQL}),
losses AS ({P.EPOCH_LOSSES_SQL}),
results AS ({P.PREDICTION_TABLE_SQL}),
{P.metrics_sql('results', 'run_id, split')},
rep AS (SELECT m.*, coalesce(lm.category, CAST(m.cls AS VARCHAR)) AS category FROM metrics m
        LEFT JOIN label_maps lm ON m.run_id = lm.run_id AND m.cls = lm.label),
classes AS (
  SELECT run_id, split, category, precision, recall, f1, true_n AS support FROM rep
  UNION ALL
  SELECT run_id, split, 'accuracy', NULL, sum(tp) / sum(true_n), NULL, 0 FROM rep GROUP BY ALL
  UNION ALL
  SELECT run_id, split, 'macro avg', avg(precision), avg(recall), avg(f1), sum(true_n) FROM rep GROUP BY ALL
  UNION ALL
  SELECT run_id, split, 'weighted avg', sum(precision * true_n) / sum(true_n),
         sum(recall * true_n) / sum(true_n), sum(f1 * true_n) / sum(true_n), sum(true_n) FROM rep GROUP BY ALL)
SELECT run_id, 'summary' AS report, 'run' AS item, unnest({SUMMARY}) AS measure,
       unnest([CAST(x AS DOUBLE) FOR x IN [{', '.join(SUMMARY)}]]) AS value FROM summary
UNION ALL
SELECT run_id, split || '_class_report', category, unnest(['precision', 'recall', 'f1', 'support']),
       unnest([CAST(x AS DOUBLE) FOR x IN [precision, recall, f1, support]]) FROM classes
UNION ALL
SELECT run_id, 'losses_per_epoch', CAST(epoch AS VARCHAR), unnest(['train_loss', 'val_loss']),
       unnest([train_loss, val_loss]) FROM losses
UNION ALL
SELECT run_id, CASE split WHEN 'train' THEN 'train_results' ELSE 'val_results' END,
       CAST(article_id AS VARCHAR), unnest(['label', 'prediction']),
       unnest([CAST(label AS DOUBLE), CAST(prediction AS DOUBLE)]) FROM results
"""
