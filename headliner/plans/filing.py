"""How far a model's predictions can be relied on: filing without an editor, and classes to merge."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headliner.operators import evaluation as E
from headliner.operators.ranking import bounded_broadcast
from headliner.plans.common import tables
from headliner.plans.evaluation import _LOSSES, _SCORED, _STOPPING, confusion_matrix_codes
from headliner.session import work_path


def filing_thresholds(spark: SparkSession, data_dir: str, min_precision: float = 0.9) -> DataFrame:
    """For each class the lowest confidence from which enough of a run's predictions are right.

    Judged on the validation rows of each run's best epoch. Predictions of equal confidence are filed
    together. A class without such a confidence has no threshold and files nothing.
    """
    t = tables(spark, data_dir)
    top = F.array_max("logits")
    share = 1 / F.aggregate("logits", F.lit(0.0), lambda total, x: total + F.exp(x - top))
    path = work_path(spark, "confidences")
    E.row_losses(E.scored_rows(t.epoch_scores)).select(
        *E.SCORE_KEYS, "batch_id", "label", "prediction", "loss", F.round(share, 6).alias("confidence")) \
        .write.parquet(path)
    rows = spark.read.parquet(path)
    best = E.early_stopping(E.epoch_losses(rows)).select("run_id", F.col("best_epoch").alias("epoch"))
    # Confidences have six places, so a class has at most a million different ones.
    levels = rows.where("split = 'valid'").join(bounded_broadcast(best), ["run_id", "epoch"]) \
        .groupBy("run_id", F.col("prediction").alias("label"), "confidence") \
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == F.col("prediction")).alias("right"))
    above = Window.partitionBy("run_id", "label").orderBy(F.desc("confidence"))
    levels = levels.withColumns({"filed": F.sum("n").over(above), "correct": F.sum("right").over(above)})
    enough = F.col("correct") >= F.col("filed") * F.lit(Decimal(str(min_precision)))
    found = levels.groupBy("run_id", "label").agg(
        F.sum("n").alias("predictions"),
        F.min(F.when(enough, F.struct("confidence", "filed", "correct"))).alias("best"))
    none = F.lit(0).cast("long")
    return t.label_maps.select("run_id", "label", "category").join(found, ["run_id", "label"], "left").select(
        "run_id", "label", "category", F.coalesce("predictions", none).alias("predictions"),
        F.col("best.confidence").alias("threshold"), F.coalesce("best.filed", none).alias("filed"),
        F.coalesce("best.correct", none).alias("correct"))


FILING_THRESHOLDS_SQL = f"""
WITH {_SCORED}, {_LOSSES}, {_STOPPING},
v AS (SELECT s.run_id, s.label, s.prediction,
             round(1 / list_sum(list_transform(logits, lambda x: exp(x - list_max(logits)))), 6) AS confidence
      FROM scored s JOIN best b ON s.run_id = b.run_id AND s.epoch = b.best_epoch WHERE s.split = 'valid'),
levels AS (SELECT a.run_id, a.prediction, a.confidence, count(*) AS filed, count_if(b.label = b.prediction) AS correct
           FROM (SELECT DISTINCT run_id, prediction, confidence FROM v) a
           JOIN v b ON a.run_id = b.run_id AND a.prediction = b.prediction AND b.confidence >= a.confidence
           GROUP BY ALL),
least AS (SELECT run_id, prediction, max(filed) AS n,
                 min(CASE WHEN 10 * correct >= 9 * filed THEN confidence END) AS threshold FROM levels GROUP BY ALL)
SELECT m.run_id, m.label, m.category, coalesce(t.n, 0), t.threshold, coalesce(l.filed, 0), coalesce(l.correct, 0)
FROM label_maps m LEFT JOIN least t ON m.run_id = t.run_id AND m.label = t.prediction
LEFT JOIN levels l ON l.run_id = t.run_id AND l.prediction = t.prediction AND l.confidence = t.threshold
"""


def merge_steps(counts: pd.DataFrame) -> pd.DataFrame:
    """The merges of one run, from its counts of (true_group, predicted_group, n)."""
    rows, wrong = Counter(), Counter()
    for truth, predicted, n in zip(counts["true_group"], counts["predicted_group"], counts["n"]):
        rows[truth] += int(n)
        rows[predicted] += 0
        if truth != predicted:
            wrong[min(truth, predicted), max(truth, predicted)] += int(n)
    total, steps = sum(rows.values()), []
    while wrong:
        a, b = pair = min(wrong, key=lambda p: (-Fraction(wrong[p], rows[p[0]] + rows[p[1]]), p))
        confusion = wrong.pop(pair) / (rows[a] + rows[b])
        rows[a] += rows.pop(b)
        for old in [p for p in wrong if b in p]:
            other = old[0] if old[1] == b else old[1]
            wrong[min(a, other), max(a, other)] += wrong.pop(old)
        steps.append((counts["run_id"].iloc[0], len(steps) + 1, a, b, confusion, len(rows),
                      (total - sum(wrong.values())) / total))
    return pd.DataFrame(steps, columns=["run_id", "step", "group_a", "group_b", "confusion", "groups_left", "accuracy"])


def merge_confused_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """In what order to merge the classes that each run confuses most, and the accuracy that each merge gives.

    Confusion is the share of two groups' rows that were predicted as the other group. One task holds
    the confusion counts of a run, which are as many as pairs of classes at most.
    """
    counts = confusion_matrix_codes(spark, data_dir).select(
        "run_id", F.coalesce("true_category", F.col("label").cast("string")).alias("true_group"),
        F.coalesce("predicted_category", F.col("prediction").cast("string")).alias("predicted_group"), "n")
    return counts.groupBy("run_id").applyInPandas(merge_steps, (
        "run_id string, step int, group_a string, group_b string, confusion double, groups_left int, accuracy double"))
