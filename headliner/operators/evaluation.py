"""Evaluation of scored rows: predictions, confusion counts, class reports, losses, stopping.

Scored rows are reduced to a confusion table (one row per group, true class and
predicted class) with map-side partial counts; every metric is then computed
on that table, whose size is groups x classes^2 regardless of the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headliner.functions.text import argmax
from headliner.operators.ranking import bounded_broadcast

SCORE_KEYS = ["run_id", "epoch", "split", "article_id"]


def with_prediction(scores: DataFrame, logits: str = "logits", out: str = "prediction") -> DataFrame:
    """Add the first position of the largest logit (null for null logits)."""
    return scores.withColumn(out, argmax(logits))


def scored_rows(scores: DataFrame, keys: Sequence[str] = SCORE_KEYS) -> DataFrame:
    """One row per scored key (retried writes are copies), null logits dropped, with prediction."""
    rows = scores.dropDuplicates(list(keys)).where(F.col("logits").isNotNull())
    return with_prediction(rows)


def last_epoch_rows(rows: DataFrame, run_col: str = "run_id") -> DataFrame:
    """Rows of each run's highest epoch."""
    last = rows.groupBy(run_col).agg(F.max("epoch").alias("_last"))
    j = rows.join(bounded_broadcast(last), run_col)
    return j.where(F.col("epoch") == F.col("_last")).drop("_last")


def confusion(rows: DataFrame, group_cols: Sequence[str], truth: str = "label",
              pred: str = "prediction") -> DataFrame:
    """(group..., label, prediction, n)."""
    return rows.groupBy(*group_cols, F.col(truth).alias("label"),
                        F.col(pred).alias("prediction")).agg(F.count(F.lit(1)).alias("n"))


def class_metrics(conf: DataFrame, group_cols: Sequence[str], swap_roles: bool = False) -> DataFrame:
    """Per group and class: tp, true count, predicted count, precision, recall, f1, support.

    Classes are those seen as a label or a prediction. Each ratio is 0 when its
    denominator is 0. With ``swap_roles`` predictions are taken as the truth.
    """
    truth, pred = ("prediction", "label") if swap_roles else ("label", "prediction")
    sides = F.explode(F.array(
        F.struct(F.col(truth).alias("cls"), F.col("n").alias("t"), F.lit(0).cast("bigint").alias("p"),
                 F.when(F.col(truth) == F.col(pred), F.col("n")).otherwise(F.lit(0)).cast("bigint")
                 .alias("tp")),
        F.struct(F.col(pred).alias("cls"), F.lit(0).cast("bigint").alias("t"), F.col("n").alias("p"),
                 F.lit(0).cast("bigint").alias("tp")),
    )).alias("_s")
    per = conf.select(*group_cols, sides).select(*group_cols, "_s.*")
    per = per.groupBy(*group_cols, F.col("cls").alias("label")).agg(
        F.sum("tp").alias("tp"), F.sum("t").alias("true_n"), F.sum("p").alias("pred_n"))
    precision = F.when(F.col("pred_n") > 0, F.col("tp") / F.col("pred_n")).otherwise(F.lit(0.0))
    recall = F.when(F.col("true_n") > 0, F.col("tp") / F.col("true_n")).otherwise(F.lit(0.0))
    per = per.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                F.lit(2.0) * F.col("precision") * F.col("recall") /
                (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0))
    return per.withColumn("f1", f1).withColumn("support", F.col("true_n").cast("bigint"))


def accuracy(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """rows, correct and accuracy per group."""
    return rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("label") == F.col("prediction")).cast("bigint")).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("rows"))


def weighted_f1(metrics: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """F1 averaged over classes, weighted by true class size."""
    return metrics.groupBy(*group_cols).agg(
        (F.sum(F.col("f1") * F.col("true_n")) / F.sum("true_n")).alias("weighted_f1"))


def report_averages(report: DataFrame, group_cols: Sequence[str],
                    name_col: str = "category") -> DataFrame:
    """Class rows plus 'accuracy', 'macro avg' and 'weighted avg' rows per group.

    ``report`` has one row per group and class with precision, recall, f1,
    support (true count) and tp. The accuracy row holds the accuracy under recall,
    nulls in precision and f1, and support 0.
    """
    g = report.groupBy(*group_cols).agg(
        F.sum("tp").alias("_tp"), F.sum("support").alias("_rows"),
        F.avg("precision").alias("_mp"), F.avg("recall").alias("_mr"), F.avg("f1").alias("_mf"),
        F.sum(F.col("precision") * F.col("support")).alias("_wp"),
        F.sum(F.col("recall") * F.col("support")).alias("_wr"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf"),
    )
    rows = F.col("_rows")

    def wavg(c: str) -> Column:
        return F.when(rows > 0, F.col(c) / rows).otherwise(F.lit(0.0))

    acc = g.select(*group_cols, F.lit("accuracy").alias(name_col),
                   F.lit(None).cast("double").alias("precision"),
                   F.when(rows > 0, F.col("_tp") / rows).alias("recall"),
                   F.lit(None).cast("double").alias("f1"), F.lit(0).cast("bigint").alias("support"))
    macro = g.select(*group_cols, F.lit("macro avg").alias(name_col), F.col("_mp").alias("precision"),
                     F.col("_mr").alias("recall"), F.col("_mf").alias("f1"),
                     rows.cast("bigint").alias("support"))
    weighted = g.select(*group_cols, F.lit("weighted avg").alias(name_col),
                        wavg("_wp").alias("precision"), wavg("_wr").alias("recall"),
                        wavg("_wf").alias("f1"), rows.cast("bigint").alias("support"))
    base = report.select(*group_cols, name_col, "precision", "recall", "f1",
                         F.col("support").cast("bigint"))
    return base.unionByName(acc).unionByName(macro).unionByName(weighted)


def row_losses(rows: DataFrame, logits: str = "logits", label: str = "label") -> DataFrame:
    """Cross-entropy of each row: log-sum-exp of the logits minus the true logit."""
    x = F.col(logits)
    top = F.array_max(x)
    lse = top + F.log(F.aggregate(x, F.lit(0.0), lambda acc, v: acc + F.exp(v - top)))
    true_logit = F.try_element_at(x, (F.col(label) + 1).cast("int"))
    return rows.withColumn("loss", lse - true_logit)


def narrow_scores(rows: DataFrame) -> DataFrame:
    """Scored rows without their logits: keys, batch, label, prediction and the row's loss.

    Jobs that aggregate the same scores several times persist this projection
    once instead of re-reading and re-de-duplicating the wide score rows.
    """
    return row_losses(rows).select(*SCORE_KEYS, "batch_id", "label", "prediction", "loss")


def epoch_losses(rows: DataFrame, run_col: str = "run_id") -> DataFrame:
    """train_loss and val_loss per run and epoch, each the mean of batch means.

    ``rows`` carry ``logits``, or an already computed ``loss`` per row.
    """
    with_loss = rows if "loss" in rows.columns else row_losses(rows)
    batches = with_loss.groupBy(run_col, "epoch", "split", "batch_id").agg(
        F.avg("loss").alias("_batch_loss"))
    return batches.groupBy(run_col, "epoch").agg(
        F.avg(F.when(F.col("split") == "train", F.col("_batch_loss"))).alias("train_loss"),
        F.avg(F.when(F.col("split") == "valid", F.col("_batch_loss"))).alias("val_loss"),
    )


def early_stopping(losses: DataFrame, patience: int = 1, run_col: str = "run_id",
                   loss_col: str = "val_loss") -> DataFrame:
    """Per run: stop epoch, best epoch and its loss, and whether training stopped early.

    Only a loss strictly below every earlier one improves (the first epoch always
    does). ``since`` counts epochs after the last improvement; training stops at
    the first epoch where it equals ``patience``. Epochs after the stop never count.
    """
    order = Window.partitionBy(run_col).orderBy("epoch")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    d = losses.select(run_col, "epoch", F.col(loss_col).alias("_loss"))
    d = d.withColumn("_pos", F.row_number().over(order))
    d = d.withColumn("_prev_best", F.min("_loss").over(before))
    d = d.withColumn("_improved", F.col("_prev_best").isNull() | (F.col("_loss") < F.col("_prev_best")))
    d = d.withColumn("_last_imp", F.max(F.when(F.col("_improved"), F.col("_pos"))).over(upto))
    d = d.withColumn("_since", F.col("_pos") - F.col("_last_imp"))
    per_run = d.groupBy(run_col).agg(
        F.min(F.when(F.col("_since") == F.lit(int(patience)), F.col("epoch"))).alias("_stop"),
        F.max("epoch").alias("_max_epoch"))
    per_run = per_run.select(run_col, F.coalesce("_stop", "_max_epoch").cast("int").alias("last_epoch"),
                             F.col("_stop").isNotNull().alias("stopped_early"))
    j = d.join(per_run, run_col).where(F.col("epoch") <= F.col("last_epoch"))
    best = j.where(F.col("_improved")).groupBy(run_col, "last_epoch", "stopped_early").agg(
        F.max_by(F.struct(F.col("epoch").cast("int").alias("best_epoch"),
                          F.col("_loss").alias("best_val_loss")), F.col("_pos")).alias("_b"))
    return best.select(run_col, "last_epoch", "_b.best_epoch", "_b.best_val_loss", "stopped_early")
