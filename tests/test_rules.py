"""Worked cases for the exact rules: words, terms, n-grams, padding, ranks, splits, stopping."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from headliner.functions.text import argmax, ngrams, terms, word_count, words
from headliner.operators import evaluation as E
from headliner.operators import sampling as S
from headliner.operators import sequences as SQ
from headliner.operators.ranking import exact_rank, random_bucket
from headliner.functions.rng import uniform

ODD_TEXTS = ["", " ", "a  b", "tab\there", "nbsp split", "line\nbreak\r\nend",
             "café naïve", " em space", "x\x1cy", "trailing ", None]


def test_words_follow_python_split(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS], "t string")
    rows = df.select("t", words("t").alias("w"), word_count("t").alias("n")).collect()
    for r in rows:
        if r.t is None:
            assert r.w is None and r.n is None
        else:
            assert r.w == r.t.split() and r.n == len(r.t.split())


def test_terms_drop_short_tokens_and_stop_words(spark):
    df = spark.createDataFrame([("The café's X-ray, of 2 cats_and dogs",), (None,)], "t string")
    got = [r[0] for r in df.select(terms("t")).collect()]
    assert got == [["café", "ray", "cats_and", "dogs"], []]


def test_ngrams_bridge_removed_words(spark):
    df = spark.createDataFrame([(["aa", "bb", "cc"],), ([],), (["zz"],)], "t array<string>")
    got = [r[0] for r in df.select(ngrams("t", 1, 3)).collect()]
    assert got == [["aa", "bb", "cc", "aa bb", "bb cc", "aa bb cc"], [], ["zz"]]


def test_pad_and_mask_worked_case(spark):
    df = spark.createDataFrame([([7],), ([],), (None,), ([5, 6, 7, 8, 9],)], "ids array<int>")
    ids, mask = SQ.pad_and_mask("ids", 5, start=1, end=2, pad=0)
    got = [tuple(r) for r in df.select(ids, mask).collect()]
    assert got == [([1, 7, 2, 0, 0], [1, 1, 1, 0, 0]), ([1, 2, 0, 0, 0], [1, 1, 0, 0, 0]),
                   ([1, 2, 0, 0, 0], [1, 1, 0, 0, 0]), ([1, 5, 6, 7, 2], [1, 1, 1, 1, 1])]


def test_argmax_first_wins_ties(spark):
    df = spark.createDataFrame([([1.0, 3.0, 3.0],), ([0.0, 0.0],), (None,)], "s array<double>")
    assert [r[0] for r in df.select(argmax("s")).collect()] == [1, 0, None]


def test_split_sizes_follow_the_holdout_rule():
    assert S.holdout_sizes(1000, 0.7) == (699, 150, 151)
    assert S.holdout_sizes(10, 0.8) == (8, 1, 1)


def test_stratified_split_is_exact_and_partition_free(spark):
    rows = [(i, "big" if i % 10 < 7 else ("mid" if i % 10 < 9 else "one")) for i in range(200)]
    rows.append((10_000, "single"))
    df = spark.createDataFrame(rows, "k long, c string")
    a = S.stratified_split(df, "c", "k", 0.7, seed=7).select("k", "split")
    b = S.stratified_split(df.repartition(13), "c", "k", 0.7, seed=7).select("k", "split")
    assert sorted(a.collect()) == sorted(b.collect())
    sizes = {r.split: r[1] for r in a.groupBy("split").count().collect()}
    train, valid, test = S.holdout_sizes(201, 0.7)
    assert (sizes["train"], sizes["valid"], sizes["test"]) == (train, valid, test)


def test_exact_rank_matches_a_single_window(spark):
    df = spark.range(3000).select(F.col("id").alias("k"), (F.col("id") % 3).alias("g"))
    df = df.withColumn("u", uniform(1, "t", "k"))
    got = exact_rank(df.repartition(7), ["g"], ["u", "k"], random_bucket(F.col("u"), 16))
    from pyspark.sql import Window
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("u", "k")) - 1)
    assert sorted(got.select("k", "rank").collect()) == sorted(want.select("k", "rank").collect())


def test_sample_sizes_round_half_to_even(spark):
    rows = [(i, "a") for i in range(5)] + [(100 + i, "b") for i in range(15)]
    df = spark.createDataFrame(rows, "k long, c string")
    got = {r.c: r[1] for r in S.sample_per_class(df, "c", "k", 0.5).groupBy("c").count().collect()}
    assert got == {"a": 2, "b": 8}


def test_resample_draws_every_row_count(spark):
    df = spark.range(500).select(F.col("id").alias("k"),
                                 F.when(F.col("id") < 450, "a").otherwise("b").alias("c"))
    draws = S.weighted_resample(df, "c", "k", balance=1.0, seed=3, epoch=1)
    assert draws.count() == 500
    share_b = draws.where("c = 'b'").count() / 500
    assert 0.4 < share_b < 0.6
    again = S.weighted_resample(df.repartition(5), "c", "k", balance=1.0, seed=3, epoch=1)
    assert sorted(draws.select("draw", "k").collect()) == sorted(again.select("draw", "k").collect())
    other = S.weighted_resample(df, "c", "k", balance=1.0, seed=3, epoch=2)
    assert sorted(draws.select("draw", "k").collect()) != sorted(other.select("draw", "k").collect())


def test_batches_keep_a_short_last_one(spark):
    df = spark.range(10).select(F.lit("r").alias("g"), (F.col("id") * 7919).alias("o"))
    got = S.assign_batches(df, ["g"], "o", size=4).groupBy("batch").count().orderBy("batch")
    assert [r[1] for r in got.collect()] == [4, 4, 2]


def test_early_stopping_counts_only_strict_improvement(spark):
    losses = spark.createDataFrame(
        [("a", 1, 1.0), ("a", 2, 1.0), ("a", 3, 0.5), ("a", 4, 0.1),
         ("b", 1, 2.0), ("b", 2, 1.0), ("b", 3, 1.5), ("b", 4, 1.6), ("b", 5, 0.1)],
        "run_id string, epoch int, val_loss double")
    one = {r.run_id: r for r in E.early_stopping(losses, patience=1).collect()}
    assert (one["a"].last_epoch, one["a"].best_epoch) == (2, 1)
    assert (one["b"].last_epoch, one["b"].best_epoch) == (3, 2)
    zero = {r.run_id: r for r in E.early_stopping(losses, patience=0).collect()}
    assert zero["a"].last_epoch == 1 and zero["b"].last_epoch == 1
    many = {r.run_id: r for r in E.early_stopping(losses, patience=9).collect()}
    assert (many["b"].last_epoch, many["b"].best_epoch) == (5, 5)
    assert not many["b"].stopped_early


def test_class_report_rules(spark):
    rows = spark.createDataFrame([("r", 0, 0), ("r", 0, 1), ("r", 1, 1), ("r", 2, 1)],
                                 "g string, label int, prediction int")
    rep = {r.label: r for r in E.class_metrics(E.confusion(rows, ["g"]), ["g"]).collect()}
    assert rep[0].precision == 1.0 and rep[0].recall == 0.5
    assert math.isclose(rep[1].precision, 1 / 3) and rep[1].recall == 1.0
    assert rep[2].precision == 0.0 and rep[2].recall == 0.0 and rep[2].f1 == 0.0
    swapped = {r.label: r for r in E.class_metrics(E.confusion(rows, ["g"]), ["g"],
                                                   swap_roles=True).collect()}
    assert swapped[0].precision == rep[0].recall and swapped[0].recall == rep[0].precision
    assert swapped[0].f1 == rep[0].f1


def test_row_losses_are_stable_log_sum_exp(spark):
    df = spark.createDataFrame([([1000.0, 0.0], 0), ([0.0, 0.0], 1)], "logits array<double>, label int")
    got = [r.loss for r in E.row_losses(df).collect()]
    assert math.isclose(got[0], 0.0, abs_tol=1e-12) and math.isclose(got[1], math.log(2.0))
