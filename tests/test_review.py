"""Classifiers that judge records they never saw, against a plain naive Bayes and planted mistakes."""

from __future__ import annotations

import collections
import math
import random

import pytest
from pyspark.sql import functions as F

from headliner.functions.text import STOP_WORDS
from headliner.operators import bayes as B
from headliner.plans import review as R
from headliner.sources.tables import ARTICLES_SCHEMA

WORDS = {"SPORT": "goal match team coach stadium league".split(), "FOOD": "recipe oven soup bread dinner spice".split(),
         "LAW": "court judge trial lawyer appeal verdict".split()}


def _invented(rng: random.Random, category: str) -> str:
    return " ".join(rng.choice(WORDS[category] + ["today", "the", "people"]) for _ in range(12))


def test_probabilities_equal_a_plain_naive_bayes(spark):
    rng = random.Random(3)
    rows = [(i, i % 3, rng.randrange(2), _invented(rng, rng.choice(list(WORDS)))) for i in range(90)]
    rows += [(100, 0, 0, None), (101, 1, 1, "unheard words"), (102, 2, 0, "")]
    records = spark.createDataFrame(rows, "id long, part int, label int, text string").repartition(4)
    parts = {0: [1, 2], 1: [0], 2: []}
    weights, priors = B.fit_bayes(records, parts, 3, min_df=2, max_features=10)
    found = {r.id: r.probabilities for r in B.class_probabilities(
        records.withColumn("model", F.col("part")), "id", weights, priors, 3).collect()}
    sets = {i: {t for t in (text or "").split() if t not in STOP_WORDS} for i, _, _, text in rows}
    for i, model, _, _ in rows:
        learnt = [(label, sets[j]) for j, part, label, _ in rows if part in parts[model]]
        df = collections.Counter(t for _, terms in learnt for t in terms)
        kept = sorted((t for t in df if df[t] >= 2), key=lambda t: (-df[t], t))[:10]
        scores = []
        for c in range(3):
            n = collections.Counter(t for label, terms in learnt if label == c for t in terms if t in kept)
            size = sum(label == c for label, _ in learnt)
            scores.append(math.log(size / len(learnt)) + sum(
                math.log((n[t] + 0.1) / (sum(n.values()) + 0.1 * len(kept))) for t in sets[i] if t in kept)
                if size else -math.inf)
        total = sum(map(math.exp, scores))
        assert found[i] == pytest.approx([math.exp(s) / total if total else 0 for s in scores], abs=1e-4)


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Invented articles of 2018 to 2021, ten of them deliberately filed under a wrong category."""
    rng, folder, rows = random.Random(8), str(tmp_path_factory.mktemp("review")), []
    for i in range(400):
        category = rng.choice(list(WORDS))
        filed = rng.choice([c for c in WORDS if c != category]) if i < 10 else category
        rows.append((i, f"link {i // 2}", _invented(rng, category), "", filed, None, f"{2018 + i % 4}-01-0{1 + i % 9}"))
    rows += [rows[5], rows[50], (900, "link 3", None, "x", "SPORT", None, None)]
    articles = spark.createDataFrame(rows, "article_id long, link string, headline string, short_description string, "
                                           "category string, authors string, day string")
    articles.withColumn("date", F.to_date("day")).withColumn("crawled_at", F.lit(None).cast("timestamp")) \
        .select(*ARTICLES_SCHEMA.fieldNames()).write.parquet(f"{folder}/articles.parquet")
    spark.createDataFrame([(c, c, True) for c in WORDS], "raw_category string, group_name string, performant boolean") \
        .write.parquet(f"{folder}/category_groups.parquet")
    return folder


def test_wrong_categories_are_found(spark, table):
    rows = R.suspect_labels(spark, table).collect()
    assert sorted(r.article_id for r in rows) == [*range(400), 900]
    fold = {r.article_id: r.fold for r in rows}
    assert all(fold[i] == fold[i + 1] for i in range(0, 400, 2)) and fold[900] == fold[6]
    assert set(fold.values()) == set(range(5))
    own = collections.defaultdict(list)
    for r in rows:
        own[r.category].append(r.own_probability)
    for r in rows:
        assert r.suspect == (r.suggested is not None and r.suggested != r.category)
        if r.suggested:
            assert r.suggested_probability >= sum(own[r.suggested]) / len(own[r.suggested]) - 1e-12
    suspects = {r.article_id for r in rows if r.suspect}
    assert len(suspects & set(range(10))) >= 8 and len(suspects - set(range(10))) <= 4
    assert sorted(rows) == sorted(R.suspect_labels(spark, table).collect())


def test_later_years_do_not_change_earlier_ones(spark, table, tmp_path):
    rows = {r.year: r for r in R.backtest_by_year(spark, table).collect()}
    assert set(rows) == {2019, 2020, 2021}
    assert [(r.train_rows, r.test_rows) for _, r in sorted(rows.items())] == [(100, 100), (200, 100), (300, 100)]
    assert all(r.accuracy > 0.9 > r.majority_accuracy for r in rows.values())
    changed, last = str(tmp_path), F.year("date") == 2021
    spark.read.parquet(f"{table}/articles.parquet").withColumn("headline", F.when(last, "goal judge soup goal").otherwise(
        F.col("headline"))).withColumn("category", F.when(last, "LAW").otherwise(F.col("category"))) \
        .write.parquet(f"{changed}/articles.parquet")
    spark.read.parquet(f"{table}/category_groups.parquet").write.parquet(f"{changed}/category_groups.parquet")
    again = {r.year: r for r in R.backtest_by_year(spark, changed).collect()}
    assert all(again[y] == rows[y] for y in (2019, 2020)) and again[2021] != rows[2021]
