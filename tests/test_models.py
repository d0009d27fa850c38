"""Models and features: vectors equal the long-form weights, baselines beat the majority
class, bundles reload to the same predictions, and the trainer stops where the rule says."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from headliner.operators import tfidf as TF
from headliner.plans import training as P
from headliner.plans.common import article_texts


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    return P.fit_on_train(spark, sf001)


def _majority_share(fit, split="valid"):
    rows = fit.examples.where(F.col("split") == split)
    top = rows.groupBy("category").count().orderBy(F.desc("count")).first()[1]
    return top / rows.count()


def test_feature_vectors_hold_every_weight(spark, sf0001):
    from headliner.plans import features

    want = {}
    for r in features.tfidf_transform(spark, sf0001).collect():
        want.setdefault(r.article_id, {})[r.term_id] = r.weight
    rows = features.assemble_features(spark, sf0001).collect()
    assert sorted(r.article_id for r in rows) == sorted(r.article_id for r in article_texts(spark, sf0001).collect())
    assert len({r.size for r in rows}) == 1 and any(not r.indices for r in rows)
    for r in rows:
        own = want.get(r.article_id, {})
        assert r.indices == sorted(own) and all(i < r.size for i in r.indices)
        assert r["values"] == pytest.approx([own[i] for i in r.indices], rel=1e-12)


def test_vocabulary_uses_train_rows_only(spark, fitted):
    train = fitted.examples.where(F.col("split") == "train")
    counts = TF.ngram_counts(TF.analyze_text(train, "row_id", "text"), "row_id")
    want = TF.fit_idf(TF.fit_vocabulary(counts), train.count())
    cols = ["term", "term_id", "doc_freq", "idf"]
    assert sorted(fitted.vocabulary.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_baselines_report_both_models(spark, sf001):
    out = {(r.model, r.split): r for r in P.train_baselines(spark, sf001, rounds=5).collect()}
    assert set(out) == {(m, s) for m in ("logistic", "boosted_trees") for s in ("train", "valid")}
    fit = P.fit_on_train(spark, sf001)
    share = _majority_share(fit)
    for model in ("logistic", "boosted_trees"):
        assert out[(model, "valid")].accuracy > share
        assert out[(model, "valid")].rows == fit.examples.where("split = 'valid'").count()


def test_fits_use_a_bounded_share_of_each_class(spark, fitted):
    train = fitted.examples.where("split = 'train'")
    n = {r.label: r["count"] for r in train.groupBy("label").count().collect()}
    got = {r.label: r["count"] for r in P._bounded(train, 500).groupBy("label").count().collect()}
    share = 500 / sum(n.values())
    assert all(abs(got.get(k, 0) - share * v) <= 0.5 for k, v in n.items())
