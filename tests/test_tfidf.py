"""N-gram counts and the vocabulary agree with plain Python, however terms share their slots."""

from __future__ import annotations

from collections import Counter

import pytest

from headliner.operators import tfidf as TF

DOCS = [(i % 37 if i % 9 else None, [f"w{(i * k) % (5 + k)}" for k in range(1, 9)]) for i in range(60)]


def plain_counts() -> dict:
    found = Counter()
    for key, words in DOCS:
        for n in (1, 2, 3):
            found.update((key, " ".join(words[i:i + n])) for i in range(len(words) - n + 1))
    return found


def test_counts_add_up_over_repeated_and_null_keys(spark):
    docs = spark.createDataFrame(DOCS + [(99, []), (98, None)], "k long, tokens array<string>")
    assert {(r.k, r.term): r["count"] for r in TF.ngram_counts(docs, "k").collect()} == plain_counts()


def test_no_hash_table_holds_the_terms_of_many_documents(spark):
    counts = TF.ngram_counts(spark.createDataFrame(DOCS, "k long, tokens array<string>"), "k")
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert [line.split("]")[0].split("[")[1].split("#")[0] for line in plan.splitlines() if "Aggregate" in line] == ["k"]
    assert not any("Aggregate" in line and "term" in line for line in plan.splitlines())


def test_most_rare_ngrams_are_never_written_out(spark):
    """Only n-grams that share a slot with a vocabulary term are counted, and all of the vocabulary are."""
    docs = spark.createDataFrame(DOCS, "k long, tokens array<string>")
    wanted = {"w1", "w1 w2", "w0 w0 w0"}
    vocabulary = spark.createDataFrame([(t,) for t in wanted], "term string")
    found = {(r.k, r.term): r["count"] for r in TF.vocabulary_counts(docs, vocabulary, "k").collect()}
    assert found == {(k, t): n for (k, t), n in plain_counts().items() if t in wanted}


def test_documents_are_weighed_within_their_own_rows(spark):
    docs = spark.createDataFrame(DOCS + [(99, []), (98, None)], "k long, tokens array<string>").where("k IS NOT NULL")
    vocabulary = TF.fit_idf(TF.fit_ngram_vocabulary(docs, "k", 3, 40), 60).cache()
    packed = TF.tfidf_transform(TF.vocabulary_counts(docs, vocabulary, "k", packed=True), vocabulary, "k")
    plain = TF.tfidf_transform(TF.vocabulary_counts(docs, vocabulary, "k"), vocabulary, "k")
    expected = {(r.k, r.term_id): pytest.approx(r.weight) for r in plain.collect()}
    assert {(r.k, r.term_id): r.weight for r in TF.unpacked(packed, "k").collect()} == expected
    keys = docs.select("k").distinct()
    features = TF.assemble_features(packed, keys, "k", 40)
    by_key = {r.k: (r.indices, r["values"]) for r in features.collect()}
    assert by_key == {r.k: (r.indices, pytest.approx(r["values"]))
                      for r in TF.assemble_features(plain, keys, "k", 40).collect()}
    plan = features._jdf.queryExecution().optimizedPlan().toString()
    assert not any(x in plan for x in ("Window", "Generate", "term_id#"))


@pytest.mark.parametrize("slots", [1, 64, 2 ** 20])
@pytest.mark.parametrize("most", [1, 40, 5000])
def test_vocabulary_of_token_lists_equals_that_of_their_counts(spark, monkeypatch, slots, most):
    monkeypatch.setattr(TF, "SLOTS", slots)
    docs = spark.createDataFrame(DOCS + [(99, []), (98, None)], "k long, tokens array<string>")
    found = TF.fit_ngram_vocabulary(docs, "k", 3, most).collect()
    assert found and sorted(found) == sorted(TF.fit_vocabulary(TF.ngram_counts(docs, "k"), 3, most).collect())


@pytest.mark.parametrize("slots", [1, 8, 64, 2 ** 20])
@pytest.mark.parametrize("most", [1, 7, 40, 5000])
def test_vocabulary_is_exact_with_any_number_of_slots(spark, monkeypatch, slots, most):
    monkeypatch.setattr(TF, "SLOTS", slots)
    total, docs = Counter(), Counter()
    for (_, term), n in plain_counts().items():
        total[term] += n
        docs[term] += 1
    best = sorted((t for t in total if docs[t] >= 3), key=lambda t: (-total[t], t))[:most]
    counts = spark.createDataFrame([(k, t, n) for (k, t), n in plain_counts().items()], "k long, term string, count long")
    found = TF.fit_vocabulary(counts, 3, most).orderBy("term_id").collect()
    assert [tuple(r) for r in found] == [(t, i, docs[t], total[t]) for i, t in enumerate(sorted(best))]
