"""Language identification: kernels against set arithmetic, and accuracy on texts not learnt."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from headliner.llm import language_id as L

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["str", "ein", "och", "ung"], "cc": ["éau", "les", "oui", "ment"]}


def invented(rng: random.Random, lang: str) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(3, 40)))


def runs(text: str) -> set[str]:
    text = "".join(c.lower() if c.isalpha() else " " for c in text)
    return {text[i:i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)}


def test_kernel_is_the_share_of_common_runs():
    texts = ["Ein Haus!", "ein haus ", "x", "日本語 text", "Éa 12"]
    found = np.concatenate(list(L.Landmarks.of(texts).kernels([*texts, None, ""])))
    for i, a in enumerate(texts):
        for k, b in enumerate(texts):
            wanted = len(runs(a) & runs(b)) / np.sqrt(len(runs(a)) * len(runs(b)))
            assert abs(found[i, k] - wanted) < 1e-6
    assert not found[len(texts):].any()


def test_languages_of_new_texts(spark):
    rng = random.Random(2)
    known = [(invented(rng, lang), lang) for lang in ["aa"] * 200 + ["bb"] * 40 + ["cc"] * 10]
    known += [known[0]] * 300 + [("no language", None), (None, "aa"), ("123", "dd")]  # one text repeats
    model = L.fit_languages(spark.createDataFrame(known, "text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"]
    asked = [(invented(rng, lang), lang) for lang in SYLLABLES for _ in range(50)]
    asked += [(None, "und"), ("", "und"), ("12 !?\n", "und"), ("kalo " * 50_000, "aa")]
    docs = spark.createDataFrame(asked, "text string, lang string").withColumn("score", F.lit("clash"))
    found = L.predict_languages(docs, model).collect()
    assert len(found) == len(asked) and all(0 <= r.score <= 1 for r in found)
    assert all((r.lang_pred == "und") == (r.lang == "und") for r in found)
    assert sum(r.lang_pred == r.lang for r in found) >= 0.97 * len(found)


def test_nothing_learnt(spark):
    none = spark.createDataFrame([], "text string, lang string")
    model = L.fit_languages(none)
    assert L.predict_languages(none, model).count() == 0
    row = L.predict_languages(spark.createDataFrame([("words",)], "text string"), model).first()
    assert (row.lang_pred, row.score) == ("und", 0.0)
