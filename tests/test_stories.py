"""Splits that keep stories together, and the balance of classes in them."""

from __future__ import annotations

import collections
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from headliner.functions.text import STOP_WORDS
from headliner.operators import balance
from headliner.plans import stories as S
from headliner.sources.tables import ARTICLES_SCHEMA


def test_settled_parts_keep_the_sum_of_every_class():
    rng = np.random.default_rng(4)
    amounts, part = rng.integers(0, 4, (200, 6)), rng.random(200)
    moved = balance.settle(amounts, part)
    assert ((moved == 0) | (moved == 1)).sum() >= 194
    assert np.abs(part @ amounts - moved @ amounts).max() < 1e-6
    largest = amounts.sum(axis=1).max()
    whole = balance.settle(amounts, part, largest)
    assert set(whole) <= {0, 1}
    assert np.abs(part @ amounts - whole @ amounts).max() < largest


@pytest.mark.parametrize("block", [5_000, 20])
def test_taken_groups_are_near_their_share(spark, monkeypatch, block):
    monkeypatch.setattr(balance, "BLOCK_KINDS", block)
    rng = random.Random(2)
    rows = [(str(i), [rng.randrange(3) for _ in range(4)], rng.randint(1, 9)) for i in range(150)]
    kinds = spark.createDataFrame(rows, "kind string, amounts array<long>, n long") \
        .withColumn("wanted", F.col("n") * 0.7)
    found = balance.take_share(kinds, "kind", "wanted", 8, "taken").collect()
    assert len(found) == 150 and all(0 <= r.taken <= r.n for r in found)
    for c in range(4):
        assert abs(sum(r.amounts[c] * (r.taken - 0.7 * r.n) for r in found)) < 8


def _stories(rows) -> dict[int, int]:
    """Smallest id of each article's story, by joining every equal pair in turn."""
    name = {r.article_id: r.article_id for r in rows}
    marks = collections.defaultdict(set)
    for r in rows:
        words = [w for w in ((r.headline or "") + " " + (r.short_description or "")).lower().split()
                 if w not in STOP_WORDS] if None not in (r.headline, r.short_description) else []
        marks["link", r.link].add(r.article_id)
        if words:
            marks["text", *words].add(r.article_id)
    while True:
        before = dict(name)
        for ids in marks.values():
            least = min(name[i] for i in ids)
            name |= {i: least for i in ids}
        if name == before:
            return name


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Invented articles: many re-filed under another category, some republished under a new link."""
    rng, folder, rows = random.Random(5), str(tmp_path_factory.mktemp("stories")), []
    for i in range(900):
        story = rng.randrange(700)
        rows.append((i, f"link {story if rng.random() < 0.8 else i + 1_000}", f"Headline w{story}",
                     None if i % 50 == 0 else "of the day", rng.choice(["SPORT", "FOOD", "LAW"])))
    rows += [(2_000, "only stop words", "the", "of", "LAW"), (2_001, "also only those", "the", "of", "LAW"), rows[7]]
    spark.createDataFrame(rows, "article_id long, link string, headline string, short_description string, category string") \
        .withColumns({"authors": F.lit(None).cast("string"), "date": F.lit(None).cast("date"),
                      "crawled_at": F.lit(None).cast("timestamp")}) \
        .select(*ARTICLES_SCHEMA.fieldNames()).write.parquet(f"{folder}/articles.parquet")
    spark.createDataFrame([("SPORT", "SPORT", True), ("FOOD", "FOOD", True)],
                          "raw_category string, group_name string, performant boolean") \
        .write.parquet(f"{folder}/category_groups.parquet")
    return folder


def test_no_story_is_in_two_splits(spark, table):
    articles = spark.read.parquet(f"{table}/articles.parquet").collect()
    found = S.leak_free_split(spark, table).collect()
    assert len(found) == 902 and {r.article_id: r.story_id for r in found} == _stories(articles)
    assert len({(r.story_id, r.split) for r in found}) == len({r.story_id for r in found})
    largest = max(collections.Counter(r.story_id for r in found).values())
    n = collections.Counter(r.category for r in found)
    held = collections.Counter((r.category, r.split) for r in found)
    assert set(n) == {"SPORT", "FOOD", "OTHER"}
    for c in n:
        for split, share in (("train", 0.8), ("valid", 0.1), ("test", 0.1)):
            assert abs(held[c, split] - share * n[c]) <= 2 * largest
    again = S.leak_free_split(spark, table).collect()
    assert sorted(found) == sorted(again)
    other = S.leak_free_split(spark, table, seed=7).collect()
    assert sorted(found) != sorted(other)


def test_empty_table_has_an_empty_split(spark, table, tmp_path):
    for name in ("articles", "category_groups"):
        spark.read.parquet(f"{table}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert S.leak_free_split(spark, str(tmp_path)).count() == 0
