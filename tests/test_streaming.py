"""Streams store and classify each article once, whatever the batches, repeats and restarts."""

from __future__ import annotations

import json
import os

import pytest
from headliner.plans import training as P
from headliner.streaming.articles import read_ingested, start_article_ingest


def _dump(folder: str, name: str, lines: list[str]) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def _article(i: int) -> str:
    return json.dumps({"article_id": i, "link": f"https://news.example/{i}", "headline": f"h {i}",
                       "short_description": "d", "category": "POLITICS", "authors": "",
                       "date": "2020-01-02", "crawled_at": "2020-01-03T00:00:00.000000Z"})


@pytest.mark.parametrize("files_at_once", [1, 10])
def test_ingest_stores_each_record_once(spark, tmp_path, files_at_once):
    src, out, bad, ckpt = (str(tmp_path / n) for n in ("src", "out", "bad", "ckpt"))
    os.makedirs(src)

    def ingest():
        start_article_ingest(spark, src, out, bad, ckpt, max_files_per_trigger=files_at_once).awaitTermination()
        return sorted(r.article_id for r in read_ingested(spark, out).collect())

    # Made-up dumps for the test; the broken lines are deliberately corrupted.
    _dump(src, "a.jsonl", [_article(1), _article(2), _article(1), "{broken", "{broken", ""])
    _dump(src, "b.jsonl", [_article(2), _article(4)])
    assert ingest() == [1, 2, 4]
    _dump(src, "c.jsonl", [_article(2), _article(3), "not json", _article(1)])
    assert ingest() == [1, 2, 3, 4]
    assert ingest() == [1, 2, 3, 4]
    row = read_ingested(spark, out).where("article_id = 3").first()
    assert (row.headline, row.authors, str(row.date)) == ("h 3", "", "2020-01-02")
    quarantined = sorted((r.file, r.line) for r in spark.read.parquet(bad).collect())
    assert quarantined == [("a.jsonl", "{broken"), ("c.jsonl", "not json")]


def test_a_later_call_classifies_only_new_articles(spark, sf0001, tmp_path):
    model = P.saved_logistic(P.fit_on_train(spark, sf0001))
    path = str(tmp_path / "incoming")
    first = P.classify_incoming_articles(spark, sf0001, model, path)
    files = first.inputFiles()
    again = P.classify_incoming_articles(spark, sf0001, model, path)
    assert again.inputFiles() == files and again.select("article_id").distinct().count() == again.count()
