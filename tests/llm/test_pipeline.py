"""Every stage of the corpus pipeline with nulls, repeated rows, clashing columns and no rows at all."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHES = ["_id", "_order", "finish", "kept", "toxicity", "toxic_passages", "_row", "_spans", "size"]
STAGES = dict(corpus_pipeline.STAGES)
PASSAGE = " ".join(f"shared{i}" for i in range(30))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up labels: "grumbleface" stands for an insult."""
    path = str(tmp_path_factory.mktemp("pipeline"))
    spark.createDataFrame([(i, 0, int(i >= 60 and i % 2)) for i in range(60, 140)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    plain = lambda i: " ".join(f"w{i * k % 997}" for k in range(1, 30))
    rows = [(i, plain(i), "en", f"s{i % 3}", 0) for i in range(1, 20)]
    rows += [(i, plain(i) + " grumbleface you grumbleface" * (i % 2), "en", "s1", 0) for i in range(60, 140)]
    rows += [(200, f"{plain(200)}\n\n{PASSAGE}\nend", "en", "s1", 0), (201, f"{plain(201)}\n{PASSAGE}\n\nlast line", "en", None, 0),
             (202, PASSAGE, None, "s1", 0), (203, plain(3), "en", "s2", 0), (300, None, None, None, None), (301, "", "en", "s1", 0),
             (302, " \n", "en", "s1", 0), (5, plain(5), "en", "s2", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return df.withColumns({c: F.concat(F.lit(f"{c} "), "doc_id") for c in CLASHES})


@pytest.mark.parametrize("stage", list(STAGES))
def test_stage_keeps_columns_and_takes_empty_tables(spark, docs, folder, stage):
    rows = STAGES[stage](spark, docs, folder).collect()
    assert {300, 301, 302} <= {r.doc_id for r in rows}
    if stage != "token_ids":
        assert list(rows[0].asDict()) == docs.columns
        assert all(r[c] == f"{c} {r.doc_id}" for r in rows for c in CLASHES)
    assert STAGES[stage](spark, docs.limit(0), folder).count() == 0


def test_stages_drop_what_they_should(spark, docs, folder):
    kept = lambda stage: {r.doc_id: r.text for r in STAGES[stage](spark, docs, folder).collect()}
    every = {r.doc_id for r in docs.collect()}
    assert every - set(kept("toxicity")) == set(range(61, 140, 2))
    assert 203 not in kept("near_copies") and {3, 5, 200, 201, 202} <= set(kept("near_copies"))
    texts = kept("repeated_passages")
    assert texts[200].endswith(f"{PASSAGE}\nend") and 202 not in texts
    assert texts[201].endswith("\n\nlast line") and "shared" not in texts[201]
