"""Saved run reports are read by run and name, and a rewrite replaces one run as a whole."""

from __future__ import annotations

from pyspark.sql import functions as F

from headliner.plans import reports as R


def test_a_rewrite_replaces_one_run_only(spark, sf0001, tmp_path):
    store, one, two = (str(tmp_path / name) for name in ("store", "one", "two"))
    for table in ("epoch_scores", "label_maps"):
        rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
        rows.unionByName(rows.withColumn("run_id", F.lit("another run"))).write.parquet(f"{two}/{table}.parquet")
    before = R.save_run_reports(spark, two, path=store).collect()
    runs = sorted({r.run_id for r in before})
    assert len(runs) > 1 and {r.report for r in before if r.run_id == runs[0]} == {
        "summary", "losses_per_epoch", *R.RESULTS.values(), *R.CLASS_REPORTS.values()}
    losses = R.read_reports(spark, store, runs[1], "losses_per_epoch").collect()
    assert losses and sorted((r.item, r.measure) for r in losses) == sorted(
        (r.item, r.measure) for r in before if r.run_id == runs[1] and r.report == "losses_per_epoch")
    for table in ("epoch_scores", "label_maps"):
        spark.read.parquet(f"{two}/{table}.parquet").where(f"run_id = '{runs[0]}'").write.parquet(f"{one}/{table}.parquet")
    after = R.save_run_reports(spark, one, detailed=False, path=store).collect()
    assert {r.report for r in after if r.run_id == runs[0]} == {"summary"}
    key = lambda r: (r.run_id, r.report, r.item, r.measure)
    assert sorted(map(key, after)) == sorted(
        key(r) for r in before if r.run_id != runs[0] or r.report == "summary")
