"""Class codes are attached without bringing all rows of a class together."""

from __future__ import annotations

from headliner.operators import labels as L


def test_rows_are_not_shuffled_by_class(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.createDataFrame([(1, "B"), (2, "A"), (3, "B"), (4, None), (5, "C")], "k long, label_category string")
        coded = L.encode_labels(rows, L.label_dictionary(rows.where("k < 5")))
        assert sorted((r.k, r.label) for r in coded.collect()) == [(1, 1), (2, 0), (3, 1), (4, -1), (5, -1)]
        plan = coded._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
