"""Zip archives of article dumps: long members and broken lines."""

import io
import tracemalloc
import zipfile

import pyarrow as pa

from headliner.plans import ingest
from headliner.sources import articles


def test_broken_lines_are_kept_and_long_members_are_read_whole(spark, tmp_path, monkeypatch):
    # Made-up records and a deliberately broken line.
    monkeypatch.setattr(articles, "MEMBER_LINES", 7)
    lines = [f'{{"article_id": {i}, "headline": "h{i}"}}' for i in range(50)]
    (tmp_path / "in").mkdir()
    with zipfile.ZipFile(tmp_path / "in" / "a.zip", "w") as archive:
        archive.writestr("dump.json", "\r\n".join([*lines[:20], '{"article_id": ', *lines[20:]]))
    kept, opened, unzip = str(tmp_path / "quarantine"), str(tmp_path / "opened"), articles._unzip_batches

    def counted(batches):
        for batch in batches:
            with open(opened, "a") as log:
                log.write("read\n" * batch.num_rows)
            yield from unzip(iter([batch]))

    monkeypatch.setattr(articles, "_unzip_batches", counted)
    records = ingest.ingest_article_archives(spark, str(tmp_path / "in"), kept)
    assert sorted(r.article_id for r in records.collect()) == list(range(50))
    assert [r.line for r in spark.read.parquet(kept).collect()] == ['{"article_id": ']
    with open(opened) as log:
        assert log.read() == "read\n"  # once, for records and broken lines alike


def test_swapped_support_counts_predictions(spark, sf0001):
    from headliner.plans import evaluation
    plain = evaluation.confusion_matrix(spark, sf0001).groupBy("run_id").count().count()
    swapped = evaluation.class_report(spark, sf0001, swap_roles=True)
    normal = evaluation.class_report(spark, sf0001)
    both = swapped.join(normal.withColumnRenamed("support", "true_support")
                        .select("run_id", "label", "true_support"), ["run_id", "label"])
    assert plain and both.where("support <> true_support").count() > 0


def test_archives_of_a_batch_are_not_copied():
    names, contents = [f"/in/{i}.zip" for i in range(20)], []
    for i in range(20):
        packed = io.BytesIO()
        with zipfile.ZipFile(packed, "w") as archive:
            archive.writestr("dump.json", f"{i:0100}\n" * 2_000)
        contents.append(packed.getvalue())
    batch = pa.RecordBatch.from_pydict({"path": names, "content": contents})
    tracemalloc.start()
    found = sum(out.num_rows for out in articles._unzip_batches(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 40_000 and peak < batch.nbytes / 2
