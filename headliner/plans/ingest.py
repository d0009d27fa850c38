"""Ingestion jobs: reading raw dumps and routing records to clean or quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headliner.operators.validation import validate_articles as check
from headliner.plans.common import tables
from headliner.session import work_path
from headliner.sources import articles as SA
from headliner.sources.stores import read_partition, write_partitioned
from headliner.sources.tables import ARTICLE_COLUMNS, ARTICLES_SCHEMA

VALIDATION_SCHEMA = T.StructType([
    *ARTICLES_SCHEMA.fields,
    T.StructField("reasons", T.ArrayType(T.StringType())),
    T.StructField("repeats", T.LongType()),
    T.StructField("status", T.StringType()),
])


ARCHIVE_LINES_SCHEMA = T.StructType([
    *ARTICLES_SCHEMA.fields, *SA.ZIP_LINES_SCHEMA.fields, T.StructField("kind", T.StringType())])


def validate_articles(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Check every distinct article; write clean and quarantined records apart, with reasons."""
    t = tables(spark, data_dir)
    out = path or work_path(spark, "validated")
    write_partitioned(check(t.articles, t.category_groups), out, "status")
    saved = read_partition(spark, out, VALIDATION_SCHEMA, "status")
    return saved.select("article_id", "status", "reasons", "repeats")


def read_articles_json(spark: SparkSession, path: str, quarantine_path: str | None = None
                       ) -> DataFrame:
    """Records of a folder of JSON Lines dumps; unparsable lines are written to a quarantine."""
    records, quarantine = SA.read_articles_json(spark, path)
    if quarantine_path:
        quarantine.write.mode("overwrite").parquet(quarantine_path)
    return records


def ingest_article_archives(spark: SparkSession, path: str, quarantine_path: str | None = None
                            ) -> DataFrame:
    """Records of every JSON Lines member of every zip archive under ``path``.

    Archives are read once: their parsed lines are written to the checkpoint folder, the broken ones
    apart, and both are read from there. Broken lines are always kept: under ``quarantine_path``,
    or else in a new folder under ``headliner/archive_quarantine`` in the checkpoint folder.
    """
    parsed, broken = SA.parsed_lines(SA.zipped_lines(spark, path))
    stored = work_path(spark, "archive_lines")
    write_partitioned(parsed.select(
        *[F.col(f"_rec.{c}").alias(c) for c in ARTICLE_COLUMNS], "archive", "member",
        F.when(broken, F.col("line")).alias("line"),
        F.when(broken, "broken").otherwise("record").alias("kind")), stored, "kind")
    read_partition(spark, stored, ARCHIVE_LINES_SCHEMA, "kind", "broken").select("archive", "member", "line") \
        .write.mode("overwrite").parquet(quarantine_path or work_path(spark, "archive_quarantine"))
    return read_partition(spark, stored, ARCHIVE_LINES_SCHEMA, "kind", "record").select(
        *ARTICLE_COLUMNS, "archive", "member")


_WORDS = r"len(regexp_extract_all({c}, '[^\t-\r\x1c-\x1f\x85\p{{Z}}]+'))"

VALIDATE_ARTICLES_SQL = f"""
WITH recs AS (
  SELECT article_id, count(*) - 1 AS repeats, any_value(headline) AS headline,
         any_value(short_description) AS d, any_value(category) AS category, any_value(date) AS date,
         any_value(crawled_at) AS crawled_at
  FROM articles GROUP BY article_id),
r AS (
  SELECT r.article_id, r.repeats,
         list_sort(list_filter([
           CASE WHEN coalesce({_WORDS.format(c='r.headline')}, 0) = 0
                 AND coalesce({_WORDS.format(c='r.d')}, 0) = 0 THEN 'no_text' END,
           CASE WHEN g.raw_category IS NULL THEN 'unlisted_category' END,
           CASE WHEN r.date IS NULL THEN 'no_date' END,
           CASE WHEN r.date > CAST(timezone('UTC', r.crawled_at) AS DATE) THEN 'date_after_crawl' END
         ], lambda x: x IS NOT NULL)) AS reasons
  FROM recs r LEFT JOIN category_groups g ON r.category = g.raw_category)
SELECT article_id, CASE WHEN len(reasons) = 0 THEN 'clean' ELSE 'quarantined' END AS status, reasons,
       repeats
FROM r
"""
