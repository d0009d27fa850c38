"""Record checks that route raw articles to a clean table or a quarantine with reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headliner.functions.text import word_count
from headliner.sources.tables import ARTICLE_COLUMNS

KEY = "article_id"
RULES = ("date_after_crawl", "no_date", "no_text", "unlisted_category")


def utc_day(ts_col: str) -> F.Column:
    """Calendar day (UTC) of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts_col)) / F.lit(86400)).cast("int"))


def validate_articles(articles: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """One row per article id: the record, status, sorted broken rules and the number of extra copies.

    Rules: ``no_text`` (no word in headline or description), ``unlisted_category``
    (no exact taxonomy entry), ``no_date`` and ``date_after_crawl`` (publication day
    after the UTC day of the crawl).
    """
    recs = articles.groupBy(KEY).agg(
        (F.count(F.lit(1)) - 1).cast("bigint").alias("repeats"),
        *(F.first(c).alias(c) for c in ARTICLE_COLUMNS if c != KEY))
    listed = taxonomy.select(F.col("raw_category").alias("_listed"))
    j = recs.join(listed, F.col("category") == F.col("_listed"), "left")
    no_text = ((F.coalesce(word_count("headline"), F.lit(0)) == 0)
               & (F.coalesce(word_count("short_description"), F.lit(0)) == 0))
    checks = F.array(
        F.when(no_text, F.lit("no_text")),
        F.when(F.col("_listed").isNull(), F.lit("unlisted_category")),
        F.when(F.col("date").isNull(), F.lit("no_date")),
        F.when(F.col("date") > utc_day("crawled_at"), F.lit("date_after_crawl")),
    )
    reasons = F.array_sort(F.filter(checks, lambda r: r.isNotNull()))
    status = F.when(F.size(reasons) == 0, F.lit("clean")).otherwise(F.lit("quarantined"))
    return j.select(*ARTICLE_COLUMNS, status.alias("status"), reasons.alias("reasons"), "repeats")
