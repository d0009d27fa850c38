"""Shared building blocks of the jobs: one row per article and the labelled records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.functions.text import combine_text
from headliner.operators import labels as L
from headliner.sources.tables import Tables

KEY = "article_id"


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def distinct_articles(articles: DataFrame) -> DataFrame:
    """One row per article_id. Rows sharing an id are exact copies, so any one is kept.

    This is the single shuffle on the article key; later per-document steps
    reuse its partitioning.
    """
    return articles.dropDuplicates([KEY])


def labelled_records(spark: SparkSession, data_dir: str, consolidate: bool = True,
                     collapse: bool = True, columns: tuple[str, ...] = ("headline",
                                                                        "short_description")
                     ) -> DataFrame:
    """Distinct articles with ``text`` and ``label_category`` (both switches on by default)."""
    t = tables(spark, data_dir)
    arts = distinct_articles(t.articles.select(KEY, "category", *columns))
    arts = arts.withColumn("text", combine_text("headline", "short_description"))
    return L.label_category(arts, t.category_groups, consolidate=consolidate, collapse=collapse)


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(article_id, text) per distinct article; text may be null."""
    t = tables(spark, data_dir)
    arts = distinct_articles(t.articles.select(KEY, "headline", "short_description"))
    return arts.select(KEY, combine_text("headline", "short_description").alias("text"))


def non_null_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return article_texts(spark, data_dir).where(F.col("text").isNotNull())
