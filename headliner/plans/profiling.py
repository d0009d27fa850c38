"""Corpus profiling jobs: preview, distinct values, class shares, lengths, authors, years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.operators import labels as L
from headliner.operators import profile as P
from headliner.plans.common import KEY, distinct_articles, tables

_WORDS = r"len(regexp_extract_all({c}, '[^\t-\r\x1c-\x1f\x85\p{{Z}}]+'))"
_LABEL = "CASE WHEN coalesce(g.performant, false) THEN g.group_name ELSE 'OTHER' END"


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` articles by id with the table's row and column counts."""
    return P.preview(tables(spark, data_dir).articles, n=n)


PREVIEW_SQL = """
SELECT article_id, headline, category, date,
       (SELECT count(*) FROM articles) AS total_rows, CAST(8 AS INTEGER) AS total_columns
FROM articles ORDER BY article_id LIMIT 5
"""


def distinct_counts(spark: SparkSession, data_dir: str, count_null: bool = True) -> DataFrame:
    """Distinct categories, authors and dates (a null counts as one value)."""
    arts = tables(spark, data_dir).articles
    return P.distinct_counts(arts, ["category", "authors", "date"], count_null=count_null)


DISTINCT_COUNTS_SQL = """
SELECT 'category' AS column_name,
       count(DISTINCT category) + CAST(max(CASE WHEN category IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS distinct FROM articles
UNION ALL
SELECT 'authors', count(DISTINCT authors) + max(CASE WHEN authors IS NULL THEN 1 ELSE 0 END)
FROM articles
UNION ALL
SELECT 'date', count(DISTINCT date) + max(CASE WHEN date IS NULL THEN 1 ELSE 0 END) FROM articles
"""


def class_distribution(spark: SparkSession, data_dir: str, level: str = "raw") -> DataFrame:
    """Count and share of article rows per category, largest first.

    ``level='raw'`` uses the stored category, ``'label'`` the training class.
    """
    t = tables(spark, data_dir)
    arts = t.articles.select("category")
    if level == "label":
        arts = L.collapse_other(arts, t.category_groups).select(
            F.col("label_category").alias("category"))
    elif level != "raw":
        raise ValueError("level must be 'raw' or 'label'")
    return P.class_distribution(arts, "category")


CLASS_DISTRIBUTION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, category) AS INTEGER) AS rank, category, n,
       n / sum(n) OVER () AS share
FROM (SELECT category, count(*) AS n FROM articles GROUP BY category) c
"""


def describe_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of the five length measures."""
    arts = P.length_measures(tables(spark, data_dir).articles.select("headline",
                                                                     "short_description"))
    return P.describe(arts, P.LENGTH_MEASURES)


_MEASURES = f"""
m AS (
  SELECT length(headline) AS headline_chars, length(short_description) AS description_chars,
         {_WORDS.format(c='headline')} AS headline_words,
         {_WORDS.format(c='short_description')} AS description_words,
         {_WORDS.format(c='headline')} + {_WORDS.format(c='short_description')} AS total_words
  FROM articles),
l AS (UNPIVOT m ON headline_chars, description_chars, headline_words, description_words,
      total_words INTO NAME measure VALUE x)
"""

DESCRIBE_LENGTHS_SQL = f"""
WITH {_MEASURES}
SELECT measure, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std,
       CAST(min(x) AS DOUBLE) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
       quantile_cont(x, 0.75) AS q75, CAST(max(x) AS DOUBLE) AS max
FROM l GROUP BY measure
"""


def length_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Twenty equal-width bins of each length measure, empty bins included."""
    arts = P.length_measures(tables(spark, data_dir).articles.select("headline",
                                                                     "short_description"))
    return P.histogram(arts, P.LENGTH_MEASURES, bins=bins)


LENGTH_HISTOGRAM_SQL = f"""
WITH {_MEASURES},
r AS (SELECT measure, CAST(min(x) AS DOUBLE) AS lo, CAST(max(x) AS DOUBLE) AS hi FROM l
      GROUP BY measure),
b AS (SELECT l.measure,
             CASE WHEN r.hi = r.lo THEN 10
                  ELSE least(CAST(floor((l.x - r.lo) * 20 / (r.hi - r.lo)) AS INTEGER), 19) END
               AS bin
      FROM l JOIN r USING (measure)),
c AS (SELECT measure, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT measure, lo, hi, CAST(unnest(range(0, 20)) AS INTEGER) AS bin FROM r)
SELECT g.measure, g.bin,
       CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + g.bin * (g.hi - g.lo) / 20 END AS lower,
       coalesce(c.n, 0) AS count
FROM g LEFT JOIN c ON g.measure = c.measure AND g.bin = c.bin
"""


def articles_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct articles per publication year and training class."""
    t = tables(spark, data_dir)
    recs = distinct_articles(t.articles.select(KEY, "category", "date"))
    lab = L.collapse_other(recs, t.category_groups)
    return lab.groupBy(F.year("date").cast("int").alias("year"),
                       F.col("label_category").alias("category")).agg(
        F.count(F.lit(1)).alias("n"))


ARTICLES_PER_YEAR_SQL = f"""
WITH recs AS (SELECT DISTINCT ON (article_id) article_id, category, date FROM articles)
SELECT CAST(year(r.date) AS INTEGER) AS year, {_LABEL} AS category, count(*) AS n
FROM recs r LEFT JOIN category_groups g ON r.category = g.raw_category
GROUP BY ALL
"""


def top_authors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` author strings with the most distinct articles."""
    recs = distinct_articles(tables(spark, data_dir).articles.select(KEY, "authors"))
    recs = recs.where(F.col("authors").isNotNull() & (F.col("authors") != ""))
    return P.top_values(recs, "authors", k=k)


TOP_AUTHORS_SQL = """
WITH recs AS (SELECT DISTINCT ON (article_id) article_id, authors FROM articles)
SELECT CAST(row_number() OVER (ORDER BY n DESC, authors) AS INTEGER) AS rank, authors, n
FROM (SELECT authors, count(*) AS n FROM recs WHERE authors IS NOT NULL AND authors <> ''
      GROUP BY authors) c
ORDER BY n DESC, authors LIMIT 20
"""


def refiled_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links filed under more than one article id: ids, raw categories, and whether they differ.

    A re-filed story repeats its link, headline and description under a new id,
    often with another category: conflicting labels for the same text, which a
    random split can also place on both sides of the train/test line. The
    distinct count is computed on (link, id) pairs first, so a link shared by
    many rows is still spread over tasks; category sets are bounded by the
    number of categories.
    """
    arts = tables(spark, data_dir).articles.select("link", "article_id", "category")
    per_link = arts.groupBy("link").agg(
        F.count_distinct("article_id").alias("articles"),
        F.array_sort(F.collect_set("category")).alias("categories"))
    refiled = per_link.where(F.col("articles") > 1)
    return refiled.select("link", "articles", "categories",
                          (F.size("categories") > 1).alias("conflicting"))


REFILED_STORIES_SQL = """
SELECT link, count(DISTINCT article_id) AS articles, list_sort(list(DISTINCT category)) AS categories,
       count(DISTINCT category) > 1 AS conflicting
FROM articles GROUP BY link HAVING count(DISTINCT article_id) > 1
"""
