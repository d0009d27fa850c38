"""Per-article labelling and text-field jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.functions.text import char_length, combine_text as combine, word_count
from headliner.operators import labels as L
from headliner.operators.profile import class_sizes_summary
from headliner.plans.common import KEY, distinct_articles, tables

# Shared SQL fragments: the words of a field and the class after consolidation.
_WORDS = r"len(regexp_extract_all({c}, '[^\t-\r\x1c-\x1f\x85\p{{Z}}]+'))"
_LABEL = ("CASE WHEN coalesce(g.performant, false) THEN g.group_name ELSE 'OTHER' END")


def flag_performant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article row with whether its raw category is on the performant list."""
    t = tables(spark, data_dir)
    arts = t.articles.select(KEY, "category")
    return L.flag_performant(arts, t.category_groups)


FLAG_PERFORMANT_SQL = """
SELECT a.article_id, a.category, coalesce(g.performant, false) AS performant
FROM articles a LEFT JOIN category_groups g ON a.category = g.raw_category
"""


def consolidate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article row with the taxonomy group of its raw category (null if unmapped)."""
    t = tables(spark, data_dir)
    return L.consolidate_labels(t.articles.select(KEY, "category"), t.category_groups)


CONSOLIDATE_LABELS_SQL = """
SELECT a.article_id, a.category, g.group_name
FROM articles a LEFT JOIN category_groups g ON a.category = g.raw_category
"""


def collapse_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article row with its training class: performant group, else OTHER."""
    t = tables(spark, data_dir)
    return L.collapse_other(t.articles.select(KEY, "category"), t.category_groups)


COLLAPSE_OTHER_SQL = f"""
SELECT a.article_id, a.category, {_LABEL} AS label_category
FROM articles a LEFT JOIN category_groups g ON a.category = g.raw_category
"""


def combine_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model text of each article row: headline, one space, description."""
    t = tables(spark, data_dir)
    return t.articles.select(KEY, combine("headline", "short_description").alias("text"))


COMBINE_TEXT_SQL = """
SELECT article_id, headline || ' ' || short_description AS text FROM articles
"""


def char_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code points of headline and description per article row."""
    t = tables(spark, data_dir)
    return t.articles.select(KEY, char_length("headline").alias("headline_chars"),
                             char_length("short_description").alias("description_chars"))


CHAR_LENGTHS_SQL = """
SELECT article_id, CAST(length(headline) AS INTEGER) AS headline_chars,
       CAST(length(short_description) AS INTEGER) AS description_chars
FROM articles
"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-space separated words of headline, description and their sum per article row."""
    t = tables(spark, data_dir)
    hw = word_count("headline")
    dw = word_count("short_description")
    return t.articles.select(KEY, hw.alias("headline_words"), dw.alias("description_words"),
                             (hw + dw).alias("total_words"))


TOKEN_COUNTS_SQL = f"""
SELECT article_id,
       CAST({_WORDS.format(c='headline')} AS INTEGER) AS headline_words,
       CAST({_WORDS.format(c='short_description')} AS INTEGER) AS description_words,
       CAST({_WORDS.format(c='headline')} + {_WORDS.format(c='short_description')} AS INTEGER)
         AS total_words
FROM articles
"""


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes 0..n-1 for the consolidated classes, in code-point order."""
    t = tables(spark, data_dir)
    labelled = L.collapse_other(t.articles.select("category"), t.category_groups)
    return L.label_dictionary(labelled)


LABEL_DICTIONARY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS label, category
FROM (SELECT DISTINCT {_LABEL} AS category
      FROM articles a LEFT JOIN category_groups g ON a.category = g.raw_category) d
"""


def encode_labels(spark: SparkSession, data_dir: str, consolidate: bool = True,
                  collapse: bool = True) -> DataFrame:
    """Each article row with its class and the class code (-1 when the class is null)."""
    t = tables(spark, data_dir)
    labelled = L.label_category(t.articles.select(KEY, "category"), t.category_groups,
                                consolidate=consolidate, collapse=collapse)
    dictionary = L.label_dictionary(labelled)
    return L.encode_labels(labelled, dictionary).select(KEY, "label_category", "label")


ENCODE_LABELS_SQL = f"""
WITH lab AS (
  SELECT a.article_id, {_LABEL} AS label_category
  FROM articles a LEFT JOIN category_groups g ON a.category = g.raw_category),
dict AS (
  SELECT CAST(row_number() OVER (ORDER BY label_category) - 1 AS INTEGER) AS label, label_category
  FROM (SELECT DISTINCT label_category FROM lab WHERE label_category IS NOT NULL) x)
SELECT lab.article_id, lab.label_category, CAST(coalesce(dict.label, -1) AS INTEGER) AS label
FROM lab LEFT JOIN dict ON lab.label_category = dict.label_category
"""


def category_mapping_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored category value: its group, flag, final class and number of rows."""
    t = tables(spark, data_dir)
    counts = t.articles.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    out = L.label_category(counts, t.category_groups, keep=("group_name", "performant"))
    return out.select("category", "group_name", "performant", "label_category", "n")


CATEGORY_MAPPING_SUMMARY_SQL = f"""
SELECT a.category, any_value(g.group_name) AS group_name,
       any_value(coalesce(g.performant, false)) AS performant,
       any_value({_LABEL}) AS label_category, count(*) AS n
FROM articles a LEFT JOIN category_groups g ON a.category = g.raw_category
GROUP BY a.category
"""


def label_levels_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes and the largest and smallest class under each labelling choice."""
    t = tables(spark, data_dir)
    recs = distinct_articles(t.articles.select(KEY, "category"))
    labelled = L.label_category(recs, t.category_groups, keep=("group_name",)).cache()
    parts = []
    for level, col in (("raw", "category"), ("groups", "group_name"),
                       ("collapsed", "label_category")):
        parts.append(class_sizes_summary(labelled, col).select(F.lit(level).alias("level"), "*"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


LABEL_LEVELS_SUMMARY_SQL = f"""
WITH recs AS (SELECT DISTINCT ON (article_id) article_id, category FROM articles),
lab AS (SELECT r.category AS raw, g.group_name AS grp, {_LABEL} AS col
        FROM recs r LEFT JOIN category_groups g ON r.category = g.raw_category),
lv AS (SELECT 'raw' AS level, raw AS c FROM lab UNION ALL SELECT 'groups', grp FROM lab
       UNION ALL SELECT 'collapsed', col FROM lab),
sizes AS (SELECT level, c, count(*) AS n FROM lv GROUP BY level, c)
SELECT level, count(*) AS classes, max(n) AS largest, min(n) AS smallest,
       max(n) / sum(n) AS largest_share
FROM sizes GROUP BY level
"""
