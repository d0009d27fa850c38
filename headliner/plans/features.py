"""TF-IDF jobs over all distinct articles, and the per-class top-terms report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.functions.text import STOP_WORDS
from headliner.operators import tfidf as TF
from headliner.plans.common import KEY, article_texts, labelled_records, tables
from headliner.session import work_path


def _tokens(spark: SparkSession, data_dir: str, stop: Sequence[str] = STOP_WORDS) -> DataFrame:
    return TF.analyze_text(article_texts(spark, data_dir), KEY, "text", stop)


def _n_docs(spark: SparkSession, data_dir: str) -> int:
    """Distinct documents; only the key column is shuffled to count them."""
    return tables(spark, data_dir).articles.select(KEY).distinct().count()


def fitted_vocabulary(spark: SparkSession, data_dir: str, min_df: int = 3,
                      max_features: int = 5000) -> tuple[DataFrame, DataFrame]:
    """(packed counts of the vocabulary's n-grams, vocabulary with idf) of all distinct articles."""
    tokens = _tokens(spark, data_dir)
    vocab = TF.fit_ngram_vocabulary(tokens, KEY, min_df, max_features)
    vocab = TF.fit_idf(vocab, _n_docs(spark, data_dir)).cache()
    return TF.vocabulary_counts(tokens, vocab, KEY, packed=True), vocab


def analyze_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word tokens of each article's text, stop words removed."""
    return _tokens(spark, data_dir)


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each 1- to 3-gram in each article."""
    return TF.ngram_counts(_tokens(spark, data_dir), KEY)


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms in at least three articles, then the 5,000 most frequent."""
    return TF.fit_ngram_vocabulary(_tokens(spark, data_dir), KEY)


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed idf of each vocabulary term."""
    _, vocab = fitted_vocabulary(spark, data_dir)
    return vocab.select("term", "term_id", "idf")


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length TF-IDF weights of the vocabulary terms of each article."""
    counts, vocab = fitted_vocabulary(spark, data_dir)
    return TF.unpacked(TF.tfidf_transform(counts, vocab, KEY), KEY)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sparse vector (size, indices, values) per article, empty ones included."""
    counts, vocab = fitted_vocabulary(spark, data_dir)
    size = vocab.count()
    weights = TF.tfidf_transform(counts, vocab, KEY)
    return TF.assemble_features(weights, article_texts(spark, data_dir), KEY, size)


def category_top_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten terms with the largest summed TF-IDF weight in each training class."""
    recs = labelled_records(spark, data_dir).select(KEY, "text", "label_category")
    # The class travels with the document key, so no second pass over the
    # articles is needed to attach it to the weights.
    keys = [KEY, "label_category"]
    tokens = TF.analyze_text(recs, keys, "text")
    vocab = TF.fit_idf(TF.fit_ngram_vocabulary(tokens, keys), _n_docs(spark, data_dir))
    counts = TF.vocabulary_counts(tokens, vocab, keys)
    weights = TF.tfidf_transform(counts, vocab, keys)
    return TF.top_terms_per_class(weights, None, vocab, KEY, "label_category", k=k)


def category_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine of the summed TF-IDF weights of every two raw categories, and whether they share a group.

    Only sums for each category and term are multiplied: at most categories x vocabulary rows.
    """
    recs = labelled_records(spark, data_dir).select(KEY, "text", "category")
    keys = [KEY, "category"]
    tokens = TF.analyze_text(recs, keys, "text")
    vocab = TF.fit_idf(TF.fit_ngram_vocabulary(tokens, keys), _n_docs(spark, data_dir))
    counts = TF.vocabulary_counts(tokens, vocab, keys)
    sums = TF.tfidf_transform(counts, vocab, keys).groupBy("category", "term_id").agg(F.sum("weight").alias("w"))
    path = work_path(spark, "category_profiles")
    sums.write.parquet(path)
    profile = spark.read.parquet(path)
    norm = profile.groupBy("category").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    unit = profile.join(norm, "category").select("category", "term_id", (F.col("w") / F.col("norm")).alias("w"))
    a, b = (unit.select("term_id", F.col("category").alias(f"category_{x}"), F.col("w").alias(f"w_{x}")) for x in "ab")
    found = a.join(b, "term_id").where("category_a < category_b").groupBy("category_a", "category_b") \
        .agg(F.sum(F.col("w_a") * F.col("w_b")).alias("similarity"))
    groups = tables(spark, data_dir).category_groups
    names = recs.select("category").distinct().join(
        groups.select(F.col("raw_category").alias("category"), "group_name"), "category", "left")
    every = names.agg(F.collect_list(F.struct("category", "group_name")).alias("all"))  # categories only
    pairs = every.select(F.explode("all").alias("a"), "all").select("a", F.explode("all").alias("b")) \
        .where("a.category < b.category").select(
            F.col("a.category").alias("category_a"), F.col("b.category").alias("category_b"),
            (F.col("a.group_name") == F.col("b.group_name")).alias("same_group"))
    return pairs.join(found, ["category_a", "category_b"], "left").select(
        "category_a", "category_b", F.coalesce("similarity", F.lit(0.0)).alias("similarity"), "same_group")


_STOP = ", ".join(f"'{w}'" for w in STOP_WORDS)

# Reference statements: text, tokens, n-gram counts, vocabulary, idf and weights.
_TFIDF_CTES = rf"""
recs AS (SELECT DISTINCT ON (article_id) * FROM articles),
docs AS (SELECT article_id, headline || ' ' || short_description AS text FROM recs),
tok AS (SELECT article_id,
               list_filter(coalesce(regexp_extract_all(lower(text), '[\p{{L}}\p{{N}}_]{{2,}}'),
                                    []::VARCHAR[]),
                           lambda t: NOT list_contains([{_STOP}], t)) AS tokens
        FROM docs),
grams AS (
  SELECT article_id, unnest(tokens) AS term FROM tok
  UNION ALL
  SELECT article_id, unnest(list_transform(range(1, len(tokens)),
                                           lambda i: tokens[i] || ' ' || tokens[i + 1]))
  FROM tok WHERE len(tokens) >= 2
  UNION ALL
  SELECT article_id, unnest(list_transform(range(1, len(tokens) - 1),
                                           lambda i: tokens[i] || ' ' || tokens[i + 1] || ' ' || tokens[i + 2]))
  FROM tok WHERE len(tokens) >= 3),
counts AS (SELECT article_id, term, count(*) AS count FROM grams GROUP BY ALL),
stats AS (SELECT term, count(*) AS doc_freq, sum(count) AS term_freq FROM counts GROUP BY term
          HAVING count(*) >= 3),
kept AS (SELECT * FROM stats ORDER BY term_freq DESC, term LIMIT 5000),
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id,
                 doc_freq, CAST(term_freq AS BIGINT) AS term_freq,
                 ln((1 + (SELECT count(*) FROM recs)) / (1 + doc_freq)) + 1 AS idf
          FROM kept),
raw AS (SELECT c.article_id, v.term_id, c.count * v.idf AS raw FROM counts c JOIN vocab v USING (term)),
weights AS (SELECT article_id, term_id, raw / sqrt(sum(raw * raw) OVER (PARTITION BY article_id))
                     AS weight
            FROM raw)
"""

ANALYZE_TEXT_SQL = f"WITH {_TFIDF_CTES} SELECT article_id, tokens FROM tok"

NGRAM_COUNTS_SQL = f"WITH {_TFIDF_CTES} SELECT article_id, term, count FROM counts"

FIT_VOCABULARY_SQL = f"WITH {_TFIDF_CTES} SELECT term, term_id, doc_freq, term_freq FROM vocab"

FIT_IDF_SQL = f"WITH {_TFIDF_CTES} SELECT term, term_id, idf FROM vocab"

TFIDF_TRANSFORM_SQL = f"WITH {_TFIDF_CTES} SELECT article_id, term_id, weight FROM weights"

CATEGORY_TOP_TERMS_SQL = f"""
WITH {_TFIDF_CTES},
lab AS (SELECT r.article_id,
               CASE WHEN coalesce(g.performant, false) THEN g.group_name ELSE 'OTHER' END AS category
        FROM recs r LEFT JOIN category_groups g ON r.category = g.raw_category),
sums AS (SELECT l.category, v.term, round(sum(w.weight), 6) AS weight_sum
         FROM weights w JOIN lab l USING (article_id) JOIN vocab v USING (term_id)
         GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY weight_sum DESC, term) AS rank
           FROM sums)
SELECT category, CAST(rank AS INTEGER) AS rank, term, weight_sum FROM ranked WHERE rank <= 10
"""

CATEGORY_SIMILARITY_SQL = f"""
WITH {_TFIDF_CTES},
sums AS (SELECT r.category, w.term_id, sum(w.weight) AS w FROM weights w JOIN recs r USING (article_id) GROUP BY ALL),
unit AS (SELECT category, term_id, w / sqrt(sum(w * w) OVER (PARTITION BY category)) AS w FROM sums),
dots AS (SELECT a.category AS a, b.category AS b, sum(a.w * b.w) AS dot FROM unit a JOIN unit b USING (term_id)
         WHERE a.category < b.category GROUP BY ALL),
cats AS (SELECT DISTINCT r.category, g.group_name FROM recs r
         LEFT JOIN category_groups g ON r.category = g.raw_category)
SELECT a.category AS category_a, b.category AS category_b, coalesce(d.dot, 0) AS similarity,
       a.group_name = b.group_name AS same_group
FROM cats a JOIN cats b ON a.category < b.category
LEFT JOIN dots d ON d.a = a.category AND d.b = b.category
"""
