"""Stratified splitting, per-class sampling, class weights and the prepared data set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headliner.operators import labels as L
from headliner.operators import sampling as S
from headliner.operators.dataset import PrepareConfig, prepare_examples
from headliner.plans.common import KEY, distinct_articles, tables
from headliner.session import work_path
from headliner.sources import stores

EXAMPLES_SCHEMA = T.StructType([
    T.StructField("row_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("split", T.StringType()),
])
EXAMPLE_COLUMNS = [f.name for f in EXAMPLES_SCHEMA.fields]
STORED_SCHEMA = T.StructType(EXAMPLES_SCHEMA.fields + [T.StructField("performant", T.BooleanType())])


def _classes(spark: SparkSession, data_dir: str, consolidate: bool = True,
             collapse: bool = True) -> DataFrame:
    t = tables(spark, data_dir)
    recs = distinct_articles(t.articles.select(KEY, "category"))
    lab = L.label_category(recs, t.category_groups, consolidate=consolidate, collapse=collapse,
                           keep=("performant",))
    return lab.select(KEY, F.col("label_category").alias("class"), "performant")


def stratified_split(spark: SparkSession, data_dir: str, train_prop: float = 0.8,
                     seed: int = 42) -> DataFrame:
    """Each distinct article's split (train, valid, test) with exact per-class quotas."""
    recs = _classes(spark, data_dir).select(KEY, F.col("class").alias("category"))
    return S.stratified_split(recs, "category", KEY, train_prop, seed).select(KEY, "category", "split")


def class_share_by_split(spark: SparkSession, data_dir: str, train_prop: float = 0.8,
                         seed: int = 42) -> DataFrame:
    """Rows and class shares in each split, zero rows included, to show the quotas held."""
    split = stratified_split(spark, data_dir, train_prop, seed)
    counts = split.groupBy("split", "category").agg(F.count(F.lit(1)).alias("n"))
    grid = split.select("category").distinct().select(
        "category", F.explode(F.array(*[F.lit(s) for s in S.SPLITS])).alias("split"))
    j = grid.join(counts, ["split", "category"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    totals = counts.groupBy("split").agg(F.sum("n").alias("_rows"))
    j = j.join(F.broadcast(totals), "split", "left")
    share = F.when(F.col("_rows") > 0, F.col("n") / F.col("_rows")).otherwise(F.lit(0.0))
    return j.select("split", "category", "n", share.alias("share"))


def sample_weak_classes(spark: SparkSession, data_dir: str, frac: float = 0.2, seed: int = 42,
                        consolidate: bool = True, collapse: bool = True) -> DataFrame:
    """An exact fraction of each non-performant class's distinct articles."""
    recs = _classes(spark, data_dir, consolidate, collapse).where(~F.col("performant"))
    recs = recs.select(KEY, F.col("class").alias("category"))
    return S.sample_per_class(recs, "category", KEY, frac, seed).select(KEY, "category")


def class_weights(spark: SparkSession, data_dir: str, balance: float = 0.3) -> DataFrame:
    """Each distinct article's resampling weight and its class's draw probability."""
    recs = _classes(spark, data_dir).select(KEY, F.col("class").alias("category"))
    return S.class_weights(recs, "category", balance).select(KEY, "category", "weight", "class_prob")


def weighted_resample(spark: SparkSession, data_dir: str, balance: float = 0.3, seed: int = 42,
                      epoch: int = 1) -> DataFrame:
    """As many class-balanced draws with replacement as there are distinct articles."""
    recs = _classes(spark, data_dir).select(KEY, F.col("class").alias("category"))
    return S.weighted_resample(recs, "category", KEY, balance, seed, epoch).select(
        "draw", KEY, "category")


def majority_class_baseline(spark: SparkSession, data_dir: str, train_prop: float = 0.8,
                            seed: int = 42) -> DataFrame:
    """Accuracy per split of always predicting the largest training class."""
    split = stratified_split(spark, data_dir, train_prop, seed).cache()
    counts = split.groupBy("split", "category").agg(F.count(F.lit(1)).alias("n"))
    majority = (counts.where(F.col("split") == "train")
                .orderBy(F.desc("n"), F.col("category")).limit(1)
                .select(F.col("category").alias("majority")))
    totals = counts.groupBy("split").agg(F.sum("n").cast("bigint").alias("rows"))
    hits = counts.join(F.broadcast(majority), F.col("category") == F.col("majority"))
    hits = hits.select("split", "majority", F.col("n").alias("_hit"))
    out = totals.join(hits, "split", "left")
    # One row per split: filling the name across three rows is trivial.
    return out.select("split", "rows", F.first("majority", ignorenulls=True).over(
        Window.partitionBy()).alias("majority"),
        (F.coalesce(F.col("_hit"), F.lit(0)) / F.col("rows")).alias("accuracy"))


def prepared(spark: SparkSession, data_dir: str, cfg: PrepareConfig = PrepareConfig(),
             path: str | None = None) -> tuple[DataFrame, DataFrame, str]:
    """Prepare, save by split with the label dictionary, and read the saved examples back."""
    t = tables(spark, data_dir)
    examples, dictionary = prepare_examples(t.articles, t.category_groups, cfg)
    out = path or work_path(spark, "prepared")
    stores.write_examples(examples, f"{out}/examples")
    stores.write_label_dictionary(dictionary, f"{out}/labels")
    saved = stores.read_examples(spark, f"{out}/examples", STORED_SCHEMA)
    labels = stores.read_label_dictionary(spark, f"{out}/labels")
    return saved, labels, out


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, stratified examples of every distinct article, saved by split."""
    saved, _, _ = prepared(spark, data_dir)
    return saved.select(*EXAMPLE_COLUMNS)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split of the prepared data and how many augmentation added."""
    saved, _, _ = prepared(spark, data_dir)
    counts = saved.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.createDataFrame([(s,) for s in S.SPLITS], "split string")
    return grid.join(counts, "split", "left").select(
        "split", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.lit(0).cast("bigint").alias("augmented"))


def feature_store_roundtrip(spark: SparkSession, data_dir: str, split: str = "valid") -> DataFrame:
    """Save examples partitioned by split and read back one split only."""
    t = tables(spark, data_dir)
    examples, _ = prepare_examples(t.articles, t.category_groups)
    examples = examples.select(*EXAMPLE_COLUMNS)
    path = work_path(spark, "feature_store")
    stores.write_examples(examples, path)
    return stores.read_examples(spark, path, EXAMPLES_SCHEMA, split=split)


def label_dictionary_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each run's label dictionary as JSON (one folder per run) and read all back."""
    maps = tables(spark, data_dir).label_maps
    path = work_path(spark, "label_store")
    stores.write_label_dictionary(maps, path, run_col="run_id")
    return stores.read_label_dictionary(spark, path, run_col="run_id").select(
        "run_id", "label", "category")


# Reference statements. The draw is md5-based, so the split rows themselves reproduce.
_RECS = """
recs AS (SELECT DISTINCT ON (article_id) article_id, category AS raw FROM articles),
lab AS (SELECT r.article_id, coalesce(g.performant, false) AS performant,
               CASE WHEN coalesce(g.performant, false) THEN g.group_name ELSE 'OTHER' END AS category
        FROM recs r LEFT JOIN category_groups g ON r.raw = g.raw_category)
"""


def _draw(seed: int, purpose: str, key: str) -> str:
    return (f"((('0x' || substr(md5(concat_ws(':', '{seed}', '{purpose}', CAST({key} AS VARCHAR))), "
            f"1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0")


_SPLIT = f"""
cnt AS (SELECT category, count(*) AS n FROM lab GROUP BY category),
tot AS (SELECT sum(n) AS nn, CAST(ceil((1 - 0.8::DOUBLE) * sum(n)) AS BIGINT) AS h FROM cnt),
a1 AS (SELECT c.category, c.n, t.h, t.nn - t.h AS tt, (c.n * (t.nn - t.h)) // t.nn AS whole,
              (c.n * (t.nn - t.h)) % t.nn AS rest FROM cnt c, tot t),
a2 AS (SELECT *, tt - sum(whole) OVER () AS leftover,
              row_number() OVER (ORDER BY rest DESC, category) AS pos FROM a1),
q1 AS (SELECT category, n, h, CAST(whole + CASE WHEN pos <= leftover THEN 1 ELSE 0 END AS BIGINT)
                AS train FROM a2),
b1 AS (SELECT *, n - train AS hold, h - CAST(ceil(h / 2.0) AS BIGINT) AS v FROM q1),
b2 AS (SELECT *, (hold * v) // greatest(sum(hold) OVER (), 1) AS whole,
              (hold * v) % greatest(sum(hold) OVER (), 1) AS rest FROM b1),
b3 AS (SELECT *, v - sum(whole) OVER () AS leftover,
              row_number() OVER (ORDER BY rest DESC, category) AS pos FROM b2),
quota AS (SELECT category, train,
                 CAST(whole + CASE WHEN pos <= leftover THEN 1 ELSE 0 END AS BIGINT) AS valid
          FROM b3),
ranked AS (SELECT l.article_id, l.category,
                  row_number() OVER (PARTITION BY l.category
                                     ORDER BY {_draw(42, 'split', 'l.article_id')}, l.article_id) - 1
                    AS rk
           FROM lab l),
split AS (SELECT r.article_id, r.category,
                 CASE WHEN r.rk < q.train THEN 'train' WHEN r.rk < q.train + q.valid THEN 'valid'
                      ELSE 'test' END AS split
          FROM ranked r JOIN quota q ON r.category = q.category)
"""

STRATIFIED_SPLIT_SQL = f"WITH {_RECS}, {_SPLIT} SELECT article_id, category, split FROM split"

CLASS_SHARE_BY_SPLIT_SQL = f"""
WITH {_RECS}, {_SPLIT},
c AS (SELECT split, category, count(*) AS n FROM split GROUP BY ALL),
g AS (SELECT DISTINCT category, unnest(['train', 'valid', 'test']) AS split FROM lab),
t AS (SELECT split, sum(n) AS rows FROM c GROUP BY split)
SELECT g.split, g.category, coalesce(c.n, 0) AS n,
       CASE WHEN t.rows > 0 THEN coalesce(c.n, 0) / t.rows ELSE 0 END AS share
FROM g LEFT JOIN c ON g.split = c.split AND g.category = c.category LEFT JOIN t ON g.split = t.split
"""

MAJORITY_CLASS_BASELINE_SQL = f"""
WITH {_RECS}, {_SPLIT},
c AS (SELECT split, category, count(*) AS n FROM split GROUP BY ALL),
m AS (SELECT category AS majority FROM c WHERE split = 'train' ORDER BY n DESC, category LIMIT 1)
SELECT c.split, sum(c.n) AS rows, any_value(m.majority) AS majority,
       sum(CASE WHEN c.category = m.majority THEN c.n ELSE 0 END) / sum(c.n) AS accuracy
FROM c, m GROUP BY c.split
"""

SAMPLE_WEAK_CLASSES_SQL = f"""
WITH {_RECS},
weak AS (SELECT article_id, category FROM lab WHERE NOT performant),
cnt AS (SELECT category, CAST(round_even(0.2::DOUBLE * count(*), 0) AS BIGINT) AS take FROM weak
        GROUP BY category),
ranked AS (SELECT w.*, row_number() OVER (PARTITION BY w.category
                                          ORDER BY {_draw(42, 'sample', 'w.article_id')}, w.article_id) - 1
                         AS rk
           FROM weak w)
SELECT r.article_id, r.category FROM ranked r JOIN cnt c ON r.category = c.category WHERE r.rk < c.take
"""

CLASS_WEIGHTS_SQL = f"""
WITH {_RECS},
cnt AS (SELECT category, count(*) AS n FROM lab GROUP BY category),
w AS (SELECT category, pow(1.0 / n, 0.3) AS weight,
             pow(n::DOUBLE, 0.7) / sum(pow(n::DOUBLE, 0.7)) OVER () AS class_prob FROM cnt)
SELECT l.article_id, l.category, w.weight, w.class_prob FROM lab l JOIN w ON l.category = w.category
"""

PREPARE_DATASET_SQL = f"""
WITH {_RECS}, {_SPLIT},
dict AS (SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS label
         FROM (SELECT DISTINCT category FROM lab) d),
txt AS (SELECT DISTINCT ON (article_id) article_id, headline || ' ' || short_description AS text
        FROM articles)
SELECT CAST(s.article_id AS VARCHAR) AS row_id, t.text, s.category, d.label, s.split
FROM split s JOIN dict d ON s.category = d.category JOIN txt t ON s.article_id = t.article_id
"""

FEATURE_STORE_ROUNDTRIP_SQL = f"""
WITH p AS ({PREPARE_DATASET_SQL}) SELECT * FROM p WHERE split = 'valid'
"""

SPLIT_SUMMARY_SQL = """
WITH n AS (SELECT count(DISTINCT article_id) AS n FROM articles),
h AS (SELECT n, CAST(ceil((1 - 0.8::DOUBLE) * n) AS BIGINT) AS h FROM n)
SELECT 'train' AS split, n - h AS rows, 0 AS augmented FROM h
UNION ALL SELECT 'valid', h - CAST(ceil(h / 2.0) AS BIGINT), 0 FROM h
UNION ALL SELECT 'test', CAST(ceil(h / 2.0) AS BIGINT), 0 FROM h
"""

LABEL_DICTIONARY_STORE_SQL = "SELECT run_id, label, category FROM label_maps"


def split_leakage(spark: SparkSession, data_dir: str, train_prop: float = 0.8,
                  seed: int = 42) -> DataFrame:
    """Re-filed stories whose copies fall into different splits.

    A re-filed story repeats its link and text under a new article id, so a
    random split can put the same text in train and in valid or test. One row
    per such link: the number of copies, the splits they landed in and their
    classes. Sets are bounded by the three splits and the class count.
    """
    split = stratified_split(spark, data_dir, train_prop, seed)
    links = distinct_articles(tables(spark, data_dir).articles.select(KEY, "link"))
    per_link = split.join(links, KEY).groupBy("link").agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_set("split")).alias("splits"),
        F.array_sort(F.collect_set("category")).alias("categories"))
    return per_link.where(F.size("splits") > 1)


SPLIT_LEAKAGE_SQL = f"""
WITH p AS ({STRATIFIED_SPLIT_SQL}),
l AS (SELECT DISTINCT ON (article_id) article_id, link FROM articles)
SELECT l.link, count(*) AS copies, list_sort(list(DISTINCT p.split)) AS splits,
       list_sort(list(DISTINCT p.category)) AS categories
FROM p JOIN l ON p.article_id = l.article_id
GROUP BY l.link HAVING count(DISTINCT p.split) > 1
"""
