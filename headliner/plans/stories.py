"""Stories: articles that are the same piece of news, and splits that keep them together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.functions.rng import uniform
from headliner.functions.text import terms
from headliner.operators.balance import take_share
from headliner.operators.components import connected_components
from headliner.operators.sampling import within_ranks
from headliner.plans.common import KEY, labelled_records
from headliner.session import work_path


def story_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """(article_id, category, story_id) of every distinct article.

    Articles with one link, or with the same terms in the same order, are one story, also over several
    steps. A story is named by its smallest article id. Texts without terms match nothing.
    """
    tokens = terms("text")
    rows = labelled_records(spark, data_dir, columns=("headline", "short_description", "link")).select(
        KEY, F.col("label_category").alias("category"), F.array_compact(F.array(
            F.sha2(F.concat(F.lit("link "), "link"), 256),
            F.when(F.size(tokens) > 0, F.sha2(F.concat(F.lit("text "), F.array_join(tokens, " ")), 256)))).alias("marks"))
    path = work_path(spark, "story_marks")
    rows.write.parquet(path)
    rows = spark.read.parquet(path)
    marks = rows.select(KEY, F.explode("marks").alias("mark"))
    least = marks.groupBy("mark").agg(F.min(KEY).alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = marks.join(least, "mark").select("a", F.col(KEY).alias("b"))
    stories = connected_components(links)
    return rows.join(stories, rows[KEY] == stories["node"], "left").select(
        KEY, "category", F.coalesce("component", KEY).alias("story_id"))


def leak_free_split(spark: SparkSession, data_dir: str, train_prop: float = 0.8, seed: int = 42) -> DataFrame:
    """Train, valid and test splits in which every story is in one split only.

    Each class keeps its share in every split, up to twice the number of articles of the largest story.
    Which stories go where depends on the seed alone.
    """
    path = work_path(spark, "story_records")
    story_records(spark, data_dir).write.parquet(path)
    records = spark.read.parquet(path)
    names = [r["category"] for r in records.select("category").distinct().orderBy("category").collect()]
    counts = records.groupBy("story_id", "category").agg(F.count(F.lit(1)).alias("n"))
    # A story has at most one entry for each class; stories with equal entries are of one kind.
    stories = counts.groupBy("story_id").agg(
        F.map_from_entries(F.collect_list(F.struct("category", "n"))).alias("held"), F.sum("n").alias("size")) \
        .withColumn("amounts", F.transform(F.lit(names).cast("array<string>"), lambda c: F.coalesce(
            F.try_element_at("held", c), F.lit(0)))) \
        .select("story_id", "size", "amounts", F.array_join("amounts", " ").alias("kind"))
    largest = stories.agg(F.max("size")).first()[0] or 0
    kinds = stories.groupBy("kind").agg(F.first("amounts").alias("amounts"), F.count(F.lit(1)).alias("n")) \
        .withColumn("wanted", F.col("n") * F.lit(float(train_prop)))
    kinds = take_share(kinds, "kind", "wanted", largest, "train").withColumn("wanted", (F.col("n") - F.col("train")) / 2)
    kinds = take_share(kinds, "kind", "wanted", largest, "valid")
    ranks = kinds.select("kind", "n", "train", (F.col("train") + F.col("valid")).alias("valid")).checkpoint()
    chosen = within_ranks(stories.select("story_id", "kind"), "kind", "story_id", uniform(seed, "story", "story_id"),
                          ranks, ("train", "valid"))
    split = F.when(F.col("_within.train"), "train").when(F.col("_within.valid"), "valid").otherwise("test")
    return records.join(chosen.select("story_id", split.alias("split")), "story_id") \
        .select(KEY, "story_id", "category", "split")
