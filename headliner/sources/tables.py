"""Declared schemas of the input tables and a reader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARTICLES_SCHEMA = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("link", T.StringType()),
    T.StructField("headline", T.StringType()),
    T.StructField("short_description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("authors", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("crawled_at", T.TimestampType()),
])

ARTICLE_COLUMNS = [f.name for f in ARTICLES_SCHEMA.fields]

TAXONOMY_SCHEMA = T.StructType([
    T.StructField("raw_category", T.StringType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("performant", T.BooleanType()),
])

LABEL_MAP_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("category", T.StringType()),
])

TUNING_LOG_SCHEMA = T.StructType([
    T.StructField("sweep", T.StringType()),
    T.StructField("run_stamp", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
