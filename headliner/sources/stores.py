"""Partitioned dataset stores: examples and features by split, label dictionaries, reports.

Each store is a folder of Parquet (or JSON) files partitioned by one column.
Writes use dynamic partition overwrite, so rewriting one split or one run
replaces only that partition. Reads declare the schema and filter on the
partition column, so only the asked partition's files are opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LABEL_DICTIONARY_SCHEMA = T.StructType([
    T.StructField("label", T.IntegerType()),
    T.StructField("category", T.StringType()),
])


def write_partitioned(df: DataFrame, path: str, partition_col: str, fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions it holds.

    Rows are not shuffled by the partition column first: a split or a run can
    hold most of the rows, and hashing on it would send them all to one task.
    Each task writes its own file per partition value it holds instead.
    """
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).format(fmt).save(path))


def read_partition(spark: SparkSession, path: str, schema: T.StructType, partition_col: str,
                   value: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a partitioned store with a declared schema, optionally one partition only."""
    df = spark.read.schema(schema).format(fmt).load(path)
    if value is not None:
        df = df.where(F.col(partition_col) == F.lit(value))
    return df.select(*[f.name for f in schema.fields])


def write_examples(examples: DataFrame, path: str) -> None:
    """Save labelled examples (or features) as one dataset partitioned by ``split``."""
    write_partitioned(examples, path, "split")


def read_examples(spark: SparkSession, path: str, schema: T.StructType,
                  split: str | None = None) -> DataFrame:
    """Load the examples of one split (partition pruning) or of all splits."""
    return read_partition(spark, path, schema, "split", split)


def write_label_dictionary(labels: DataFrame, path: str, run_col: str | None = None) -> None:
    """Save a label dictionary as JSON; with ``run_col``, one JSON folder per run."""
    if run_col is None:
        labels.select("label", "category").coalesce(1).write.mode("overwrite").json(path)
    else:
        write_partitioned(labels.select(run_col, "label", "category"), path, run_col, fmt="json")


def read_label_dictionary(spark: SparkSession, path: str, run_col: str | None = None) -> DataFrame:
    """Load a label dictionary written by :func:`write_label_dictionary`."""
    if run_col is None:
        return spark.read.schema(LABEL_DICTIONARY_SCHEMA).json(path)
    schema = T.StructType([T.StructField(run_col, T.StringType())] + LABEL_DICTIONARY_SCHEMA.fields)
    return read_partition(spark, path, schema, run_col, fmt="json")
