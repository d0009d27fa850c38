"""From raw documents to token ids for training a language model.

Each stage takes the documents that the one before it kept and returns what it keeps. Between
stages the documents are written to the session's checkpoint folder and read again, so a lost
executor never sets the run back further than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.llm import byte_bpe, ngram_join, source_mix, substring_dedup, toxicity
from headliner.session import work_path
from headliner.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold; null and empty texts stay."""
    lexicon = toxicity.fit_lexicon(toxicity.labelled_texts(docs, read_table(spark, sf_dir, "labels")))
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))  # so that no column is overwritten
    return toxicity.score_texts(rows, lexicon).where(F.col("toxicity") < toxicity.TOXIC_FROM).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of the smallest id of each group of near copies.

    Groups share at least 80% of their runs of five words. Null and empty texts are no copies. Rows
    that share an id stay or go together.
    """
    copies = ngram_join.similar_documents(docs, n=5, percent=80) \
        .where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur earlier; those with nothing else in them go.

    What is left of a text keeps its line breaks. Null and empty texts stay, and rows that share an id
    don't repeat each other.
    """
    others = F.struct(*(c for c in docs.columns if c != "text"))
    rows = docs.select("doc_id", "text", others.alias("row"))
    left = substring_dedup.remove_repeats(rows, keep_layout=True)
    text = F.when(F.col("kept.n_removed") > 0, F.col("kept.text")).otherwise(F.col("text"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return left.where("kept.n_removed = 0 OR kept.n_removed < kept.n_words") \
        .select(*((new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the order and as often as the mix of sources takes them.

    Null and empty texts have no words; they are taken once.
    """
    return source_mix.mix_sources(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; null and empty texts have none."""
    ranks = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    return byte_bpe.encode_texts(docs, ranks).select(
        "doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("source_mix", mix_sources),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
