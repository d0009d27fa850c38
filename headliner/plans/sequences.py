"""Subword sequences of the article texts for sequence models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headliner.operators import sequences as SQ
from headliner.plans.common import KEY, article_texts
from headliner.plans.splitting import prepared
from headliner.sources.vocabularies import installed_tokenizer_file


def subword_tokenize(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
                     ) -> DataFrame:
    """Subword ids of each distinct article's text, from a pretrained vocabulary plus [PAD].

    Texts that are null (a missing headline or description) get null ids.
    """
    path = tokenizer_file or installed_tokenizer_file()
    texts = article_texts(spark, data_dir)
    return SQ.subword_ids(texts, "text", path, out="ids").select(KEY, "ids")


def tokenize_sequences(spark: SparkSession, data_dir: str, max_length: int = 64,
                       tokenizer_file: str | None = None) -> DataFrame:
    """Fixed-length ids and attention masks of every prepared example, with split and label.

    Each sequence is [CLS], the first ``max_length - 2`` subword ids, [SEP],
    then [PAD] up to ``max_length``; special tokens missing from the vocabulary
    are appended to it.
    """
    path = tokenizer_file or installed_tokenizer_file()
    ids = SQ.special_ids(path)
    saved, _, _ = prepared(spark, data_dir)
    rows = SQ.subword_ids(saved.select("row_id", "split", "label", "text"), "text", path)
    input_ids, mask = SQ.pad_and_mask("ids", max_length, start=ids["[CLS]"], end=ids["[SEP]"],
                                      pad=ids["[PAD]"])
    return rows.select("row_id", "split", "label", input_ids.alias("input_ids"),
                       mask.alias("attention_mask"))
