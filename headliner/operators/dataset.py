"""Raw articles to labelled, stratified examples."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headliner.functions.text import combine_text
from headliner.operators import labels as L
from headliner.operators.sampling import stratified_split

KEY = "article_id"


class NullClassError(ValueError):
    """Some records have no class: consolidation without collapsing left them unmapped."""


@dataclass(frozen=True)
class PrepareConfig:
    """Preparation switches (the keys that change prepared data)."""

    consolidate_labels: bool = True
    consolidate_other: bool = True
    train_split_prop: float = 0.8
    random_seed: int = 42
    #: Class of records without a taxonomy group; None leaves them without a class.
    unlisted_class: str | None = None


def labelled_articles(articles: DataFrame, taxonomy: DataFrame, cfg: PrepareConfig) -> DataFrame:
    """One row per article id: ``row_id``, ``text``, ``category`` (the training class) and
    ``performant`` (whether the raw category is on the performant list)."""
    recs = articles.select(KEY, "headline", "short_description", "category").dropDuplicates([KEY])
    recs = recs.withColumn("text", combine_text("headline", "short_description"))
    lab = L.label_category(recs, taxonomy, consolidate=cfg.consolidate_labels,
                           collapse=cfg.consolidate_other, keep=("performant",))
    category = F.coalesce("label_category", F.lit(cfg.unlisted_class))
    return lab.select(KEY, F.col(KEY).cast("string").alias("row_id"), "text",
                      category.alias("category"), "performant")


def prepare_examples(articles: DataFrame, taxonomy: DataFrame, cfg: PrepareConfig = PrepareConfig(),
                     check_nulls: bool = True) -> tuple[DataFrame, DataFrame]:
    """(examples, label dictionary).

    Examples: ``row_id, text, category, label, split, performant`` with one row per
    distinct article. Raises if a class stays null (only possible when consolidating
    without collapsing into the catch-all class).
    """
    lab = labelled_articles(articles, taxonomy, cfg)
    if check_nulls and cfg.consolidate_labels and not cfg.consolidate_other:
        missing = lab.where(F.col("category").isNull()).limit(1).count()
        if missing:
            raise NullClassError("some categories have no taxonomy group; fix the taxonomy or "
                                 "collapse")
    dictionary = L.label_dictionary(lab, "category")
    coded = L.encode_labels(lab, dictionary, "category")
    split = stratified_split(coded, "category", KEY, cfg.train_split_prop, cfg.random_seed)
    return split.select("row_id", "text", "category", "label", "split", "performant"), dictionary
