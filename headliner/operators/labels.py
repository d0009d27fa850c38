"""Label consolidation: performant flag, taxonomy groups, the catch-all class and codes.

The order is flag, remap, collapse, encode. The taxonomy has one row per raw
category (at most a few hundred rows), so every lookup is an equi-join that the
planner broadcasts from the table's size; no lookup shuffles the article rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headliner.operators.ranking import bounded_broadcast

OTHER = "OTHER"


def _with_taxonomy(df: DataFrame, taxonomy: DataFrame, category_col: str) -> DataFrame:
    tax = taxonomy.select(
        F.col("raw_category").alias("_tx_raw"),
        F.col("group_name").alias("_tx_group"),
        F.col("performant").alias("_tx_performant"),
    )
    return df.join(tax, df[category_col] == tax["_tx_raw"], "left")


def flag_performant(df: DataFrame, taxonomy: DataFrame, category_col: str = "category",
                    out: str = "performant") -> DataFrame:
    """True when the raw category equals (byte for byte) a performant taxonomy entry."""
    j = _with_taxonomy(df, taxonomy, category_col)
    return (j.withColumn(out, F.coalesce(F.col("_tx_performant"), F.lit(False)))
            .drop("_tx_raw", "_tx_group", "_tx_performant"))


def consolidate_labels(df: DataFrame, taxonomy: DataFrame, category_col: str = "category",
                       out: str = "group_name") -> DataFrame:
    """The taxonomy group of the raw category; null when no entry matches exactly."""
    j = _with_taxonomy(df, taxonomy, category_col)
    return j.withColumn(out, F.col("_tx_group")).drop("_tx_raw", "_tx_group", "_tx_performant")


def label_category(df: DataFrame, taxonomy: DataFrame, consolidate: bool = True,
                   collapse: bool = True, name: str = OTHER, category_col: str = "category",
                   out: str = "label_category", keep: tuple[str, ...] = ()) -> DataFrame:
    """The class used for training under the two labelling switches.

    * consolidate and collapse: the group of a performant category, else ``name``;
    * consolidate only: the group, null when unmapped;
    * no consolidation: the raw category (collapsing alone has no effect).

    ``keep`` may name ``"group_name"`` and/or ``"performant"`` to keep those lookups.
    """
    if not consolidate:
        res = df.withColumn(out, F.col(category_col))
        if keep:
            j = _with_taxonomy(res, taxonomy, category_col)
            if "group_name" in keep:
                j = j.withColumn("group_name", F.col("_tx_group"))
            if "performant" in keep:
                j = j.withColumn("performant", F.coalesce(F.col("_tx_performant"), F.lit(False)))
            res = j.drop("_tx_raw", "_tx_group", "_tx_performant")
        return res
    j = _with_taxonomy(df, taxonomy, category_col)
    performant = F.coalesce(F.col("_tx_performant"), F.lit(False))
    if collapse:
        value = F.when(performant, F.col("_tx_group")).otherwise(F.lit(name))
    else:
        value = F.col("_tx_group")
    j = j.withColumn(out, value)
    if "group_name" in keep:
        j = j.withColumn("group_name", F.col("_tx_group"))
    if "performant" in keep:
        j = j.withColumn("performant", performant)
    return j.drop("_tx_raw", "_tx_group", "_tx_performant")


def collapse_other(df: DataFrame, taxonomy: DataFrame, consolidate: bool = True,
                   name: str = OTHER, category_col: str = "category",
                   out: str = "label_category") -> DataFrame:
    """Every non-performant article gets the catch-all class ``name``."""
    return label_category(df, taxonomy, consolidate=consolidate, collapse=True, name=name,
                          category_col=category_col, out=out)


def label_dictionary(df: DataFrame, category_col: str = "label_category") -> DataFrame:
    """Number the distinct non-null classes from 0 in code-point order.

    The window runs over the distinct classes only, never over article rows.
    """
    classes = df.select(F.col(category_col).alias("category")).where(F.col("category").isNotNull())
    classes = classes.distinct()
    w = Window.orderBy("category")
    return classes.select((F.row_number().over(w) - 1).cast("int").alias("label"), "category")


def encode_labels(df: DataFrame, dictionary: DataFrame, category_col: str = "label_category",
                  out: str = "label") -> DataFrame:
    """Attach the class code; a class missing from the dictionary (or null) gets -1.

    The dictionary is broadcast, since a shuffle would bring all rows of a class together.
    """
    d = bounded_broadcast(dictionary.select(F.col("category").alias("_ld_cat"), F.col("label").alias("_ld_label")))
    j = df.join(d, df[category_col] == d["_ld_cat"], "left")
    return j.withColumn(out, F.coalesce(F.col("_ld_label"), F.lit(-1)).cast("int")).drop(
        "_ld_cat", "_ld_label")
