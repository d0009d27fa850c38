"""Connected components of links that Spark holds, by repeated star contraction.

Each round points every node's larger neighbours, then its smaller ones, at the smallest node it
knows. The number of links never grows, and every component ends as a star around its smallest
node after a number of rounds that grows with the logarithm of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headliner.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node of `links` (a long, b long) with a link to another node.

    A component is named by its smallest node. Null ends and links of a node with itself do not
    count. No link at all gives an empty result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ordered = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    stars = links.where("a <> b").select(*ordered).distinct().checkpoint()
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
                stars.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
        before = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b").distinct()
        least = large.groupBy("b").agg(F.min("a").alias("least"))
        stars = large.join(least, "b").select("least", F.explode(F.array("a", "b")).alias("b")) \
            .where("b <> least").select(F.col("least").alias("a"), "b").distinct().checkpoint()
