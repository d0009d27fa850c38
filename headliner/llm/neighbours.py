"""Nearest neighbours by inner product, searched in learned partitions.

1. On a bounded sample, link each vector to its nearest ones. The neighbour graph is cut in two
   equal halves again and again, along its slowest eigenvector, into balanced partitions.
2. A linear softmax classifier learns to tell a vector's partition.
3. All vectors are indexed under their most probable partition. A query visits its several most
   probable ones, as many as the sample needs for `SAMPLE_RECALL`, and every vector there is
   ranked by its true inner product.

A partition of any size is searched in blocks of `BLOCK_ROWS` vectors by `BLOCK_ROWS` queries, so
a crowded partition only means more tasks.

Vectors that are null, empty, zero or hold a null or non-finite component take no part, nor do
those whose length differs from the most common one. Rows that share an id are separate vectors,
though a query never finds its own id. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headliner.session import ensure_checkpoint_dir
from headliner.sources.tables import read_table

NEAREST = 20
SAMPLE_ROWS = 2_000
SAMPLE_RECALL = 0.98
PARTITIONS = 16
GRAPH_LINKS = 10
BLOCK_ROWS = 5_000
QUERY_EVERY = 20


def usable_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, v) of all vectors that take part, components as doubles."""
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("v")) \
        .where("id IS NOT NULL AND size(v) > 0 AND exists(v, x -> x <> 0) "
               "AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    size = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (size.n if size else 0))


def balanced_partitions(links: np.ndarray, levels: int) -> np.ndarray:
    """Cut a graph (symmetric weights) into 2**levels parts of equal size with few cut links."""
    part = np.zeros(len(links), dtype=np.int64)
    for _ in range(levels):
        halves = part * 2
        for p in np.unique(part):
            own = np.flatnonzero(part == p)
            inner = links[np.ix_(own, own)]
            root = np.sqrt(inner.sum(axis=1) + 1e-9)
            walk = inner / root[:, None] / root[None, :]
            line = np.random.default_rng(p).normal(size=len(own))
            for _ in range(60):  # power steps away from the constant eigenvector
                line = walk @ line + line
                line -= root * (line @ root) / (root @ root)
                line /= np.linalg.norm(line) + 1e-300
            halves[own[np.argsort(line / root, kind="stable")[len(own) // 2:]]] += 1
        part = halves
    return part


def fit_classifier(x: np.ndarray, part: np.ndarray, parts: int, steps: int = 300) -> np.ndarray:
    """Softmax weights (one column a partition, last row the intercept)."""
    design = np.column_stack([x, np.ones(len(x))])
    truth = np.eye(parts)[part]
    weights, speed = np.zeros((design.shape[1], parts)), np.zeros((design.shape[1], parts))
    for _ in range(steps):
        guess = design @ weights
        guess = np.exp(guess - guess.max(axis=1, keepdims=True))
        guess /= guess.sum(axis=1, keepdims=True)
        speed = 0.9 * speed + design.T @ (truth - guess) / len(x) - 1e-4 * weights
        weights += speed
    return weights


class Router:
    """Tells the most probable partitions of vectors."""

    def __init__(self, sample: np.ndarray, nearest: int = NEAREST):
        self.scale = float(np.sqrt((sample ** 2).sum(axis=1).mean()) / np.sqrt(sample.shape[1])) or 1.0
        levels = max(0, min(PARTITIONS.bit_length() - 1, (len(sample) // (4 * nearest)).bit_length() - 1))
        near = sample @ sample.T
        np.fill_diagonal(near, -np.inf)
        order = np.argsort(-near, axis=1)[:, :max(1, min(nearest, len(sample) - 1))]
        links = np.zeros_like(near)
        np.put_along_axis(links, order[:, :GRAPH_LINKS], 1.0, axis=1)
        part = balanced_partitions(links + links.T, levels)
        self.parts = 2 ** levels
        self.weights = fit_classifier(sample / self.scale, part, self.parts)
        ranked = self.rank(sample)
        home = np.argmax(ranked[order.ravel(), :1] == ranked[np.repeat(np.arange(len(sample)),
                                                                       order.shape[1])], axis=1)
        found = np.cumsum(np.bincount(home, minlength=self.parts)) / len(home)
        self.visits = min(self.parts, int(np.searchsorted(found, SAMPLE_RECALL)) + 1)

    def rank(self, x: np.ndarray) -> np.ndarray:
        """Partitions of each vector, most probable first."""
        return np.argsort(-(x / self.scale @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def _nearest_in_block(queries: pd.DataFrame, rows: pd.DataFrame, nearest: int) -> pd.DataFrame:
    """The best rows of one block for each query of the block; ties to the smaller id."""
    if queries.empty or rows.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    rows = rows.sort_values("id")
    ids, q, x = rows["id"].to_numpy(), np.stack(queries["v"]), np.stack(rows["v"])
    out = []
    for query, vector, near in zip(queries["id"], q, q @ x.T):
        near[ids == query] = -np.inf
        k = min(nearest, len(near)) - 1
        edge = -np.partition(-near, k)[k]
        close = np.flatnonzero((near >= edge - 1e-9 * (1 + abs(edge))) & (near > -np.inf)) \
            if edge > -np.inf else np.flatnonzero(near > -np.inf)
        score = (x[close] * vector).sum(axis=1)  # the same sum for equal vectors, wherever they lie
        best = np.lexsort((ids[close], -score))[:nearest]
        out.append(pd.DataFrame({"query_id": query, "vec_id": ids[close][best], "score": score[best]}))
    return pd.concat(out)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """The `nearest` rows of `vectors` for each of `queries`; both have (id, v)."""
    total = vectors.count()
    chance = min(1.0, SAMPLE_ROWS / max(1, total))
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < chance * (1 << 20)) \
        .orderBy("id").limit(2 * SAMPLE_ROWS).toPandas()
    if len(sample) < 2:
        sample = vectors.limit(2).toPandas()
    if len(sample) < 2:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double")
    router = vectors.sparkSession.sparkContext.broadcast(Router(np.stack(sample["v"]), nearest))
    visits = router.value.visits

    def route(count: int):
        def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                x = batch["v"].flatten().to_numpy().reshape(batch.num_rows, -1)
                ranked = router.value.rank(x)[:, :count].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], batch["v"], pa.array(list(ranked), pa.list_(pa.int32()))],
                    ["id", "v", "parts"])
        return routed

    kind = "id long, v array<double>, parts array<int>"
    indexed = vectors.mapInArrow(route(1), kind).select("id", "v", F.explode("parts").alias("part"))
    asked = queries.mapInArrow(route(visits), kind).select("id", "v", F.explode("parts").alias("part"))

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))

    # One row a partition, so at most PARTITIONS rows.
    grid = F.broadcast(blocks(indexed, "row_blocks").join(blocks(asked, "query_blocks"), "part"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block")
        return rows.join(grid, "part").select(
            "id", "v", "part", F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).cast("int")
            .alias(f"{own}_block"), every)

    block = ["part", "row_block", "query_block"]
    found = dealt(asked, "query", "row").groupBy(*block).cogroup(
        dealt(indexed, "row", "query").groupBy(*block)).applyInPandas(
        lambda q, x: _nearest_in_block(q, x, nearest), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest) \
        .select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding among all others."""
    ensure_checkpoint_dir(spark)
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings")).checkpoint()
    return nearest_vectors(vectors, vectors.where(F.col("id") % QUERY_EVERY == 0))
