"""Whitening embeddings with an eigendecomposition that grows one vector at a time.

1. Each partition keeps the eigenvalues and eigenvectors of the scatter of its vectors. A new vector
   is a centred rank-one update: the new eigenvalues are the roots of a secular equation, and
   directions that the update does not touch are left out of it (deflation).
2. Two spectra are combined by such updates too: one for each eigenvector of the other, one for the
   distance between the means.
3. A last pass over all vectors projects their covariance on the eigenvectors found and solves that
   small problem (Rayleigh-Ritz), which removes the rounding errors of the updates.

Components are entries times `SCALE`, rounded down, so sums over them are exact. Vectors that are
null or hold a null or non-finite entry are dropped, as are those whose length differs from the most
common one. Equal vectors count once when fitting, and all of them are whitened. Directions without
variance have no component; with fewer than two different vectors there is none at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.llm.partials import fold_partitions
from headliner.session import work_path
from headliner.sources.tables import read_table

SCALE = 256
COMPONENTS = 4
#: Share of the total variance below which a direction counts as having none.
NO_VARIANCE = 1e-12
_EPS = np.finfo(float).eps


def usable_vectors(vectors: DataFrame, vector: str = "embedding", out: str = "x") -> DataFrame:
    """Rows with a usable vector, and its scaled whole-number entries as `out`."""
    rows = vectors.withColumn(out, F.col(vector).cast("array<double>")) \
        .where(f"size(`{out}`) > 0 AND forall(`{out}`, c -> c IS NOT NULL AND NOT isnan(c) "
               "AND abs(c) < double('infinity'))")
    size = rows.groupBy(F.size(out).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size(out) == (size["n"] if size else 0)) \
        .withColumn(out, F.transform(out, lambda c: F.floor(c * SCALE).cast("long")))


def secular_roots(d: np.ndarray, z: np.ndarray, rho: float) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + rho * sum(z**2 / (d - root)) for rising `d`, each as (nearest pole, distance).

    Root i lies between d[i] and d[i + 1], the last one at most rho * z @ z above the last pole.
    """
    n = len(d)
    square = rho * z * z
    width = np.append(np.diff(d), square.sum())
    below = np.tri(n, dtype=bool)  # poles up to the root's own
    middle = 1 + (square / (d - (d + width / 2)[:, None])).sum(axis=1)
    upper = (middle < 0) & (np.arange(n) < n - 1)
    pole = np.arange(n) + upper
    gaps = d - d[pole][:, None]
    low, high = np.where(upper, -width / 2, 0.0), np.where(upper, 0.0, width / 2)
    low[-1], high[-1] = 0.0, width[-1]
    at = (low + high) / 2
    own, following = gaps[np.arange(n), np.arange(n)], np.append(gaps[np.arange(n - 1), np.arange(1, n)], 0)
    with np.errstate(all="ignore"):
        for _ in range(60):
            away = gaps - at[:, None]
            terms = square / away
            value = 1 + terms.sum(axis=1)
            found = np.abs(value) <= 4 * n * _EPS * (1 + np.abs(terms).sum(axis=1))
            if found.all():
                break
            low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
            slope = terms / away
            left, right = (slope * below).sum(axis=1), slope.sum(axis=1)
            # Fit a constant and one pole on each side; the last root has no pole above it.
            a, b = own - at, following - at
            flat = value - a * left - b * (right - left)
            p, q = (a + b) * value - a * b * right, a * b * value
            root = np.sqrt(np.maximum(p * p - 4 * q * flat, 0))
            step = np.where(p <= 0, (p - root) / (2 * flat), 2 * q / (p + root))
            step[-1] = a[-1] + left[-1] * a[-1] ** 2 / (value[-1] - a[-1] * left[-1])
            guess = at + step
            guess = np.where((guess >= low) & (guess <= high), guess, (low + high) / 2)
            if np.all(found | (np.abs(guess - at) <= 2 * _EPS * np.abs(at))):
                break
            at = np.where(found, at, guess)
    return pole, at


def rank_one_update(values: np.ndarray, vectors: np.ndarray, direction: np.ndarray,
                    weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors after adding weight * direction @ direction.T."""
    z = direction @ vectors
    size = float(z @ z)
    if weight * size <= 0:
        return values, vectors
    z, rho = z / np.sqrt(size), weight * size
    small = 8 * _EPS * max(abs(values[0]), abs(values[-1]), rho)
    # Among equal eigenvalues the basis is free: turn it so that one vector takes the whole part.
    edges = np.flatnonzero(np.diff(values) > small) + 1
    for start, end in zip([0, *edges], [*edges, len(values)]):
        if end - start > 1:
            part = z[start:end]
            length = np.sqrt(part @ part)
            mirror = part.copy()
            mirror[-1] += np.copysign(length, part[-1])
            if weighty := mirror @ mirror:
                block = vectors[:, start:end]
                turned = block - np.outer(block @ mirror, 2 / weighty * mirror)
                vectors = np.concatenate([vectors[:, :start], turned, vectors[:, end:]], axis=1)
                z[end - 1], z[start:end - 1] = -np.copysign(length, part[-1]), 0.0
    active = np.flatnonzero(rho * np.abs(z) > small)
    d = values[active]
    pole, distance = secular_roots(d, z[active], rho)
    roots = d[pole] + distance
    away = (d - d[pole][:, None]) - distance[:, None]  # [root, pole]: pole minus root, without cancellation
    apart = d - d[:, None]
    np.fill_diagonal(apart, 1.0)
    # The update whose exact roots these are; its eigenvectors are orthogonal to working precision.
    ratio = away / apart.T
    part = np.sqrt(np.abs(ratio.prod(axis=0))) * np.sign(z[active])
    turn = part / away
    turn /= np.sqrt((turn * turn).sum(axis=1))[:, None]
    values, vectors = values.copy(), vectors.copy()
    values[active], vectors[:, active] = roots, vectors[:, active] @ turn.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


#: Number and exact sums of some vectors, and eigenvalues and eigenvectors of their scatter. A plain
#: tuple, so that workers can exchange it.
Spectrum = tuple[int, np.ndarray | None, np.ndarray | None, np.ndarray | None]
NO_VECTORS: Spectrum = (0, None, None, None)


def add_vectors(old: Spectrum, x: np.ndarray) -> Spectrum:
    """Update a spectrum with each row of a whole-number matrix."""
    n, sums, values, vectors = old
    for row in x:
        if not n:
            sums, values, vectors = np.zeros_like(row), np.zeros(len(row)), np.eye(len(row))
        else:
            values, vectors = rank_one_update(values, vectors, row - sums / n, n / (n + 1))
        n, sums = n + 1, sums + row
    return n, sums, values, vectors


def combine_spectra(a: Spectrum, b: Spectrum) -> Spectrum:
    if a[0] < b[0]:
        a, b = b, a
    (n, sums, values, vectors), (other_n, other_sums, other_values, other_vectors) = a, b
    if not other_n:
        return a
    for value, direction in zip(other_values, other_vectors.T):
        values, vectors = rank_one_update(values, vectors, direction, max(0.0, value))
    values, vectors = rank_one_update(values, vectors, sums / n - other_sums / other_n,
                                      n * other_n / (n + other_n))
    return n + other_n, sums + other_sums, values, vectors


def _matrices(batches: Iterator[pa.RecordBatch], column: str = "x") -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)


def fit_spectrum(fit: DataFrame) -> Spectrum:
    """The spectrum of the column `x`, by updates in each partition and between partitions."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Spectrum:
        own = NO_VECTORS
        for x in _matrices(batches):
            own = add_vectors(own, x)
        return own

    return fold_partitions(fit, summarise, combine_spectra, NO_VECTORS)


@dataclass(frozen=True)
class Whitening:
    """Number and sums of the fitted vectors, their components, and how white the result is."""

    n: int
    sums: np.ndarray
    values: np.ndarray  # falling
    vectors: np.ndarray  # one column a component
    variance: float
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n @ (self.vectors / np.sqrt(self.values))


def _mean_square(fit: DataFrame, project, width: int, n: int) -> np.ndarray:
    """Mean of the outer products of all projected vectors."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((width, width))
        for x in _matrices(batches):
            y = project(x)
            total += y.T @ y
        return total

    return fold_partitions(fit, summarise, np.add, np.zeros((width, width))) / n


def refine(fit: DataFrame, found: Spectrum, components: int) -> Whitening | None:
    """Solve the covariance of all vectors within the basis found; None without any variance."""
    n, sums, _, vectors = found
    if n < 2:
        return None
    basis, _ = np.linalg.qr(vectors)
    inner = _mean_square(fit, lambda x: (n * x - sums) / n @ basis, len(basis), n)
    values, turn = np.linalg.eigh(inner)
    values, vectors, variance = values[::-1], (basis @ turn)[:, ::-1], float(np.trace(inner))
    used = min(components, int((values > NO_VARIANCE * variance).sum()))
    if not used:
        return None
    white = Whitening(n, sums, values[:used], vectors[:, :used], variance)
    error = np.abs(_mean_square(fit, white.project, used, n) - np.eye(used)).max()
    return replace(white, identity_error=float(error))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, x: str = "x") -> Whitening | None:
    """Fit at most `components` whitened components to the different vectors of column `x`.

    Those vectors are written to the work folder once and read by each pass.
    """
    path = work_path(vectors.sparkSession, "whitening")
    vectors.select(F.col(x).alias("x")).distinct().write.parquet(path)
    fit = vectors.sparkSession.read.parquet(path)
    return refine(fit, fit_spectrum(fit), components)


def whiten(vectors: DataFrame, fitted: Whitening, x: str = "x") -> DataFrame:
    """Add `whitened`, one number a component, and `deviation`; columns of those names are replaced.

    `deviation` is the exact squared distance from the mean times the squared number of fitted
    vectors, null where it exceeds 64 bits.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(fitted)

    @F.arrow_udf("struct<whitened: array<double>, deviation: bigint>")
    def project(column: pa.Array) -> pa.Array:
        model, x = shared.value, column.flatten().to_numpy().reshape(len(column), len(shared.value.sums))
        away = model.n * x - model.sums
        fits = (away.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
        white = model.project(x)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(white.ravel()), white.shape[1])
        return pa.StructArray.from_arrays(
            [lists.cast(pa.list_(pa.float64())), pa.array((away * away).sum(axis=1), mask=~fits)],
            ["whitened", "deviation"])

    return vectors.withColumn("whitened", project.asNondeterministic()(x)).withColumns(
        {"deviation": F.col("whitened.deviation"), "whitened": F.col("whitened.whitened")})


def whitened_components(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                        components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component, with what the fit explains."""
    usable = usable_vectors(vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("v")), "v")
    fitted = fit_whitening(usable, components)
    if fitted is None:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, "
                "identity_error double")
    explained = F.array(*[F.lit(float(v / fitted.variance)) for v in fitted.values])
    return whiten(usable, fitted) \
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
            "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
            "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"),
            F.lit(fitted.identity_error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading whitened components of every embedding."""
    return whitened_components(read_table(spark, data_dir, "embeddings"))
