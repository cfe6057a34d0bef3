"""Whitening of embeddings by the leading eigenvectors of their covariance, found without ever forming it.

The covariance is only known by its products with vectors: one Spark pass over the different vectors centres them and
multiplies. Jacobi-Davidson iteration grows a subspace in which the eigenvectors are sought (Rayleigh-Ritz). Each
vector whose residual is still too large asks for a correction, which solves the correction equation, projected
away from what is found already, by a few MINRES steps; vectors that have converged are locked. All open
equations advance together, so that one pass serves them all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.llm.neardup import written
from lakeops.llm.vectors import common_size, pack, unpack, whole_steps
from lakeops.session import new_work_dir

COMPONENTS = 16
#: Entries are compared in steps of 1/64.
STEPS = 64
INNER_STEPS = 4
#: The subspace is cut back to its best part when it holds so many vectors for each one sought.
LARGEST_SUBSPACE = 8
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"

Product = Callable[[np.ndarray], np.ndarray]


class Centre(NamedTuple):
    """The number of vectors and their mean, as whole steps and what is left of them: mean = whole + rest / n."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    def deviations(self, steps: np.ndarray) -> np.ndarray:
        """n times the distance of each vector from the mean, exactly."""
        return (steps - self.whole) * self.n - self.rest


def different_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """Each different vector once, packed in the column ``steps``; copies are collapsed before they are moved."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pack(whole_steps(batch["embedding"], size, STEPS)[1])], ["steps"])

    return vectors.select("embedding").mapInArrow(emit, "steps binary").distinct()


def summed(points: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all points of an array that ``measure`` computes for a batch of them; Spark adds up the parts."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(unpack(batch["steps"], size)) for batch in batches)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(total)], ["cell", "part"])

    rows = points.mapInArrow(add, f"cell int, part {kind}").groupBy("cell").agg(F.sum("part").alias("total")).toPandas()
    return rows.sort_values("cell").total.to_numpy()


def centre(points: DataFrame, size: int) -> Centre:
    totals = summed(points, size, lambda steps: np.append(steps.sum(0), len(steps)), "long")
    if not len(totals):
        return Centre(0, np.zeros(size, np.int64), np.zeros(size, np.int64))
    n = int(totals[-1])
    return Centre(n, totals[:-1] // n, totals[:-1] % n)


def covariance_products(points: DataFrame, mean: Centre, directions: np.ndarray) -> tuple[np.ndarray, float]:
    """The covariance times each column of ``directions``, and its trace, in one pass over the points."""
    size, rest = len(directions), mean.rest / mean.n

    def measure(steps: np.ndarray) -> np.ndarray:
        centred = steps - mean.whole - rest
        return np.append((centred.T @ (centred @ directions)).ravel(), np.square(centred).sum())

    totals = summed(points, size, measure, "double") / mean.n
    return totals[:-1].reshape(directions.shape), float(totals[-1])


def minimal_residual(product: Product, wanted: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(x) = wanted``, a column each, by so many MINRES steps; the product is symmetric."""
    over = lambda a, b: np.divide(a, b, out=np.zeros(np.broadcast_shapes(np.shape(a), np.shape(b))), where=b > 1e-300)
    length = np.linalg.norm(wanted, axis=0)
    before, now = np.zeros_like(wanted), over(wanted, length)
    solution, older, old = np.zeros_like(wanted), np.zeros_like(wanted), np.zeros_like(wanted)
    left, link = length.copy(), np.zeros_like(length)
    cosines, sines = (np.ones_like(length), np.ones_like(length)), (np.zeros_like(length), np.zeros_like(length))
    for _ in range(steps):
        image = product(now)
        own = np.sum(now * image, 0)
        image = image - own * now - link * before
        ahead = np.linalg.norm(image, axis=0)
        turned = cosines[1] * own - cosines[0] * sines[1] * link
        pivot = np.hypot(turned, ahead)
        direction = over(now - sines[0] * link * older - (sines[1] * own + cosines[0] * cosines[1] * link) * old, pivot)
        cosines, sines = (cosines[1], over(turned, pivot)), (sines[1], over(ahead, pivot))
        solution += cosines[1] * left * direction
        left = -sines[1] * left
        older, old, before, now, link = old, direction, now, over(image, ahead), ahead
    return solution


def outside(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to a basis."""
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=0), 1e-300)
    for _ in range(2):
        vectors = vectors - basis @ (basis.T @ vectors)
    left, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
    left = left[:, sizes > 1e-12][:, : len(basis) - basis.shape[1]]
    return np.linalg.qr(left - basis @ (basis.T @ left))[0]


def leading_eigenvectors(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors, to double precision."""
    wanted = min(wanted, size)
    basis = np.linalg.qr(np.random.default_rng(5).normal(size=(size, min(size, 2 * wanted))))[0]
    images, best = product(basis), np.inf
    while True:
        values, turns = np.linalg.eigh((basis.T @ images + images.T @ basis) / 2)
        turns = turns[:, ::-1]
        found, values = basis @ turns[:, :wanted], values[::-1][:wanted]
        residuals = images @ turns[:, :wanted] - found * values
        errors = np.linalg.norm(residuals, axis=0)
        precision = 16 * np.finfo(float).eps * max(values[0], 0.0)
        # below a billionth of the largest value, a residual that no longer falls is rounding
        if errors.max() <= precision or best / 2 < errors.max() <= 1e-9 * values[0] or basis.shape[1] == size:
            return values, found
        best = min(best, errors.max())
        open_ = errors > precision
        away = lambda x: x - found @ (found.T @ x)
        shifted = lambda x: away(product(x) - x * values[open_])
        corrections = minimal_residual(shifted, -away(residuals[:, open_]), INNER_STEPS)
        if basis.shape[1] + open_.sum() > LARGEST_SUBSPACE * wanted:
            basis, images = basis @ turns[:, : 2 * wanted], images @ turns[:, : 2 * wanted]
        new = outside(basis, corrections)
        if not new.shape[1]:
            return values, found
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])


def whiten(spark: SparkSession, vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Vectors (vec_id, embedding) on the leading components of their covariance, each scaled to variance one.

    Returns for each usable row and component: vec_id, component (from 1, by falling variance), n (different vectors),
    deviation (n times the distance from the mean, squared), whitened, explained (the component's share of the variance)
    and identity_error (how far the whitened covariance is from the identity). Entries count in steps of 1/64, and the
    mean and covariance take each different vector once.

    Vectors that are null, of another size than most, or that hold a null or non-finite entry are left out; rows that
    repeat an id or a vector are each returned. Components without variance are left out, so equal vectors, a single one
    and an empty table give no rows. A deviation too large for 64 bits is null. Other columns are ignored.
    """
    size = common_size(vectors, "embedding")
    if not size:
        return spark.createDataFrame([], RESULT)
    points = written(spark, different_vectors(vectors, size), f"{new_work_dir(spark, 'whitening')}/points")
    mean = centre(points, size)
    if mean.n < 2:
        return spark.createDataFrame([], RESULT)
    values, axes = leading_eigenvectors(lambda x: covariance_products(points, mean, x)[0], size, components)
    real = values > 1e-12 * values[0]
    values, scaled = values[real], axes[:, real] / np.sqrt(values[real])
    images, trace = covariance_products(points, mean, scaled)
    error = float(np.abs(scaled.T @ images - np.eye(len(values))).max(initial=0.0))
    count = len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, steps = whole_steps(batch["embedding"], size, STEPS)
            apart = mean.deviations(steps)
            squares, rows = np.square(apart).sum(1), len(places) * count
            too_large = np.square(apart.astype(float)).sum(1) > 2.0**63 * (1 - 1e-9)
            each = np.repeat(np.arange(len(places)), count)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"].take(pa.array(places[each])).cast(pa.int64()),
                "component": pa.array(np.tile(np.arange(1, count + 1), len(places)), pa.int32()),
                "n": np.full(rows, mean.n),
                "deviation": pa.array(squares[each], mask=too_large[each]),
                "whitened": ((apart / mean.n) @ scaled).ravel(),
                "explained": np.tile(values / trace, len(places)),
                "identity_error": np.full(rows, error),
            })

    return vectors.select("vec_id", "embedding").mapInArrow(project, RESULT)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The whitened embeddings of the corpus."""
    return whiten(spark, spark.read.parquet(f"{root}/embeddings.parquet"))
