"""Whitening of vectors: projection on the principal components of all of them, scaled to unit variance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.eigen import eigenvectors
from reelflow.llm.vectors import array_column, is_complete, matrix, read_embeddings

#: Components kept at most, and the share of the total variance below which a component counts as constant.
COMPONENTS, LEAST_SHARE = 32, 1e-12
#: Steps into which the unit is divided, and the offset added, when components become integers.
STEPS, OFFSET = 64, 1_000_000


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with the column totals ``sums`` and the covariance ``covariance`` (divisor n).

    A vector is whitened as ``(vector - sums / n) @ projection``. ``values``
    are the variances of the components before scaling.
    """

    n: int
    sums: np.ndarray
    covariance: np.ndarray
    values: np.ndarray
    projection: np.ndarray

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return _centred(rows, self.n, self.sums) @ self.projection


def _centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``rows`` less their mean; a whole number near the mean goes first, so that large components lose no digits."""
    whole = np.floor_divide(sums, n).astype(rows.dtype)
    return (rows - whole).astype(float) - (sums - n * whole).astype(float) / n


def _totals(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number and column totals of the vectors; exact for integers."""
    kind = "double" if vectors.schema[0].dataType.elementType.simpleString() in ("float", "double") else "bigint"

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, None
        for batch in batches:
            rows = matrix(batch.column(0))
            if len(rows):
                n, total = n + len(rows), rows.sum(0) + (0 if total is None else total)
        if n:
            yield pa.record_batch([pa.array(np.full(len(total), n)), pa.array(np.arange(len(total))), pa.array(total)],
                                  ["n", "i", "total"])

    found = (vectors.mapInArrow(add_up, f"n bigint, i bigint, total {kind}")
             .groupBy("i").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("i").collect())
    return (found[0].n if found else 0), np.array([r.total for r in found])


def _covariance(vectors: DataFrame, n: int, sums: np.ndarray, projection: np.ndarray | None = None) -> np.ndarray:
    """Covariance (divisor n) of the vectors, or of their centred projections.

    Vectors are centred before they are multiplied. Tasks send one row of
    their product matrix at a time; only the sum over all tasks reaches the
    driver.
    """
    whole = np.floor_divide(sums, n) if projection is None else None

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = None
        for batch in batches:
            rows = matrix(batch.column(0))
            if len(rows):
                if projection is None:
                    rows = (rows - whole.astype(rows.dtype)).astype(float)
                else:
                    rows = _centred(rows, n, sums) @ projection
                product = rows.T @ rows + (0 if product is None else product)
        if product is not None:
            yield pa.record_batch([pa.array(np.arange(len(product))), array_column(product)], ["i", "products"])

    added = (vectors.mapInArrow(multiply, "i bigint, products array<double>")
             .select("i", F.posexplode("products").alias("j", "product"))
             .groupBy("i", "j").agg(F.sum("product").alias("product")).collect())
    size = len(sums) if projection is None else projection.shape[1]
    total = np.zeros((size, size))
    for i, j, product in added:
        total[i, j] = product
    if projection is not None:
        return total / n
    # integers were centred by a whole number, which keeps their products exact; the rest of the mean is taken off here
    rest = np.asarray(sums - n * whole, np.longdouble) / n
    return total.astype(np.longdouble) / n - np.outer(rest, rest)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn the whitening of all ``vectors``, a single column of complete arrays of one length.

    Components that hardly vary cannot be scaled and are left out, so there
    may be fewer than asked for, and none for an empty table or equal vectors.
    """
    n, sums = _totals(vectors)
    if not n:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros((0, 0)))
    covariance = _covariance(vectors, n, sums)
    values, directions = eigenvectors(covariance)
    kept = np.flatnonzero(values[:components] > LEAST_SHARE * float(np.trace(covariance)))
    return Whitening(n, sums, covariance, values[kept], directions[:, kept] / np.sqrt(values[kept]))


def whiten(vectors: DataFrame, vector_col: str, fitted: Whitening, output_col: str = "whitened") -> DataFrame:
    """``vectors`` with the array ``output_col`` in place of ``vector_col``; other columns stay as they are."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"))
            white = fitted.apply(rows) if fitted.n else np.zeros((len(rows), 0))
            yield pa.record_batch([batch.column("row"), array_column(white)], ["row", "white"])

    packed = vectors.select(F.struct(*(F.col(f"`{c}`") for c in vectors.columns if c not in (vector_col, output_col)))
                            .alias("row"), F.col(vector_col).alias("vector"))
    schema = packed.select("row", F.array(F.lit(0.0)).alias("white")).schema
    return packed.mapInArrow(project, schema).select("row.*", F.col("white").alias(output_col))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """Largest difference between the covariance of the whitened ``vectors``, measured on all of them, and the identity."""
    if not len(fitted.values):
        return 0.0
    measured = _covariance(vectors, fitted.n, fitted.sums, fitted.projection)
    return float(np.abs(measured - np.eye(len(measured))).max())


def _deviation(vector: Column, fitted: Whitening) -> Column:
    """Squared distance of ``n * vector`` from the column totals, exact; null beyond the range of a bigint."""
    off = F.zip_with(vector, F.array(*(F.lit(int(s)).cast("bigint") for s in fitted.sums)),
                     lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(fitted.n).cast("bigint")), s))
    return F.aggregate(off, F.lit(0).cast("bigint"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """One row per complete vector and component: the whitened value, and figures on the fit."""
    quantised = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS) + OFFSET)
    rows = read_embeddings(spark, folder).where(is_complete(F.col("embedding"))).select("vec_id", quantised.alias("x"))
    fitted = fit_whitening(rows.select("x"))
    explained = F.array(*(F.lit(float(v / np.trace(fitted.covariance))) for v in fitted.values)).cast("array<double>")
    return (whiten(rows.withColumn("deviation", _deviation(F.col("x"), fitted)), "x", fitted)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("bigint").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(identity_error(rows.select("x"), fitted)).alias("identity_error")))
