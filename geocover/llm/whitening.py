"""Whiten vectors: leading principal components, each scaled to a variance of one.

Counts and sums, then the centred covariance, are added up per task and merged by Spark.  Only the covariance
matrix, whose size depends on the number of dimensions alone, reaches the driver, where contour integration
finds its leading components.  Vectors are whole numbers, so sums and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocover.llm.contour import leading_eigenpairs

LARGEST = 1 << 40  # so that sums over a hundred million vectors fit into 64 bits


@dataclass
class Whitening:
    """Mean (as sums over ``n`` vectors) and leading components of the fitted vectors."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    total: float

    @property
    def explained(self) -> list[float]:
        """Each component's share of the variance."""
        return (self.values / self.total).tolist() if len(self.values) else []


def whole_entries(vector: Column, scale: float = 1024, shift: int = 0) -> Column:
    """floor(``scale`` * entry) + ``shift``; null for a null vector and for one with a null or non-finite entry.

    An entry whose product is beyond 2**40 counts as non-finite.
    """
    scaled = F.transform(vector, lambda c: c.cast("double") * F.lit(float(scale)))
    fits = F.forall(scaled, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float(LARGEST)), F.lit(False)))
    return F.when(fits, F.transform(scaled, lambda c: F.floor(c) + F.lit(shift)))


def _tables(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, row numbers, table) for the vectors of each length above zero."""
    length = np.asarray(vectors.value_lengths().fill_null(0))
    flat, ends = np.asarray(vectors.flatten()), np.cumsum(length)
    for size in np.unique(length[length > 0]).tolist():
        rows = np.flatnonzero(length == size)
        yield size, rows, flat[(ends[rows] - size)[:, None] + np.arange(size)]


def _added(rows: Iterator[tuple[int, np.ndarray]], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """The entries of each array with their key and place, for adding up."""
    for key, values in rows:
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), key)), pa.array(np.arange(len(values))),
                                          pa.array(values, kind)], ["key", "place", "value"])


def fit_whitening(vectors: DataFrame, vector_col: str = "x", components: int = 8) -> Whitening:
    """Mean and leading components of all vectors of whole numbers in a column; null ones take no part.

    Vectors of the most frequent length are fitted (of equally frequent ones, the longest).
    """
    plain = vectors.select(F.col(f"`{vector_col}`").cast("array<bigint>").alias("x")).where("x is not null")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, rows, table in _tables(batch.column(0)):
                sums[size] = sums.get(size, 0) + np.append(table.sum(axis=0), len(rows))
        yield from _added(sums.items(), pa.int64())

    found = plain.mapInArrow(add_up, "key bigint, place bigint, value bigint").groupBy("key", "place").agg(F.sum("value").alias("value"))
    # Only the count, in the last place, decides which length is fitted.
    best = found.where("key = place").orderBy(F.desc("value"), F.desc("key")).first()
    if best is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0)
    dims, n = best.key, best.value
    sums = np.array([r.value for r in found.where(F.col("key") == dims).orderBy("place").collect()][:-1])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            for size, _, table in _tables(batch.column(0)):
                if size == dims:
                    centred = (table * n - sums) / n
                    total += centred.T @ centred
        yield from _added(enumerate(total), pa.float64())

    cells = plain.mapInArrow(multiply, "key bigint, place bigint, value double").groupBy("key", "place").agg(F.sum("value").alias("value"))
    covariance = np.zeros((dims, dims))
    for row in cells.toLocalIterator():
        covariance[row.key, row.place] = row.value / n
    covariance = (covariance + covariance.T) / 2
    return Whitening(n, sums, *leading_eigenpairs(covariance, components), float(np.trace(covariance)))


def whitened(vector: Column, model: Whitening) -> Column:
    """A struct of deviation and the array ``whitened`` for a vector of whole numbers.

    ``deviation`` is the exact sum of (n * x - sum)^2 over the dimensions.  ``whitened`` has one entry for each
    component.  Null vectors and those of another length than the fitted ones give null.
    """
    n, sums, scaled = model.n, model.sums, model.components / np.sqrt(model.values)

    @F.arrow_udf("struct<deviation:decimal(38,0),whitened:array<double>>")
    def project(vectors: pa.Array) -> pa.Array:
        deviation: list = [None] * len(vectors)
        out: list = [None] * len(vectors)
        for size, rows, table in _tables(vectors):
            if size == len(sums):
                apart = table * n - sums
                # Squares that 64 bits may not hold are added as Python numbers.
                small = np.abs(apart).max() < (1 << 31) / np.sqrt(size)
                squares = ((apart if small else apart.astype(object)) ** 2).sum(axis=1)
                for row, square, values in zip(rows.tolist(), squares.tolist(), ((apart / n) @ scaled).tolist()):
                    deviation[row], out[row] = Decimal(square), values
        return pa.StructArray.from_arrays([pa.array(deviation, pa.decimal128(38, 0)), pa.array(out, pa.list_(pa.float64()))],
                                          ["deviation", "whitened"], mask=pa.array([v is None for v in out]))

    return project(vector.cast("array<bigint>"))


def identity_error(rows: DataFrame, column: str, size: int) -> float:
    """The largest absolute entry of the covariance of an array column's ``size`` entries minus the identity."""
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    if not pairs:
        return 0.0
    entry = [F.get(F.col(column), F.lit(i)) for i in range(size)]
    found = rows.agg(*[F.covar_pop(entry[i], entry[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def whitened_vectors(spark, sf_dir: str) -> DataFrame:
    """The eight leading whitened components of every vector, one row each, with how well they fit."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    vectors = table.select("vec_id", whole_entries(F.col("embedding"), shift=100_000).alias("x")).where("x is not null")
    model = fit_whitening(vectors)
    out = vectors.select("vec_id", whitened(F.col("x"), model).alias("made")).select("vec_id", "made.*")
    error = identity_error(out, "whitened", len(model.values))
    rows = out.select("vec_id", F.col("deviation").try_cast("bigint").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
                       F.get(F.lit(model.explained or [0.0]), F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
