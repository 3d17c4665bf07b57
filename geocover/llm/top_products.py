"""Exact top-k search by inner product, with vectors grouped by length.

A query's product with any vector of a group is at most the product of its length and the group's largest one,
so long vectors come first and a group is left out once that bound is below the query's k-th best product.  The
same bound gives the cosine that a vector of the group must reach.  Where it is high, the leading coordinates
and the lengths of the rest rule out most vectors before the full product; where it is low, that would rule out
little, and the whole group is multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = 1024
QUERY_BLOCK = 4096
HIGH_COSINE = 0.6
HEAD = 4  # one coordinate in so many is looked at first
_NONE = -(1 << 62)


def whole_vectors(ids: pa.Array, vectors: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and floor(scale * x) of the vectors whose components are all there and finite."""
    size = np.array([len(v) if v.is_valid else 0 for v in vectors])
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    dims = int(size.max()) if len(size) else 0
    odd = np.unique(size[size > 0])
    if len(odd) > 1:
        raise ValueError(f"vectors of different lengths: {odd.tolist()}")
    table = flat.reshape(-1, max(1, dims))
    ids = np.asarray(ids.cast(pa.float64()).fill_null(float("nan"))), ids.fill_null(0).to_numpy(zero_copy_only=False)
    good = np.isfinite(table).all(axis=1) & ~np.isnan(ids[0][size > 0])
    return ids[1][size > 0][good], np.floor(table[good] * scale)


class Best:
    """The k best products of each query so far, ties to the smaller id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.k = queries, query_ids, k
        self.length = np.sqrt((queries ** 2).sum(axis=1))
        self.scores = np.full((len(queries), k), _NONE, np.int64)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max, np.int64)

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.hstack([self.scores[rows], scores])
        ids = np.hstack([self.ids[rows], np.broadcast_to(ids, (len(rows), ids.shape[-1]))])
        order = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.scores[rows] = np.take_along_axis(scores, order, axis=1)
        self.ids[rows] = np.take_along_axis(ids, order, axis=1)

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        length = np.sqrt((vectors ** 2).sum(axis=1))
        order = np.argsort(-length, kind="stable")
        for a in range(0, len(order), GROUP):
            part = order[a:a + GROUP]
            worst = self.scores[:, -1].astype(np.float64)
            bound = self.length * length[part[0]] * (1 + 1e-9)
            open_rows = np.flatnonzero((self.scores[:, -1] == _NONE) | (bound >= worst))
            if not len(open_rows):
                continue
            cosine = np.where(bound > 0, worst / np.maximum(bound, 1e-300), 0)[open_rows]
            self._whole(open_rows[cosine < HIGH_COSINE], ids[part], vectors[part])
            self._pruned(open_rows[cosine >= HIGH_COSINE], ids[part], vectors[part])

    def _whole(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        if len(rows):
            scores = (self.queries[rows] @ vectors.T).astype(np.int64)
            scores[self.query_ids[rows][:, None] == ids] = _NONE
            self.offer(rows, scores, ids)

    def _pruned(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        if not len(rows):
            return
        tail = np.arange(vectors.shape[1]) % HEAD > 0
        rest = np.sqrt((vectors[:, tail] ** 2).sum(axis=1))
        most = self.queries[rows][:, ~tail] @ vectors[:, ~tail].T
        most += np.sqrt((self.queries[rows][:, tail] ** 2).sum(axis=1))[:, None] * rest * (1 + 1e-9)
        near = (most >= self.scores[rows, -1][:, None]).any(axis=0)
        self._whole(rows, ids[near], vectors[near])


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """query_id, rank, ``id_col`` and score: each query's ``k`` highest products with the rows of ``vectors``.

    Components are first turned into floor(``scale`` * x), so scores are exact whole numbers.  A query never
    finds its own id; ties go to the smaller id.  A null vector or id, or one with a null or non-finite
    component, takes no part.  Queries are taken in blocks of fixed size, each sent to all tasks.
    """
    def columns(df: DataFrame) -> DataFrame:
        return df.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("v"))

    def search(batches: Iterator[pa.RecordBatch], block) -> Iterator[pa.RecordBatch]:
        best = Best(*block.value, k)
        for batch in batches:
            ids, table = whole_vectors(batch.column("id"), batch.column("v"), scale)
            if len(ids):
                best.search(ids, table)
        row, column = np.nonzero(best.scores != _NONE)
        yield pa.RecordBatch.from_arrays([pa.array(best.query_ids[row]), pa.array(best.ids[row, column]), pa.array(best.scores[row, column])],
                                         ["query_id", "id", "score"])

    out, held = None, []

    def run(held: list) -> DataFrame:
        ids, table = whole_vectors(pa.array([r.id for r in held], pa.int64()), pa.array([r.v for r in held], pa.list_(pa.float64())), scale)
        block = vectors.sparkSession.sparkContext.broadcast((table, ids))
        return columns(vectors).mapInArrow(lambda batches: search(batches, block), "query_id bigint, id bigint, score bigint")

    for row in columns(queries).toLocalIterator():
        held.append(row)
        if len(held) == QUERY_BLOCK:
            out, held = run(held) if out is None else out.union(run(held)), []
    if held or out is None:
        out = run(held) if out is None else out.union(run(held))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_vectors(spark, sf_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector, among all vectors."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))
