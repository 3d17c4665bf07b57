"""Score text quality by the votes of similar labelled documents in a latent-semantic space.

A document is a bag of terms: its words, hashed, and their shapes (kinds of first and last character, length,
repetition).  The main directions of the labelled documents' term table span the latent space.  The labelled
vectors, whose number is bounded, are sent to all tasks; every document is compared with all of them, a block at
a time, and its most similar ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocover.llm.hashing import Words, small_parts
from geocover.llm.language import held_out

WORD_TERMS = 2048
DIMENSIONS = 32
PART_BYTES = 2 << 20
_KINDS = np.full(256, 4, np.int64)  # lower-case, upper-case, digit, other ASCII, beyond ASCII
_KINDS[:128] = 3
_KINDS[ord("a"):ord("z") + 1] = 0
_KINDS[ord("A"):ord("Z") + 1] = 1
_KINDS[ord("0"):ord("9") + 1] = 2
SHAPE_TERMS = 5 * 5 * 5 * 4 * 2
TERMS = WORD_TERMS + SHAPE_TERMS


def word_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The hashed term and the shape term of every word."""
    if not len(words.start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    length = words.stop - words.start
    shape = _KINDS[words.raw[words.start]] * 25 + _KINDS[words.raw[words.stop - 1]] * 5
    shape += _KINDS[words.raw[words.start + length // 2]]
    shape = shape * 4 + np.digitize(length, [2, 6, 14])
    again = np.zeros(len(length), np.int64)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    return (words.hashes % np.uint64(WORD_TERMS)).astype(np.int64), WORD_TERMS + shape * 2 + again


def _sums(weights: np.ndarray, words: Words) -> np.ndarray:
    """Sum of the terms' weight rows over each text."""
    out = np.zeros((len(words.ends), weights.shape[1]), np.float32)
    some = np.flatnonzero(words.counts)
    if len(some):
        first, second = word_terms(words)
        out[some] = np.add.reduceat(weights[first] + weights[second], words.offsets[some], axis=0)
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt((rows ** 2).sum(axis=1, keepdims=True)), 1e-12)


@dataclass
class QualityModel:
    """Term weights into the latent space, and the labelled documents there."""

    weights: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Share of label 1 among the nearest labelled documents; the overall share for texts without words."""
        out = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5)
        words = Words(texts)
        some = np.flatnonzero(words.counts)
        if not len(some) or not len(self.labels):
            return out
        here, k = _unit(_sums(self.weights, words)[some]), min(self.neighbours, len(self.labels))
        for a in range(0, len(some), 512):
            cosine = here[a:a + 512] @ self.vectors.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 1e-6)
            out[some[a:a + 512]] = (weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1)
        return np.clip(out, 0.0, 1.0)


def fit_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", most: int = 4000,
                neighbours: int = 25) -> QualityModel:
    """Learn from about ``most`` labelled texts, chosen by a hash of the text; that number bounds the model.

    Rows with a null text or label are left out.
    """
    rows = labelled.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{label_col}`").cast("double").alias("label")).dropna()
    share = min(1.0, most / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = []
            for text in batch.column(0):
                both = np.concatenate(word_terms(Words(pa.array([text.as_py()]))))
                table.append(np.bincount(both, minlength=TERMS).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(table, pa.binary()), batch.column(1)], ["terms", "label"])

    found = chosen.mapInArrow(count, "terms binary, label double").orderBy("label", "terms").collect()
    if not found:
        return QualityModel(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0), neighbours)
    table = np.stack([np.frombuffer(r.terms, np.float32) for r in found])
    rarity = np.log((1 + len(table)) / (1 + (table > 0).sum(axis=0))) + 0.1
    scaled = _unit(table * rarity)
    rng = np.random.default_rng(0)
    basis = np.linalg.qr(scaled @ (scaled.T @ (scaled @ rng.standard_normal((TERMS, DIMENSIONS + 8)))))[0]
    _, _, directions = np.linalg.svd(basis.T @ scaled, full_matrices=False)
    weights = (rarity[:, None] * directions[:DIMENSIONS].T).astype(np.float32)
    return QualityModel(weights, _unit(table @ weights), np.array([r.label for r in found]), neighbours)


def quality_of(text: Column, model: QualityModel) -> Column:
    """The quality score of a text, from 0 to 1; null and blank texts get the share of label 1 in training."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.scores(part) for part in small_parts(texts, PART_BYTES)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score(text)


def document_quality(spark, sf_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones outside the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality").where("quality is not null")
    share = min(1.0, 8000 / max(1, labels.count()))
    few = labels.where(~held_out(F.col("doc_id")) & (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000))
    model = fit_quality(docs.join(F.broadcast(few), "doc_id"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
