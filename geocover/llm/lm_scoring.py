"""Score documents with a stupid-backoff language model counted over the whole corpus.

The n-gram counts form a table partitioned by n-gram hash.  Each chunk of documents sends every distinct n-gram
once, with its count there; each partition adds the chunks' counts up and joins the totals back to the chunks,
which look up their documents' n-grams and sum the scores.  A document's own occurrences are taken out of the
counts, so that a text that nothing else resembles does not score as perfectly predictable.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocover.llm.chunks import in_chunks, shuffle_partitions
from geocover.llm.hashing import Words, gram_hashes, gram_starts, small_parts
from geocover.llm.packing import pack, shard_of, squeeze, unpack, unsqueeze

BACKOFF = 0.4
CHUNK_BYTES = 6 << 20
# N-grams are told apart by the upper 56 bits of their hash, which take a sixth less space than all 64.
SPARE_BITS = np.uint64(8)


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = 3) -> DataFrame:
    """``id_col``, n_words, log_score and mean_log_score of every row.

    A word's score is count(n-gram) / count(its context) for the longest n-gram, of up to ``order`` words, that
    another document has too, times 0.4 per word of context given up.  A word that no other document has scores
    like half an occurrence.  ``log_score`` sums the natural logarithms over the text.  Case of A-Z is ignored.
    Null and blank texts have no words, log_score 0 and a null mean.  Repeated rows are separate documents.
    """
    chunks, parts, _ = in_chunks(docs, id_col, text_col, CHUNK_BYTES)
    shards = max(shuffle_partitions(docs), parts // 2)
    plain = chunks.select("chunk", "id", "text")

    def grams(words: Words) -> tuple[np.ndarray, list[np.ndarray]]:
        """All n-grams' hashes, shorter ones first, and for each length the word index where each one ends."""
        ends = [gram_starts(words.offsets, n) + n - 1 for n in range(1, order + 1)]
        hashes = np.concatenate([gram_hashes(words.hashes, n)[e - n + 1] for n, e in enumerate(ends, 1)])
        hashes >>= SPARE_BITS
        return hashes, ends

    def count(key: tuple, table: pa.Table) -> pa.Table:
        words = Words(table.column("text"), lower=True)
        known, times = np.unique(grams(words)[0], return_counts=True)
        at = np.searchsorted(shard_of(known << SPARE_BITS, shards), np.arange(shards + 1, dtype=np.uint64))
        some = np.flatnonzero(np.diff(at)).tolist()
        return pa.table({"shard": pa.array(some, pa.int32()), "chunk": pa.array([key[0].as_py()] * len(some), pa.int32()),
                         "grams": pa.array([pack(known[at[s]:at[s + 1]]) for s in some], pa.binary()),
                         "times": pa.array([squeeze(times[at[s]:at[s + 1]]) for s in some], pa.binary())})

    def add_up(key: tuple, table: pa.Table) -> pa.Table:
        parts = [unpack(data.as_py()) for data in table.column("grams")]
        _, which = np.unique(np.concatenate(parts), return_inverse=True)
        total = np.bincount(which, np.concatenate([unsqueeze(data.as_py()) for data in table.column("times")]))[which]
        ends = np.cumsum([len(p) for p in parts])
        return pa.table({"chunk": table.column("chunk"), "shard": table.column("shard"),
                         "totals": pa.array([squeeze(total[e - len(p):e]) for p, e in zip(parts, ends)], pa.binary())})

    def score(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        words = Words(table.column("text"), lower=True)
        all_grams, ends = grams(words)
        known, which = np.unique(all_grams, return_inverse=True)
        told = told.sort_by("shard")
        total = np.concatenate([unsqueeze(data.as_py()) for data in told.column("totals")] or [np.zeros(0)]).astype(np.float64)
        doc = np.repeat(np.arange(len(table)), words.counts)
        _, pair, own = np.unique(which * len(table) + doc[np.concatenate(ends)], return_inverse=True, return_counts=True)
        others = total[which] - own[pair]
        out = np.log(0.5 / max(1, corpus)) + np.log(BACKOFF) * (order - 1) + np.zeros(len(words.hashes))
        at, shorter = 0, None
        for n, end in enumerate(ends, 1):
            here = others[at:at + len(end)]
            if n == 1:
                context = np.full(len(end), float(max(1, corpus)))
            else:
                context = shorter[end - 1]
            seen = here > 0
            out[end[seen]] = np.log(here[seen] / np.maximum(context[seen], here[seen])) + np.log(BACKOFF) * (order - n)
            shorter = np.zeros(len(words.hashes))
            shorter[end] = here
            at += len(end)
        # The first words of a text have no longer context to give up.
        place = np.arange(len(out)) - words.offsets[doc]
        out -= np.log(BACKOFF) * np.maximum(0, order - 1 - place)
        sums = np.diff(np.concatenate([[0.0], np.cumsum(out)])[words.offsets])
        return pa.table({"id": table.column("id"), "n_words": pa.array(words.counts.astype(np.int64)), "log_score": pa.array(sums)})

    def count_words(batches):
        for batch in batches:
            words = sum(len(Words(part).start) for part in small_parts(batch.column(0)))
            yield pa.RecordBatch.from_arrays([pa.array([words], pa.int64())], ["n"])

    corpus = plain.select("text").mapInArrow(count_words, "n bigint").agg(F.sum("n")).first()[0] or 0
    counted = plain.groupBy("chunk").applyInArrow(count, "shard int, chunk int, grams binary, times binary")
    told = counted.groupBy("shard").applyInArrow(add_up, "chunk int, shard int, totals binary")
    id_type = plain.schema["id"].dataType.simpleString()
    out = plain.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(score, f"id {id_type}, n_words bigint, log_score double")
    return out.select(F.col("id").alias(id_col), "n_words", "log_score",
                      F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")).alias("mean_log_score"))


def document_scores(spark, sf_dir: str) -> DataFrame:
    """How predictable each document is from all the others."""
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
