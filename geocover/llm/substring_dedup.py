"""Remove passages that occur earlier in the corpus: exact matches of word windows, found in two passes.

1. A count-min sketch bounds from above how often each window occurs.  Each chunk of documents sends the
   sketch cells that its windows hit, dealt out by cell range; each range merges the chunks' cells and tells
   every chunk which of its cells were also hit by another one.  The sketch is one row of cells that grows
   with the text (about 25 cells a window), so a few per cent of the unique windows look repeated at any size.
2. Only windows that the sketch estimates at two or more are grouped exactly, by 96 bits of hash.  Each chunk
   sends a window once, at its first place, so a passage that a third of all documents share costs one entry
   a chunk.  The sketch never underestimates, so no repeated window is lost.

Chunks follow the document order, which makes the occurrence in the lowest chunk the earliest one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocover.llm.chunks import in_chunks, shuffle_partitions
from geocover.llm.hashing import GRAM_BASE, OTHER_BASE, Words, gram_hashes, gram_starts
from geocover.llm.packing import pack, shard_of, unpack

CELLS_PER_BYTE = 4
_ASK = "shard int, chunk int, cells binary"
_TOLD = "chunk int, shard int, again binary"
_SEEN = "shard int, chunk int, hashes binary, others binary, places binary, repeats binary"
_GONE = "chunk int, places binary"


def _in_order(table: pa.Table) -> pa.Table:
    """Rows by id, then text, so that every pass numbers the words of a chunk alike; null ids first."""
    table = table.select(["id", "text", "rest"]) if "rest" in table.column_names else table.select(["id", "text"])
    return table.take(pc.sort_indices(table, [("id", "ascending"), ("text", "ascending")], null_placement="at_start"))


def _cells(hashes: np.ndarray, shards: int, per_shard: int) -> np.ndarray:
    inside = ((hashes & np.uint64(0xFFFFFFFF)) * np.uint64(per_shard)) >> np.uint64(32)
    return shard_of(hashes, shards) * np.uint64(per_shard) + inside


def _by_shard(cells: np.ndarray, shards: int, per_shard: int) -> np.ndarray:
    return np.searchsorted(cells, np.arange(shards + 1, dtype=np.uint64) * np.uint64(per_shard))


def _same_as_previous(*keys: np.ndarray) -> np.ndarray:
    same = np.ones(max(0, len(keys[0])), dtype=bool)
    same[:1] = False
    for key in keys:
        same[1:] &= key[1:] == key[:-1]
    return same


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     window: int = 20) -> tuple[DataFrame, DataFrame]:
    """The documents in chunks, and per chunk the packed word positions where a repeated window starts."""
    chunks, parts, size = in_chunks(docs, id_col, text_col)
    n = max(shuffle_partitions(docs), parts // 2)
    per_shard = min(max(1024, -(-CELLS_PER_BYTE * size // n)), (1 << 32) - 1)

    def windows(table):
        words = Words(table.column("text"))
        starts = gram_starts(words.offsets, window)
        return words, starts, gram_hashes(words.hashes, window)[starts]

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        cells = np.unique(_cells(windows(_in_order(table))[2], n, per_shard))
        at = _by_shard(cells, n, per_shard)
        rows = [(s, key[0].as_py(), pack(cells[at[s]:at[s + 1]])) for s in range(n) if at[s] < at[s + 1]]
        return pa.table({"shard": pa.array([r[0] for r in rows], pa.int32()), "chunk": pa.array([r[1] for r in rows], pa.int32()),
                         "cells": pa.array([r[2] for r in rows], pa.binary())})

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        base, hits = np.uint64(key[0].as_py() * per_shard), np.zeros(per_shard, np.uint8)
        asked = [b.as_py() for b in table.column("cells")]
        for data in asked:
            cells = unpack(data) - base
            hits[cells] = np.minimum(hits[cells] + 1, 2)
        again = [np.packbits(hits[unpack(data) - base] > 1).tobytes() for data in asked]
        return pa.table({"chunk": table.column("chunk"), "shard": table.column("shard"), "again": pa.array(again, pa.binary())})

    def send(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        words, starts, hashes = windows(_in_order(table))
        own = _cells(hashes, n, per_shard)
        cells, times = np.unique(own, return_counts=True)
        maybe, at = times > 1, _by_shard(cells, n, per_shard)
        for shard, bits in zip(told.column("shard").to_pylist(), told.column("again").to_pylist()):
            a, b = at[shard], at[shard + 1]
            maybe[a:b] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a).astype(bool)
        picked = np.flatnonzero(maybe[np.searchsorted(cells, own)])
        places, first = starts[picked], hashes[picked]
        other = (gram_hashes(words.hashes, window, OTHER_BASE)[places] >> np.uint64(32)).astype(np.uint32)
        order = np.lexsort((other, first))
        places, first, other = places[order], first[order], other[order]
        inside = _same_as_previous(first, other)
        repeats, keep = np.sort(places[inside]), ~inside
        places, first, other = places[keep], first[keep], other[keep]
        at = np.searchsorted(shard_of(first, n), np.arange(n + 1, dtype=np.uint64))
        rows = [(s, pack(first[at[s]:at[s + 1]]), other[at[s]:at[s + 1]].tobytes(),
                 places[at[s]:at[s + 1]].astype(np.uint32).tobytes(), b"") for s in range(n) if at[s] < at[s + 1]]
        if len(repeats):
            rows.append((key[0].as_py() % n, b"", b"", b"", pack(repeats)))
        names = ("shard", "hashes", "others", "places", "repeats")
        columns = {name: pa.array([r[k] for r in rows], pa.binary() if k else pa.int32()) for k, name in enumerate(names)}
        columns["chunk"] = pa.array([key[0].as_py()] * len(rows), pa.int32())
        return pa.table(columns).select([c.split()[0] for c in _SEEN.split(", ")])

    def settle(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        rows = table.to_pylist()
        gone = [(r["chunk"], r["repeats"]) for r in rows if r["repeats"]]
        rows = [r for r in rows if r["hashes"]]
        if rows:
            parts = [unpack(r["hashes"]) for r in rows]
            first, owner = np.concatenate(parts), np.repeat(np.arange(len(rows)), [len(p) for p in parts])
            other = np.concatenate([np.frombuffer(r["others"], np.uint32) for r in rows])
            places = np.concatenate([np.frombuffer(r["places"], np.uint32) for r in rows])
            order = np.lexsort((other, first))  # stable, so the lowest chunk stays in front
            late = order[_same_as_previous(first[order], other[order])]
            late = late[np.lexsort((places[late], owner[late]))]
            at = np.searchsorted(owner[late], np.arange(len(rows) + 1))
            gone += [(r["chunk"], pack(places[late[a:b]])) for r, a, b in zip(rows, at[:-1], at[1:]) if a < b]
        return pa.table({"chunk": pa.array([g[0] for g in gone], pa.int32()), "places": pa.array([g[1] for g in gone], pa.binary())})

    plain = chunks.select("chunk", "id", "text", "rest")
    told = plain.groupBy("chunk").applyInArrow(ask, _ASK).groupBy("shard").applyInArrow(merge, _TOLD)
    seen = plain.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(send, _SEEN)
    return plain, seen.groupBy("shard").applyInArrow(settle, _GONE)


def _without(words: Words, covered: np.ndarray) -> pa.Array:
    """The words that are not covered, joined by one space, per text."""
    kept = np.flatnonzero(~covered)
    edge = np.zeros(len(words.raw) + 2, np.int8)
    edge[words.start[kept]] += 1
    owner = np.searchsorted(words.offsets, kept, side="right") - 1
    more = np.zeros(len(kept), np.int64)
    more[:-1] = owner[1:] == owner[:-1]
    np.subtract.at(edge, words.stop[kept] + more, 1)
    keep = np.cumsum(edge[:-2], dtype=np.int8).astype(bool)
    out = np.where((words.raw == 0x20) | ((words.raw >= 9) & (words.raw <= 13)), np.uint8(0x20), words.raw)[keep]
    before = np.concatenate([[0], np.cumsum(keep)])
    ends = np.concatenate([[0], before[words.ends]]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(out)).cast(pa.string())


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           window: int = 20, keep_untouched: bool = False) -> DataFrame:
    """Every input row with ``text_col`` cut down to the words that no earlier-seen window covers.

    A window is ``window`` consecutive words of one document; words are runs of characters other than space
    and tab to carriage return.  A word goes when a window covering it also starts earlier: in a document with
    a smaller id, or earlier in the same one.  Windows are judged on the input.  Kept words are joined by one
    space; with ``keep_untouched`` a text that loses nothing also keeps its white space.  Adds ``n_words`` and ``n_removed``, replacing columns of these names.  A null text stays null and
    counts no words; texts shorter than a window stay whole.  Rows with a null id come before all others and,
    like rows that share an id, count as separate documents in the order of their texts.
    """
    plain, gone = repeated_windows(docs, id_col, text_col, window)

    def cut(key: tuple, table: pa.Table, gone: pa.Table) -> pa.Table:
        table = _in_order(table)
        words = Words(table.column("text"))
        edge = np.zeros(len(words.hashes) + window + 1, np.int32)
        for data in gone.column("places").to_pylist():
            places = unpack(data).astype(np.int64)
            edge[places] += 1
            edge[places + window] -= 1
        covered = np.cumsum(edge)[:len(words.hashes)] > 0
        text = pc.if_else(pc.is_valid(table.column("text")), _without(words, covered), pa.scalar(None, pa.string()))
        removed = np.diff(np.concatenate([[0], np.cumsum(covered)])[words.offsets])
        if keep_untouched:
            text = pc.if_else(pa.array(removed > 0), text, table.column("text"))
        return pa.table({"rest": table.column("rest"), "text": text, "n_words": pa.array(words.counts.astype(np.int64)),
                         "n_removed": pa.array(removed.astype(np.int64))})

    rest = plain.schema["rest"].dataType.simpleString()
    out = plain.groupBy("chunk").cogroup(gone.groupBy("chunk")).applyInArrow(
        cut, f"rest {rest}, text string, n_words bigint, n_removed bigint")
    same = [F.col("text").alias(c) if c == text_col else F.col(f"rest.`{c}`") for c in docs.columns
            if c not in ("n_words", "n_removed")]
    return out.select(*same, "n_words", "n_removed")


def repeated_passages(spark, sf_dir: str) -> DataFrame:
    """Words of each document, how many sit in passages seen earlier, and a digest of the text that is left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
