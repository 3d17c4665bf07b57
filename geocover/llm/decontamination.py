"""Find training documents that hold a benchmark item, copied exactly, edited or partly reworded.

The rarer word pairs of an item are its seeds: where a document holds one, the words around it are aligned with the
item (Smith-Waterman on words), and the alignment's share of a perfect one is the score.  Of an item's commoner pairs
only so many are left out that a copy with words replaced or missing keeps a seed as long as it reaches the least score.  Regions with too few of the
item's words for the least score are left out first; that changes no result.  Items are taken in blocks of
bounded size, each sent to all tasks, so any number of items works with the same memory.  The corpus is read once
for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from geocover.llm.components import small_side
from geocover.llm.hashing import Words, gram_hashes, small_parts
from geocover.llm.mixing import count_words

GRAM = 2
MIN_WORDS = 5
BLOCK_WORDS = 500_000
PLACES_AT_ONCE = 2_000_000
_FILTER_BITS = 22


def spare_seeds(length: np.ndarray, min_score: float) -> np.ndarray:
    """How many word pairs of an item of so many words can go without losing a copy with words replaced or missing.

    With m words kept and e not, 2m - e is at least 2 * min_score * length, and each of the e breaks two pairs at most.
    That leaves the fewest pairs, length * (4 * min_score - 1) / 3 - 1, where m + e is the whole length.
    """
    return np.maximum(0, np.ceil(length * (4 * min_score - 1) / 3 - 1e-9).astype(np.int64) - 2)


class Seeds:
    """Word hashes of a block of items and their rarer n-grams, for quick look-up in documents."""

    def __init__(self, ids: list, items: list[np.ndarray], min_score: float):
        self.ids, self.items = ids, items
        grams = [gram_hashes(words, GRAM) for words in items]
        self.owner = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        self.place = np.concatenate([np.arange(len(g)) for g in grams])
        self.grams = np.concatenate(grams)
        _, same, times = np.unique(self.grams, return_inverse=True, return_counts=True)
        times = times[same]
        commonest = np.lexsort((-times, self.owner))
        rank = np.empty(len(times), dtype=np.int64)
        rank[commonest] = self.place  # places count up within each item, and so do ranks
        rare = np.flatnonzero((times == 1) | (rank >= spare_seeds(np.array([len(i) for i in items]), min_score)[self.owner]))
        order = rare[np.argsort(self.grams[rare], kind="stable")]
        self.grams, self.owner, self.place = self.grams[order], self.owner[order], self.place[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.maybe[self.grams >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Word indices of known n-grams, and the first entry of each in ``grams``."""
        grams = gram_hashes(words.hashes, GRAM)
        near = np.flatnonzero(self.maybe[grams >> np.uint64(64 - _FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.grams, grams[near]), len(self.grams) - 1)
        found = self.grams[at] == grams[near]
        near, at = near[found], at[found]
        doc = np.searchsorted(words.offsets, near, side="right") - 1
        inside = near + GRAM <= words.offsets[doc + 1]
        return near[inside], at[inside]


def align(item: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Best local alignment of ``item`` with each row of ``regions``, as a share of a perfect one.

    A matching word scores 2, a differing, added or missing word costs 1.
    """
    slope = np.arange(1, regions.shape[1] + 1, dtype=np.int32)
    above = np.zeros(regions.shape, np.int32)
    best = np.zeros(len(regions), np.int32)
    for word in item:
        row = np.where(regions == word, 2, -1).astype(np.int32)
        row[:, 1:] += above[:, :-1]
        np.maximum(row, above - 1, out=row)
        np.maximum(row, 0, out=row)
        row = np.maximum.accumulate(row + slope, axis=1) - slope
        np.maximum(best, row.max(axis=1), out=best)
        above = row
    return best / (2 * len(item))


def most_possible(item: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """No less than what ``align`` gives, for much less work: as if each word that the item has could match."""
    known = np.unique(item)
    at = np.minimum(np.searchsorted(known, regions), len(known) - 1)
    sums = np.cumsum(np.where(known[at] == regions, 2, -1), axis=1, dtype=np.int32)
    before = np.minimum.accumulate(np.pad(sums[:, :-1], ((0, 0), (1, 0))), axis=1)
    return np.minimum((sums - before).max(axis=1) / (2 * len(item)), 1.0)


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, min_score: float) -> Iterator[Seeds]:
    ids, items, held = [], [], 0
    for row in benchmark.select(F.col(f"`{item_col}`"), F.col(f"`{text_col}`")).toLocalIterator():
        words = Words(pa.array([row[1]], pa.string()), lower=True).hashes
        if len(words) < MIN_WORDS:
            continue
        if items and held + len(words) > BLOCK_WORDS:
            yield Seeds(ids, items, min_score)
            ids, items, held = [], [], 0
        ids.append(row[0])
        items.append(words)
        held += len(words)
    if items:
        yield Seeds(ids, items, min_score)


def _held_as_lines(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(id, item, score) where an item is a whole line of a text, white space and the case of A-Z aside."""
    def plain(text: Column) -> Column:
        return F.trim(F.regexp_replace(F.translate(text, ascii_uppercase, ascii_lowercase), r"[\x20\x09-\x0D]+", " "))

    lines = docs.select("id", F.explode(F.split("text", r"[\n\r]+")).alias("line")).select("id", plain(F.col("line")).alias("line"))
    wanted = items.select("item", plain(F.col("text")).alias("line"))
    return lines.join(small_side(wanted), "line").select("id", "item", F.lit(1.0).alias("score")).distinct()


def _search(docs: DataFrame, seeds, item_type: DataType, id_type: str, min_score: float) -> DataFrame:
    ids_type = to_arrow_type(item_type)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = seeds.value
        for batch in batches:
            done = 0
            for part in small_parts(batch.column("text")):
                ids, done = batch.column("id").slice(done, len(part)), done + len(part)
                words = Words(part, lower=True)
                places, firsts = known.hits(words)
                many = np.searchsorted(known.grams, known.grams[firsts], side="right") - firsts
                found: dict[tuple[int, int], float] = {}
                # A frequent word pair has a place in many items, so only so many places are looked at together.
                for some in np.split(np.arange(len(places)), np.flatnonzero(np.diff(np.cumsum(many) // PLACES_AT_ONCE)) + 1):
                    place, first, times = places[some], firsts[some], many[some]
                    entry = np.repeat(first, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    place = np.repeat(place, times)
                    owner, start = known.owner[entry], place - known.place[entry]
                    # One region per stretch of nearby starts: seeds of one copy agree on it, edits shift it a little.
                    doc = np.searchsorted(words.offsets, place, side="right") - 1
                    order = np.lexsort((start, doc, owner))
                    owner, doc, start = owner[order], doc[order], start[order]
                    length = np.array([len(i) for i in known.items])[owner]
                    new = np.ones(len(owner), dtype=bool)
                    slot = start // np.maximum(1, length // 4)
                    new[1:] = (owner[1:] != owner[:-1]) | (doc[1:] != doc[:-1]) | (slot[1:] != slot[:-1])
                    owner, doc, start = owner[new], doc[new], start[new]
                    edges = np.flatnonzero(np.diff(owner, prepend=-1, append=-1))
                    for a, b in zip(edges[:-1], edges[1:]):
                        item = known.items[owner[a]]
                        slack = len(item) // 2 + 2
                        rows = max(1, 2_000_000 // (len(item) + 2 * slack))
                        for c in range(a, b, rows):
                            at = start[c:min(b, c + rows), None] + np.arange(-slack, len(item) + slack)
                            low, high = (words.offsets[doc[c:min(b, c + rows)] + k][:, None] for k in (0, 1))
                            region = np.where((at >= low) & (at < high), words.hashes[np.clip(at, 0, len(words.hashes) - 1)],
                                              np.uint64(0))
                            likely = np.flatnonzero(most_possible(item, region) >= min_score)
                            for d, score in zip(doc[c + likely].tolist(), align(item, region[likely]).tolist()):
                                if score >= min_score:
                                    found[d, int(owner[a])] = max(score, found.get((d, int(owner[a])), 0))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array([d for d, _ in found])), pa.array([known.ids[i] for _, i in found], ids_type),
                         pa.array(list(found.values()), pa.float64())], ["id", "item", "score"])

    return docs.mapInArrow(search, f"id {id_type}, item {item_type.simpleString()}, score double")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", min_score: float = 0.5) -> DataFrame:
    """One row (``id_col``, ``item_col``, score) per document and benchmark item that it holds.

    The score is the share of a perfect alignment, from ``min_score`` to 1.  Case of A-Z is ignored.  Null and
    empty texts hold nothing.  Items of fewer than five words, which any text may hold by chance, are found where they
    are a whole line.  Copies with so many words put in between that hardly two stay in a row may be missed.  Rows that
    share an id are searched separately and may give the same pair more than once.
    """
    id_type, item_type = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType
    texts = docs.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{id_col}`").alias("id"))
    context = docs.sparkSession.sparkContext
    out = None
    items = benchmark.select(F.col(f"`{item_col}`").alias("item"), F.col(f"`{item_text_col}`").alias("text"))
    short = items.where(count_words(F.col("text")).between(1, MIN_WORDS - 1))
    if not short.isEmpty():
        out = _held_as_lines(texts, short)
    for seeds in _blocks(benchmark, item_col, item_text_col, min_score):
        found = _search(texts, context.broadcast(seeds), item_type, id_type, min_score)
        out = found if out is None else out.union(found)
    if out is None:
        out = docs.sparkSession.createDataFrame([], f"id {id_type}, item {item_type.simpleString()}, score double")
    return out.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "score")


def benchmark_leaks(spark, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how completely it is held."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
