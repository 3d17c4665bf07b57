"""Link near-duplicate documents: an exact set-similarity join on parity sketches.

A document is the set of its word n-grams.  Two sets of a and b n-grams reach the similarity s only if at most
D = (1 - s) / (1 + s) * (a + b) n-grams are in one of them alone.  The sketch deals the n-grams out to more than
D blocks by hash and XORs the bits of each block's n-grams, so every n-gram in one set alone changes one block:
the number of blocks that differ never exceeds the symmetric difference.  By the pigeonhole principle two
similar documents then agree in some blocks, and those are the join keys.  The number of blocks depends on the
size, so sizes are banded such that similar documents share a band.  Candidates whose whole sketches, with more bits
than n-grams, have too great a Hamming distance go; the others are verified on their texts.  Documents with equal sets are compared once.

Documents that share a key form a group.  A small group is compared in pairs.  In a large one every document is
compared with one pivot; two that the pivot does not connect can only link if they share many n-grams in which
both differ from it, and rare ones among these lead to the pairs still to compare.  No group is expanded into
all its pairs, and no link between two components is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocover.llm.chunks import shuffle_partitions
from geocover.llm.components import small_side
from geocover.llm.hashing import Words, gram_hashes, scramble, small_parts
from geocover.llm.packing import pack, shard_of, unpack
from geocover.operators.components import connected_components
from geocover.session import checkpoint_root

SMALL_GROUP = 4
PART_BYTES = 2 << 20
PAIRS_AT_ONCE = 256
SHARD_BYTES = 8 << 20  # of text for each group of keys, which take about as much space


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text is one n-gram, an empty one has none."""
    words = Words(texts, lower=True)
    grams = gram_hashes(words.hashes, n)
    for a, b in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if b - a >= n:
            yield np.unique(grams[a:b - n + 1])
        else:
            yield gram_hashes(words.hashes[a:b], b - a) if b > a else grams[:0]


def set_hash(grams: np.ndarray) -> int:
    """A 64-bit hash of a set, as a signed number."""
    return int(np.add.reduce(scramble(grams), dtype=np.uint64).astype(np.int64)) if len(grams) else 0


class Bands:
    """Size bands for a similarity of ``percent``, and the sketch blocks of a set in its two bands."""

    def __init__(self, percent: int):
        self.width = math.log(100 / percent) * (1 + 1e-9)
        self.apart = (100 - percent) / (100 + percent)

    def keys(self, grams: np.ndarray) -> np.ndarray:
        """Hashes of (band, block, bits); equal for two sets in a block where their sketches agree.

        A similar set agrees in more than ``spare`` blocks.  So each set can leave out its first ``spare`` blocks
        in an order that all sets share: those with the fewest n-grams, which say the least.
        """
        if not len(grams):
            return grams
        own, out = int(math.log(len(grams)) / self.width), []
        code = scramble(grams)
        for band in (own, own + 1):
            most = int(2 * self.apart * math.exp((band + 1) * self.width) + 1e-6)
            spare = 1 + most // 4
            blocks = most + 1 + spare
            block = shard_of(grams, blocks).astype(np.int64)
            first = np.flatnonzero(np.diff(block, prepend=-1))
            bits = np.zeros(blocks, np.uint64)
            bits[block[first]] = np.bitwise_xor.reduceat(code, first)
            kept = np.lexsort((bits, np.bincount(block, minlength=blocks)))[spare:].astype(np.uint64)
            out.append(scramble(bits[kept] ^ scramble(kept + np.uint64((band + 1) << 32))))
        return np.concatenate(out)


def parity_sketch(grams: np.ndarray) -> bytes:
    """The parity of the number of n-grams in each of two to four times as many cells as there are n-grams."""
    cells = max(64, 2 << (len(grams) - 1).bit_length())
    odd = np.bincount((grams & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def sketch_distance(left: bytes, right: bytes) -> int:
    """Cells that differ between two sketches, at most the number of n-grams in one set alone; the longer one is folded."""
    a, b = (np.frombuffer(x, np.uint8) for x in sorted((left, right), key=len))
    while len(b) > len(a):
        b = b[:len(b) // 2] ^ b[len(b) // 2:]
    return int(np.bitwise_count(a ^ b).sum())


def describe_sets(docs: DataFrame, n: int) -> DataFrame:
    """(id, n_shingles, set_id, sketch) per row of ``docs`` (id, text); equal sets have equal set ids, empty ones null."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), set_hash(s), parity_sketch(s)) if len(s) else (0, None, None)
                    for part in small_parts(batch.column("text"), PART_BYTES) for s in shingle_sets(part, n)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *[pa.array([s[k] for s in sets], kind) for k, kind in enumerate([pa.int64(), pa.int64(), pa.binary()])]],
                ["id", "n_shingles", "set_id", "sketch"])

    return docs.select("id", "text").mapInArrow(describe, "id bigint, n_shingles bigint, set_id bigint, sketch binary")


def candidate_pairs(docs: DataFrame, n: int, percent: int, shards: int) -> DataFrame:
    """(a, b, wide): ids that agree in a sketch block; ``wide`` if their group was compared with a pivot only.

    Keys are dealt out to ``shards`` groups, each of which fits into one task.
    """
    bands = Bands(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in small_parts(batch.column("text"), PART_BYTES):
                ids, done = batch.column("id").slice(done, len(part)).to_numpy(zero_copy_only=False), done + len(part)
                keys = [bands.keys(s) for s in shingle_sets(part, n)]
                owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
                key = np.concatenate(keys)
                order = np.argsort(key)
                key, owner = key[order], owner[order]
                at = np.searchsorted(shard_of(key, shards), np.arange(shards + 1, dtype=np.uint64))
                rows = []
                for s in np.flatnonzero(np.diff(at)).tolist():
                    used, which = np.unique(owner[at[s]:at[s + 1]], return_inverse=True)
                    rows.append((s, pack(key[at[s]:at[s + 1]]), which.astype(np.uint16 if len(used) < 65536 else np.uint32).tobytes(),
                                 ids[used].astype(np.int64).tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.binary() if k else pa.int32())
                                                  for k in range(4)], ["shard", "keys", "which", "ids"])

    def match(key: tuple, table: pa.Table) -> pa.Table:
        keys, ids = [], []
        for row in table.to_pylist():
            known, owners = unpack(row["keys"]), np.frombuffer(row["ids"], np.int64)
            keys.append(known)
            ids.append(owners[np.frombuffer(row["which"], np.uint16 if len(owners) < 65536 else np.uint32)])
        return group_pairs(np.concatenate(keys), np.concatenate(ids))

    sketches = docs.where("id is not null").select("id", "text").mapInArrow(sketch, "shard int, keys binary, which binary, ids binary")
    return sketches.groupBy("shard").applyInArrow(match, "a bigint, b bigint, wide boolean")


def group_pairs(keys: np.ndarray, ids: np.ndarray) -> pa.Table:
    """Distinct pairs to compare in groups of equal keys: all in small groups, else each id with the smallest."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
    keys, ids = keys[new], ids[new]
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
    size = np.diff(np.append(first, len(keys)))
    size, first = np.repeat(size, size), np.repeat(first, size)
    wide = size > SMALL_GROUP
    found = [(ids[first[wide]], ids[wide], True)]
    for step in range(1, SMALL_GROUP):
        left = np.arange(max(0, len(keys) - step))
        left = left[~wide[left] & (first[left] == first[left + step])]
        found.append((ids[left], ids[left + step], False))
    a, b = (np.concatenate([f[k] for f in found]) for k in (0, 1))
    flag = np.repeat([f[2] for f in found], [len(f[0]) for f in found])
    order = np.lexsort((~flag, b, a))
    a, b, flag = a[order], b[order], flag[order]
    keep = a != b
    keep[1:] &= (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return pa.table({"a": a[keep], "b": b[keep], "wide": flag[keep]})


def _reach(percent: int) -> float:
    """Two documents whose differing n-grams exceed this share of both sizes together cannot both link to a third."""
    return (100 - percent) / (100 + percent) * (1 + 100 / percent)


def may_be_near(percent: int):
    """A column function of two sketches and set sizes: false where a document cannot link to both of them."""
    most = _reach(percent)

    @F.arrow_udf("boolean")
    def near(left: pa.Array, right: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array([sketch_distance(a, b) <= most * n for a, b, n in zip(left.to_pylist(), right.to_pylist(), sizes.to_pylist())], pa.bool_())

    return near


def compare(n: int, percent: int):
    """A column function of two texts: whether they link, the second one's size, and where ``wide`` asks for it
    the n-grams in one text alone, unless the texts are so far apart that nothing can link to both.
    """
    far = _reach(percent)

    @F.arrow_udf("struct<linked:boolean,size:int,apart:array<bigint>>")
    def compared(left: pa.Array, right: pa.Array, wide: pa.Array) -> pa.Array:
        linked, size, apart = [], [], []
        sets = (pair for at in range(0, len(left), PAIRS_AT_ONCE)
                for pair in zip(*(shingle_sets(side.slice(at, PAIRS_AT_ONCE), n) for side in (left, right))))
        for (a, b), more in zip(sets, wide.to_pylist()):
            differ = np.setxor1d(a, b, assume_unique=True)
            union = (len(a) + len(b) + len(differ)) // 2
            linked.append(100 * (union - len(differ)) >= percent * union)
            size.append(len(b))
            apart.append(differ.astype(np.int64) if more and len(differ) <= far * (len(a) + len(b)) else None)
        return pa.StructArray.from_arrays([pa.array(linked, pa.bool_()), pa.array(size, pa.int32()), pa.array(apart, pa.list_(pa.int64()))],
                                          ["linked", "size", "apart"])

    return compared


def own_grams(n: int):
    """A column function: the distinct n-gram hashes of a text."""
    @F.arrow_udf("array<bigint>")
    def grams(texts: pa.Array) -> pa.Array:
        return pa.array([s.astype(np.int64) for part in small_parts(texts, PART_BYTES) for s in shingle_sets(part, n)], pa.list_(pa.int64()))

    return grams


def missed_by_pivots(compared: DataFrame, alone: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """(a, b): pairs that may link though they were only compared with a pivot, from different components.

    ``alone`` has the documents (b) that a pivot does not link to, with all their n-grams (own), once each.

    With D as above, two documents near their pivot that link differ from each other in D n-grams at most, so
    they share most of those in which each differs from the pivot.  If one is far from it, the pivot links
    neither, and they share most of their own n-grams.

    So two documents that link share at least so many of these n-grams, seen from the one with fewer of them
    (``fewer``) and from the other (``more``).  In an order by frequency, each can leave out fewer than that from
    the common end.  At the first n-gram that two documents share, both must have enough left for the number that
    the pair needs.  Only n-grams that several documents have are dealt out, as a hash with their pivot.
    """
    apart = (100 - percent) / (100 + percent)
    n, most = F.col("n"), F.col("size") * (apart * (1 + 100 / percent))
    near = compared.where("apart is not null").select(F.col("a").alias("pivot"), "b", "size", F.size("apart").alias("n"), F.col("apart").alias("grams")).withColumns(
        {"fewer": F.greatest(n - most / 2, n * ((1 - apart) / 2)), "more": n - most})
    far = alone.select(F.lit(None).cast("bigint").alias("pivot"), "b", F.size("own").alias("size"), F.size("own").alias("n"), F.col("own").alias("grams")).withColumns(
        {"fewer": n * (1 - apart), "more": n * (percent / 100)})
    rows = near.union(far).withColumn("gram", F.explode("grams")).withColumn("gram", F.xxhash64("pivot", "gram")).drop("grams")
    shared = small_side(rows.groupBy("gram").agg(F.count("*").alias("times")).where("times > 1").checkpoint())
    own = Window.partitionBy("pivot", "b")
    ranked = rows.join(shared, "gram").withColumn("place", n - F.count("*").over(own) + F.row_number().over(own.orderBy("times", "gram")))
    named = ranked.where(F.col("place") <= n - F.greatest(F.lit(1), F.ceil(F.col("more") - 1e-6)) + 1).join(
        small_side(components.withColumnRenamed("id", "b")), "b", "left").select(
        "gram", "b", "size", "n", "fewer", "place", F.coalesce("component", "b").alias("component")).checkpoint()
    s, l = named.where(F.col("place") <= n - F.greatest(F.lit(1), F.ceil(F.col("fewer") - 1e-6)) + 1).alias("s"), named.alias("l")
    least = (F.col("s.n") + F.col("l.n") - apart * (F.col("s.size") + F.col("l.size"))) / 2
    pairs = s.join(l, (F.col("s.gram") == F.col("l.gram")) & (F.struct("s.n", "s.b") < F.struct("l.n", "l.b"))
                   & (F.col("s.component") != F.col("l.component"))
                   & (1 + F.least(F.col("s.n") - F.col("s.place"), F.col("l.n") - F.col("l.place")) >= least - 1e-6))
    return pairs.select(F.least("s.b", "l.b").alias("a"), F.greatest("s.b", "l.b").alias("b")).distinct()


def similar_sets(docs: DataFrame, sets: DataFrame, owner_of: DataFrame, n: int, percent: int) -> DataFrame:
    """(id, component) for the owners that links between different sets connect.

    ``sets`` comes from ``describe_sets``; ``owner_of`` has the smallest id (owner) with the same set for each id.
    """
    def texts_of(needed: DataFrame) -> DataFrame:
        return docs.select("id", "text").join(small_side(needed.distinct().checkpoint()), "id")

    def ends(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.col("a").alias("id")).union(pairs.select("b"))

    def verify(pairs: DataFrame) -> DataFrame:
        texts = texts_of(ends(pairs))
        both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a")
                .join(texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b"))
        return both.select("a", "b", compare(n, percent)("left", "right", "wide").alias("c")).select("a", "b", "c.*").checkpoint()

    # Most ids own their only set.  Copies of a set that another document owns bring nothing new.
    others = owner_of.groupBy("id").agg(F.min("owner").alias("b"), F.max("owner").alias("a"), F.max(F.col("id") == F.col("owner")).alias("owns")).where(
        "a <> b or not owns").checkpoint()
    several = small_side(owner_of.join(small_side(others.where("a <> b").select("id", "b")), "id").checkpoint())
    links = several.select(F.col("owner").alias("a"), "b").where("a <> b")
    single = docs.join(small_side(others.where("not owns").select("id")), "id", "left_anti")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(shuffle_partitions(docs), math.ceil(size / SHARD_BYTES))
    left, right = (several.select(F.col("id").alias(c), F.col("owner").alias(f"{c}_owner")) for c in "ab")
    pairs = (candidate_pairs(single, n, percent, shards).join(left, "a", "left").join(right, "b", "left")
             .select(F.coalesce("a_owner", "a").alias("a"), F.coalesce("b_owner", "b").alias("b"), "wide").where("a <> b")
             .groupBy("a", "b").agg(F.max("wide").alias("wide")).checkpoint())

    sketches = sets.where("set_id is not null").join(small_side(ends(pairs).distinct().checkpoint()), "id").select("id", "n_shingles", "sketch")
    a, b = (sketches.select(F.col("id").alias(c), F.col("n_shingles").alias(f"{c}_size"), F.col("sketch").alias(f"{c}_sketch")) for c in "ab")
    near = may_be_near(percent)("a_sketch", "b_sketch", F.col("a_size") + F.col("b_size"))
    compared = verify(pairs.join(a, "a").join(b, "b").where(near).select("a", "b", "wide").distinct().checkpoint())
    linked = compared.where("linked").select("a", "b")
    components = connected_components(links.union(linked))
    alone = pairs.where("wide").join(small_side(linked), ["a", "b"], "left_anti").select(F.col("b").alias("id"))
    alone = texts_of(alone).select(F.col("id").alias("b"), own_grams(n)("text").alias("own")).checkpoint()
    missed = missed_by_pivots(compared, alone, components, percent).withColumn("wide", F.lit(False)).checkpoint()
    more = verify(missed).where("linked").select("a", "b")
    return components if more.isEmpty() else connected_components(more.union(components))


def link_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                         percent: int = 80) -> DataFrame:
    """``id_col``, n_shingles and component_id of every row: its number of n-grams and its group's smallest id.

    Two documents link when their sets of word n-grams reach a Jaccard similarity of ``percent`` per cent; a
    group is everything that links lead to.  Case of A-Z is ignored; a text shorter than ``n`` words is one
    n-gram.  Null and blank texts have none and stay alone.  Ids are whole numbers; rows that share an id count
    as one document that links wherever one of its texts does.  Rows with a null id stay without a component.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{text_col}`").alias("text"))
    sets = describe_sets(texts, n).checkpoint()
    known = sets.where("id is not null and set_id is not null")
    owners = known.groupBy("set_id").agg(F.min("id").alias("owner")).checkpoint()
    owner_of = known.join(owners, "set_id").select("id", "owner").distinct().checkpoint()
    groups = similar_sets(texts, sets, owner_of, n, percent)
    groups = owner_of.join(small_side(groups), F.col("owner") == groups["id"], "left").groupBy(owner_of["id"]).agg(
        F.min(F.coalesce("component", "owner")).alias("component"))
    return sets.join(groups, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def near_duplicate_groups(spark, sf_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are alike to 85 per cent or more."""
    return link_near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), n=4, percent=85)
