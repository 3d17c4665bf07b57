"""Mix sources to target weights under a token budget, by hierarchical budgeting.

Sources form a tree (say domain, language, source).  The budget flows from the root down: each node splits
its tokens among its children by weight, no child gets more than its texts can give in ``max_epochs`` passes,
and what a short child leaves goes to its siblings.  Only when all siblings are full does the shortage reach
the parent's siblings, since a node never asks for more than its whole subtree can give.

Each leaf then takes whole passes over its texts and, for the rest, the first texts of one more pass in a
seeded order.  The place to stop is found from token sums per range of that order, narrowed twice, so no task
ever sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocover.session import checkpoint_root

_STEP_BITS = 12


def count_words(text: Column) -> Column:
    """Runs of characters other than white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _same(left: str, right: str, columns: list[str]) -> Column:
    match = F.lit(True)
    for c in columns:
        match &= F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return match


def tree_budgets(leaves: DataFrame, levels: int, total: int | None, max_epochs: float) -> DataFrame:
    """Add ``budget`` to ``leaves`` (l1..ln, tokens, and a weight w1..wn of the node at each level)."""
    path = [f"l{k}" for k in range(1, levels + 1)]
    room = F.lit(float(max_epochs)) * F.sum("tokens")
    nodes = leaves.groupBy().agg(room.alias("room")).select(
        F.least("room", F.lit(float(total)) if total is not None else F.col("room") / max_epochs).alias("budget"))
    for k in range(1, levels + 1):
        group, name = path[:k - 1], path[:k]
        children = leaves.groupBy(*name).agg(room.alias("room"), F.max(f"w{k}").alias("weight"))
        joined = children.alias("c").join(nodes.alias("p"), _same("c", "p", group)).select("c.*", "p.budget")
        # Children that fill up come first: each is full if its room is below its share of what is left there.
        key = F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(F.lit(float("inf")))
        by = Window.partitionBy(*group).orderBy("key", *name)
        rest = joined.withColumn("key", key).withColumns({
            "left": F.col("budget") - F.coalesce(F.sum("room").over(by.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
            "weights": F.sum("weight").over(by.rowsBetween(0, Window.unboundedFollowing))})
        rate = F.when(F.col("weights") > 0, F.greatest("left", F.lit(0.0)) / F.col("weights")).otherwise(0.0)
        rest = rest.withColumn("rate", rate).withColumn("open", F.col("key") > F.col("rate"))
        level = F.min(F.when(F.col("open"), F.struct("key", *name, "rate"))).over(Window.partitionBy(*group))["rate"]
        nodes = rest.withColumn("level", level).select(
            *name, F.when(F.col("open"), F.col("level") * F.col("weight")).otherwise(F.col("room")).alias("budget"))
    return leaves.alias("c").join(nodes.alias("p"), _same("c", "p", path)).select("c.*", "p.budget")


def _stop(keyed: DataFrame, plan: DataFrame, path: list[str]) -> DataFrame:
    """Add ``stop`` to ``plan``: the order key before which texts belong to the leaf's unfinished pass; null for all."""
    inside = keyed.alias("d").join(plan.where("rest > 0").alias("p"), _same("d", "p", path)).select(
        *[f"d.{c}" for c in path], "d.tokens", F.xxhash64("d.key", "p.passes").alias("order"), "p.rest")
    for shift in (64 - _STEP_BITS, 64 - 2 * _STEP_BITS, 0):
        sums = inside.withColumn("part", F.shiftright("order", shift)).groupBy(*path, "part").agg(
            F.sum("tokens").alias("tokens"), F.min("rest").alias("rest"), F.max("order").alias("last"))
        so_far = F.sum("tokens").over(Window.partitionBy(*path).orderBy("part"))
        sums = sums.withColumn("so_far", so_far)
        if not shift:
            break
        # Stored, since the next step reads ``inside`` again: unstored, the query plan would double with each step.
        cut = sums.where(F.col("so_far") > F.col("rest")).groupBy(*path).agg(
            F.min(F.struct("part", (F.col("rest") - F.col("so_far") + F.col("tokens")).alias("rest"))).alias("cut")).checkpoint()
        inside = inside.alias("d").join(cut.alias("p"), _same("d", "p", path)).where(
            F.shiftright("d.order", shift) == F.col("p.cut.part")).select(
            *[f"d.{c}" for c in path], "d.tokens", "d.order", F.col("p.cut.rest").alias("rest"))
    # Everything before the first text that does not fit is taken, and that text too if the leaf then ends nearer to its budget.
    nearer = F.col("so_far") - F.col("rest") < F.col("rest") - (F.col("so_far") - F.col("tokens"))
    first_out = sums.where(F.col("so_far") > F.col("rest")).groupBy(*path).agg(
        F.min(F.struct("part", nearer.cast("int").alias("more"))).alias("out")).select(*path, (F.col("out.part") + F.col("out.more")).alias("stop"))
    return plan.alias("c").join(first_out.alias("p"), _same("c", "p", path), "left").select("c.*", "p.stop")


def mix_sources(docs: DataFrame, levels: list[Column], weights: DataFrame | None = None, total: int | None = None,
                max_epochs: float = 4.0, seed: int = 0, tokens: Column | None = None, id_col: str = "doc_id",
                text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The chosen texts, once per pass: ``keep`` (default all input columns) and ``epoch``, from 0.

    ``levels`` are string columns from the root's children down to the leaves; null is a value like any other.
    ``weights`` has columns l1..ln and weight; a row with nulls from some level on weighs the node above it, and
    nodes without a row weigh 1.  ``total`` tokens are asked for, by default as many as ``docs`` has; where the
    whole tree holds fewer than that in ``max_epochs`` passes, all of them are taken.  ``tokens`` counts a text's
    tokens, by default its words.  Texts without tokens belong to every whole pass.  A leaf stops before or
    after the text that crosses its budget, whichever is nearer.  Rows that agree in id and text share a place in the order.
    """
    checkpoint_root(docs.sparkSession)
    path = [f"l{k}" for k in range(1, len(levels) + 1)]
    key = F.xxhash64(F.lit(seed), F.col(f"`{id_col}`"), F.crc32(F.coalesce(F.col(f"`{text_col}`").cast("binary"), F.lit(b""))))
    size = count_words(F.col(f"`{text_col}`")) if tokens is None else tokens
    named = [c.cast("string").alias(n) for c, n in zip(levels, path)]
    keyed = docs.select(*named, key.alias("key"), size.alias("tokens")).checkpoint()
    leaves = keyed.groupBy(*path).agg(F.sum("tokens").alias("tokens"))
    for k in range(1, len(path) + 1):
        if weights is None:
            leaves = leaves.withColumn(f"w{k}", F.lit(1.0))
            continue
        deeper = F.lit(True)
        for c in path[k:]:
            deeper &= F.col(c).isNull()
        given = weights.where(deeper & F.col(f"l{k}").isNotNull()).groupBy(*path[:k]).agg(F.max("weight").alias("weight"))
        leaves = leaves.alias("c").join(given.alias("p"), _same("c", "p", path[:k]), "left").select(
            "c.*", F.coalesce("p.weight", F.lit(1.0)).cast("double").alias(f"w{k}"))
    # One row per leaf, which every level of the tree reads.
    plan = tree_budgets(leaves.checkpoint(), len(path), total, max_epochs).withColumn(
        "passes", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1)).withColumn(
        "rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("passes") * F.col("tokens"))).checkpoint()
    plan = _stop(keyed, plan, path).select(*path, "passes", "rest", "stop").checkpoint()

    texts = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"), *named, key.alias("key"))
    order = F.xxhash64("d.key", "p.passes")
    started = (F.col("p.rest") > 0) & (F.col("p.stop").isNull() | (order < F.col("p.stop")))
    last = F.col("p.passes") - F.when(started, 0).otherwise(1)
    chosen = texts.alias("d").join(plan.alias("p"), _same("d", "p", path)).where(last >= 0)
    return chosen.select("d.row", F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("epoch")).select(
        *[F.col(f"row.`{c}`") for c in keep or docs.columns if c != "epoch"], "epoch")


# Shares of the training mix: half for the first, large crawl and half for the smaller collections, and inside
# each of them English twice as heavy as any other language.
CRAWL_SOURCE = "src0"
MIX = [("crawl", None, None, 0.5), ("collections", None, None, 0.5), ("crawl", "en", None, 2.0), ("collections", "en", None, 2.0)]


def mix_documents(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Documents mixed by domain, language and source to the weights in ``MIX``, as many tokens as there are."""
    domain = F.when(F.col("source") == CRAWL_SOURCE, "crawl").otherwise("collections")
    weights = docs.sparkSession.createDataFrame(MIX, "l1 string, l2 string, l3 string, weight double")
    return mix_sources(docs, [domain, F.col("lang"), F.col("source")], weights, keep=keep)


def mixed_documents(spark, sf_dir: str) -> DataFrame:
    """The training mix over all documents: one row per chosen document and pass."""
    return mix_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), keep=["doc_id", "lang", "source"])
