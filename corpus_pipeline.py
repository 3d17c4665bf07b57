"""From raw documents to a training mix: five stages, each over everything that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocover.llm.components import small_side
from geocover.llm.decontamination import find_leaks
from geocover.llm.language import UNKNOWN, fit_languages, language_of
from geocover.llm.mixing import mix_documents
from geocover.llm.near_duplicates import link_near_duplicates
from geocover.llm.substring_dedup import drop_repeated_passages
from geocover.session import checkpoint_root, scratch_path

LEAST_LANGUAGE_SCORE = 0.5
BATCH_ROWS = 2000


def use_small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in smaller batches than the 10,000 rows that suit short values.

    A batch lies in memory several times, inside and outside the JVM.  The setting stays for the session, since a
    stage runs when its result is written.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(name))
    if not 0 < now <= BATCH_ROWS:
        spark.conf.set(name, str(BATCH_ROWS))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language and set ``lang`` to the recognised one."""
    use_small_batches(spark)
    found = docs.withColumn("lang", language_of(F.col("text"), fit_languages(docs)))
    known = found.where((F.col("lang.lang") != UNKNOWN) & (F.col("lang.score") >= LEAST_LANGUAGE_SCORE))
    return known.withColumn("lang", F.col("lang.lang"))


def unused_name(docs: DataFrame, name: str = "row_id") -> str:
    """A column name that the documents do not have."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Of rows that agree in id and text one stays.  Rows that share an id but not the text, or have none, are separate
    documents, which come after all others in the order of ids.
    """
    use_small_batches(spark)
    checkpoint_root(spark)
    row = unused_name(docs)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    without = docs.where("doc_id is null")
    rows = docs.withColumn(row, F.col("doc_id").cast("bigint"))
    if not repeated.isEmpty() or not without.isEmpty():
        repeated = small_side(repeated)
        late = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
        shared = docs.join(repeated, "doc_id", "left_semi").unionByName(without).dropDuplicates(["doc_id", "text"]).withColumn(row, late)
        rows = rows.where("doc_id is not null").join(repeated, "doc_id", "left_anti").unionByName(shared)
    others = link_near_duplicates(rows, row).where(F.col("component_id") != F.col(row)).select(row).distinct().checkpoint()
    return rows.join(small_side(others), row, "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    use_small_batches(spark)
    cut = drop_repeated_passages(docs, keep_untouched=True).where("n_removed < n_words or n_words = 0")
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
                          ).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, but no other text that has the same id."""
    use_small_batches(spark)
    checkpoint_root(spark)
    row = unused_name(docs)
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    leaks = find_leaks(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), row).select(row).distinct().checkpoint()
    return rows.join(small_side(leaks), row, "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix domains, languages and sources to their weights; ``epoch`` tells repeated passes apart."""
    return mix_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix from the documents in ``sf_dir``; each stage's result is stored in the checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
