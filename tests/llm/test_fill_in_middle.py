"""Rearranged texts against a plain Python version, and exact round trips."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from geocover.llm.fill_in_middle import Settings, fill_in_middle, restore

UNITS = {"token": re.compile(r"[A-Za-z]+|[^A-Za-z]"), "character": re.compile(r"(?s).")}


def plainly(doc_id, text, how):
    units = UNITS[how.unit].findall(text or "")
    code = hashlib.sha256(f"{how.seed}:{doc_id}".encode()).hexdigest()
    draw = [int(code[k:k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted(d % (len(units) + 1) for d in draw[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    p, s, m = how.marks
    if not units or any(mark in text for mark in how.marks) or draw[2] % 100 >= how.rearranged:
        return len(units), "plain", None, None, text or ""
    if draw[3] % 100 < how.suffix_first:
        return len(units), "spm", len(prefix), len(middle), s + suffix + p + prefix + m + middle
    return len(units), "psm", len(prefix), len(middle), p + prefix + s + suffix + m + middle


@pytest.mark.parametrize("how", [Settings(), Settings(seed=7, unit="character", rearranged=100, suffix_first=50, marks=("[a", "(b", "*c"))])
def test_equals_plain_version_and_restores(spark, how):
    rng = random.Random(2)
    texts = ["".join(rng.choice(["ab", "C", " ", "\n", "é", "€", "😀", "<", "P>", "<S", ">", "9"]) for _ in range(rng.randrange(30))) for _ in range(600)]
    texts += [None, "", "é", "a", "<P>", "x" * 300_000 + "é" * 100_000, texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("form", F.lit("a column of the input"))
    made = docs.select("doc_id", "text", fill_in_middle(F.col("doc_id"), F.col("text"), how).alias("m"))
    rows = made.select("doc_id", "text", "m.*", restore(F.col("m.output"), F.col("m.form"), how).alias("again")).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plainly(r.doc_id, r.text, how)
        assert r.again == (r.text or "")


def test_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two three"), (None, "one two three")], "doc_id bigint, text string")
    made = docs.select(fill_in_middle(F.col("doc_id"), F.col("text")).alias("m"))
    assert len({r.m for r in made.collect()}) == 1 and made.limit(0).count() == 0
    assert docs.limit(0).select(fill_in_middle(F.col("doc_id"), F.col("text"))).count() == 0
