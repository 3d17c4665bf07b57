"""Near-duplicate groups against a comparison of all pairs, on made-up texts in chains, clusters and copies."""

import random

import numpy as np
import pytest

from geocover.llm.near_duplicates import link_near_duplicates, parity_sketch, sketch_distance


def grams(text, n):
    words = text.lower().split()
    return {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def by_all_pairs(texts, n, percent):
    sets = {k: grams(t or "", n) for k, t in texts}
    group = {k: k for k in sets}

    def top(k):
        while group[k] != k:
            k = group[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {k: (len(s), top(k)) for k, s in sets.items()}


def corpus(seed):
    """Clusters that drift away from their first text, one shared passage, exact copies, and short texts."""
    rng = random.Random(seed)

    def text(size):
        return [f"w{rng.randrange(300)}" for _ in range(size)]

    passage, out = text(40), []
    for _ in range(12):
        start = text(rng.choice([3, 8, 30, 90, 200]))
        for _ in range(rng.choice([1, 2, 6, 30])):
            start = list(start)
            for _ in range(rng.randrange(1 + len(start) // 60 + 1)):
                start[rng.randrange(len(start))] = f"w{rng.randrange(300)}"
            out.append(" ".join(start if rng.random() < 0.7 else start + passage))
    out += [" ".join(text(30) + passage) for _ in range(40)] + [rng.choice(out) for _ in range(30)] + ["a", "A", "", None, " ", "a b"]
    rng.shuffle(out)
    return list(enumerate(out))


@pytest.mark.parametrize("seed, n, percent", [(1, 4, 85), (2, 5, 80), (3, 4, 85)])
def test_equals_all_pairs(spark, seed, n, percent):
    texts = corpus(seed)
    got = link_near_duplicates(spark.createDataFrame(texts, "doc_id bigint, text string").repartition(3), n=n, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == by_all_pairs(texts, n, percent) and len(got) == len(texts)


def test_sketch_distance_never_exceeds_the_difference():
    rng = np.random.default_rng(1)
    for _ in range(300):
        both, left, right = (np.unique(rng.integers(0, 1 << 63, rng.integers(1, 400)).astype(np.uint64)) for _ in range(3))
        a, b = np.union1d(both, left), np.union1d(both, right)
        assert sketch_distance(parity_sketch(a), parity_sketch(b)) <= len(np.setxor1d(a, b))


def test_links_that_no_pivot_sees(spark):
    """Made-up texts: thirty that are too far from the last two to link, but share every part of them."""
    base = [f"w{k}" for k in range(100)]
    far = [[*base[:at], *(f"x{at}-{k}" for k in range(11)), *base[at + 11:]] for at in range(0, 90, 3)]
    texts = list(enumerate(" ".join(t) for t in [*far, base, [*base[:-1], "end"]]))
    got = link_near_duplicates(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == by_all_pairs(texts, 5, 80)


def test_few_shuffles(spark):
    """Each stage leaves files in every task's folder, so their number bounds the disk that many small tasks take."""
    context, texts = spark.sparkContext, corpus(1)
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    context.setJobGroup("few-shuffles", "near-duplicates")
    link_near_duplicates(docs).collect()
    context.setLocalProperty("spark.jobGroup.id", None)
    jobs = [context.statusTracker().getJobInfo(j) for j in context.statusTracker().getJobIdsForGroup("few-shuffles")]
    stages = {s for j in jobs for s in j.stageIds}
    assert len(stages) <= 165
