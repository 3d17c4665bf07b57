"""Language-model scores against a plain Python version, on made-up texts."""

import math
import random
from collections import Counter

import pytest

from geocover.llm.lm_scoring import score_texts


def plainly(texts, order):
    words = {k: (t or "").lower().split() for k, t in texts}
    per_text = {k: Counter(tuple(w[i:i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1)) for k, w in words.items()}
    total, size = sum(per_text.values(), Counter()), sum(map(len, words.values()))
    out = {}
    for k, w in words.items():
        others, score = {g: total[g] - c for g, c in per_text[k].items()}, 0.0
        for i in range(len(w)):
            longest = min(order, i + 1)
            for n in range(longest, 0, -1):
                seen = others[tuple(w[i - n + 1:i + 1])]
                if seen:
                    context = others[tuple(w[i - n + 1:i])] if n > 1 else size
                    score += math.log(seen / max(context, seen)) + math.log(0.4) * (longest - n)
                    break
            else:
                score += math.log(0.5 / size) + math.log(0.4) * (longest - 1)
        out[k] = len(w), score
    return out


@pytest.mark.parametrize("seed, order", [(1, 3), (2, 2), (3, 1)])
def test_equals_plain_version(spark, seed, order):
    rng = random.Random(seed)
    texts = [" ".join(rng.choice(["a", "B", "c", "é", "dd", f"x{rng.randrange(40)}"]) for _ in range(rng.randrange(40))) for _ in range(150)]
    texts = list(enumerate([*texts, texts[0], None, "", "only"]))
    got = {r.doc_id: (r.n_words, r.log_score) for r in score_texts(spark.createDataFrame(texts, "doc_id bigint, text string"), order=order).collect()}
    want = plainly(texts, order)
    assert got.keys() == want.keys()
    for k, (words, score) in want.items():
        assert got[k] == (words, pytest.approx(score, rel=1e-9, abs=1e-9))
