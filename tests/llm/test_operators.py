"""Small documents with odd rows through each text operator. All texts are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_leaks, keep_one_of_each_group
from geocover.llm.decontamination import align, find_leaks
from geocover.llm.lm_scoring import score_texts
from geocover.llm.main_text import fit_weights, main_text
from geocover.llm.mixing import mix_sources
from geocover.llm.near_duplicates import link_near_duplicates
from geocover.llm.substring_dedup import drop_repeated_passages
from geocover.llm.top_products import top_products
from geocover.llm.url_filter import judge_urls

SCHEMA = "doc_id bigint, text string, chunk string"


def words(start, n):
    return " ".join(f"w{k}" for k in range(start, start + n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, words(0, 60), "a"), (2, words(0, 60), "b"), (3, words(0, 59) + " other", "c"), (4, None, None), (5, "", "d"),
            (6, " \n\t", "e"), (7, "one", "f"), (8, words(500, 30) + "\n" + words(10, 25), "g"), (None, words(900, 30), "h")]
    return spark.createDataFrame(rows, SCHEMA)


def test_repeated_passages(docs):
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in drop_repeated_passages(docs).collect()}
    assert got[1] == (words(0, 60), 60, 0) and got[2] == ("", 60, 60) and got[3] == ("other", 60, 59)
    assert got[4] == (None, 0, 0) and got[5] == ("", 0, 0) and got[7] == ("one", 1, 0)
    assert got[8] == (words(500, 30), 55, 25) and got[None][2] == 0


def test_near_duplicates(docs, spark):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_near_duplicates(docs).collect()}
    assert got[1] == (56, 1) and got[2] == (56, 1) and got[3] == (56, 1)
    assert got[4] == (0, 4) and got[5] == (0, 5) and got[7] == (1, 7) and got[None] == (26, None)
    assert link_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_leaks(docs, spark):
    items = spark.createDataFrame([(10, words(5, 20).upper()), (11, None), (12, "one"), (13, words(700, 20))], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.score for r in find_leaks(docs, items).collect()}
    assert {k for k, v in got.items() if v == 1} == {(1, 10), (2, 10), (3, 10), (7, 12)} and not {k for k in got if k[1] not in (10, 12)}


def test_short_items_are_found_as_lines(spark):
    texts = ["Intro\n what  IS\tthis?\r\nmore", "so what is this? more", "What is this?", "", None]
    items = spark.createDataFrame([(1, "what is this?"), (2, ""), (3, None)], "item_id bigint, text string")
    found = find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), items)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1.0), (2, 1, 1.0)]


def test_leaks_with_common_words(spark):
    """Every copy that aligns well enough is found, though most words are shared by all items."""
    rng = np.random.default_rng(11)
    common = [f"w{k}" for k in np.minimum(rng.zipf(1.3, 40_000), 3000)]
    items = [common[k * 50:k * 50 + int(n)] for k, n in enumerate(rng.integers(5, 50, 400))]
    texts = []
    for item in items:
        copy = [w if rng.random() > 0.25 else "" if rng.random() < 0.3 else f"new{rng.integers(1000)}" for w in item]
        texts.append(common[-60:] + [w for w in copy if w] + common[-130:-60])
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id bigint, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(docs, spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id bigint, text string")).collect()}
    codes = {w: k + 1 for k, w in enumerate({w for t in texts + items for w in t})}
    score = [align(np.array([codes[w] for w in item]), np.array([[codes[w] for w in text]]))[0] for item, text in zip(items, texts)]
    want = {(k, k) for k, s in enumerate(score) if s >= 0.5}
    assert len(want) > 200 and want <= got


@pytest.mark.parametrize("step", [3, 4])
def test_leaks_in_edited_copies(spark, step):
    item = words(0, 40).split()
    edited = [f"new{k}" if k % step == step - 1 else w for k, w in enumerate(item)]
    texts = spark.createDataFrame([(1, " ".join(edited)), (2, words(100, 40)), (3, words(0, 40))], "doc_id bigint, text string")
    found = find_leaks(texts, spark.createDataFrame([(7, words(0, 40))], "item_id bigint, text string"))
    assert {r.doc_id for r in found.collect()} == {1, 3}


def test_language_model_scores(docs):
    got = {r.doc_id: r for r in score_texts(docs).collect()}
    assert len(got) == 9 and got[4].mean_log_score is None and got[4].log_score == 0
    assert got[1].mean_log_score > got[None].mean_log_score


def test_language_model_uses_two_words_of_context(spark):
    # Both texts are made of known word pairs only; no other text has the triples of the second.
    known = ["a b c", "a b c", "x b y", "x b y"]
    texts = spark.createDataFrame(list(enumerate(known + ["a b c", "a b y"])), "doc_id bigint, text string")
    got = {r.doc_id: r.log_score for r in score_texts(texts).collect()}
    pairs = {r.doc_id: r.log_score for r in score_texts(texts, order=2).collect()}
    assert got[4] - got[5] > pairs[4] - pairs[5] + 0.5


def test_mix_fills_shortages_from_siblings(spark):
    rows = [(k, "x " * 10, "small" if k < 10 else "large") for k in range(100)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA), [F.col("chunk")], total=1000, max_epochs=2.0)
    counts = {r.chunk: r["count"] for r in mixed.groupBy("chunk").count().collect()}
    assert counts == {"small": 20, "large": 80}


@pytest.mark.parametrize("seed", range(4))
def test_mix_ends_within_half_a_text_of_the_budget(spark, seed):
    rows = [(k, "x " * (3000 if k == 0 else 100), "long" if k < 41 else "short") for k in range(120)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA), [F.col("chunk")], total=10_000, max_epochs=1.0, seed=seed)
    sums = {r.chunk: r.tokens for r in mixed.groupBy("chunk").agg(F.sum(F.length("text") / 2).alias("tokens")).collect()}
    assert abs(sums["long"] - 5000) <= 1500 and sums["short"] == 5000
    assert mixed.groupBy("doc_id").count().where("count > 1").isEmpty()


def test_mix_plans_stay_small_on_deep_trees(spark, monkeypatch):
    rows = [(k, "x " * 10, f"{k % 2}{k % 3}{k % 5}") for k in range(120)]
    texts = spark.createDataFrame(rows, SCHEMA)
    weights = spark.createDataFrame([("0", None, None, 3.0)], "l1 string, l2 string, l3 string, weight double")
    joins, store = [], type(texts).checkpoint

    def checkpoint(df, *args, **kwargs):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return store(df, *args, **kwargs)

    monkeypatch.setattr(type(texts), "checkpoint", checkpoint)
    mixed = mix_sources(texts, [F.substring("chunk", k, 1) for k in (1, 2, 3)], weights, total=1200, max_epochs=2.0)
    assert {r.top: r["count"] for r in mixed.groupBy(F.substring("chunk", 1, 1).alias("top")).count().collect()} == {"0": 90, "1": 30}
    assert 0 < max(joins) <= 10


def test_top_products(spark):
    rng = np.random.default_rng(3)
    table = [(k, [float(x) for x in rng.normal(size=8)]) for k in range(300)] + [(300, None), (301, [float("nan")] * 8)]
    vectors = spark.createDataFrame(table, "vec_id bigint, embedding array<double>")
    got = [(r.query_id, r["rank"], r.vec_id, r.score) for r in top_products(vectors, vectors.where("vec_id % 50 = 0")).collect()]
    whole = np.floor(np.array([v for _, v in table[:300]]) * 256).astype(int)
    want = []
    for q in range(0, 300, 50):
        best = sorted((-int(s), k) for k, s in enumerate(whole @ whole[q]) if k != q)[:5]
        want += [(q, r, k, -s) for r, (s, k) in enumerate(best, 1)]
    assert sorted(got) == want


def test_main_text():
    page = ("<html><head><title>t</title></head><body><nav><a href=x>Menu</a></nav><article><h1>Head &amp; line</h1><p>Some  text"
            "<p>More <b>text</b></p><div class='comments'>Nice</div></article><footer>End</footer>")
    assert main_text(page, {}) == "Head & line\nSome text\nMore text"
    assert main_text(None, {}) == main_text("", {}) == main_text("<p>", {}) == ""


@pytest.mark.parametrize("start", [
    "<html><head><title>t</title></head><body class='single right-sidebar'>", "<body><div class='has-header'>",
    "<html><head><title>t</title><meta charset=utf-8><body>", "<head><title>t</title>", "<body><form id=page>"])
def test_main_text_inside_any_page_frame(start):
    assert main_text(f"{start}<nav>Menu</nav><article><p>Some text</article><footer>End</footer>", {}) == "Some text"


@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_around_a_box(tag):
    box = "<div class='related'><ul>" + "<li><a href=x>Other page</a>" * 12 + "</ul></div>"
    page = f"<body><p>Site<nav>Menu</nav><{tag}><h1>A title of five words</h1>{box}<p>{words(0, 40)}</p>{box}<p>The end</{tag}><footer>End</footer>"
    assert main_text(page, {}) == f"A title of five words\n{words(0, 40)}\nThe end"


def test_main_text_learns_from_few_marked_pages(spark):
    page = f"<html><body><div class=top>{words(0, 20)}</div><article>{words(20, 40)}</article>"
    pages = [(f"{page}{k}",) for k in range(10)] + [(f"<p>{k}",) for k in range(5000)]
    assert fit_weights(spark.createDataFrame(pages, "html string"), most=10)["article"] > 0


def test_url_rules(spark):
    urls = ["http://WWW.Example.com/en/1", "http://a.example.com/en/", "http://x.net/es/a?b", "http://x.org/a", None, "no scheme"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert got[0] == ("www.example.com", "/en/1", "www.example.com/en/", "allow") and got[1][2:] == ("example.com/en/", "block")
    assert got[2] == ("x.net", "/es/a", "net/es/", "block") and got[4][:2] == got[5][:2] == ("", "")


@pytest.mark.parametrize("start", ["", "shop/", "shop/all/", "a/b/c/d/e/"])
def test_url_templates_at_any_depth(spark, start):
    urls = [(k, f"http://x.org/{start}{'spam' if k % 2 else 'good'}/{k}", k % 2 if k % 4 < 2 else None) for k in range(400)]
    urls += [(400, "http://y.org/" + "a/" * 300, None), (401, "http://y.org/spam/1", None), (402, None, None)]
    pages = spark.createDataFrame(urls, "page_id int, url string, label int")
    got = {r.page_id: r.verdict for r in judge_urls(pages, label=F.col("label")).collect()}
    assert got == {k: "block" if k < 400 and k % 2 else "allow" for k in range(403)}


def test_url_filter_of_an_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id int, url string")).count() == 0


def test_pipeline_keeps_other_texts_of_an_id(spark, workdir):
    rows = [(1, words(0, 40)), (2, words(0, 40)), (2, words(100, 40)), (2, words(100, 40)), (2, words(200, 40)), (3, words(300, 40))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = keep_one_of_each_group(spark, docs, workdir)
    want = [(1, words(0, 40)), (2, words(100, 40)), (2, words(200, 40)), (3, words(300, 40))]
    assert sorted(map(tuple, kept.collect())) == want
    spark.createDataFrame([(1, words(105, 20))], "item_id bigint, text string").write.parquet(f"{workdir}/benchmark.parquet")
    clean = drop_benchmark_leaks(spark, kept, workdir)
    assert sorted(map(tuple, clean.collect())) == [want[0], want[2], want[3]]


def test_pipeline_stages_keep_input_columns_and_rows_without_id(spark, workdir):
    rows = [(1, words(0, 40), "x"), (None, words(50, 40), "y"), (None, words(50, 40), "y"), (None, words(100, 40), "z"), (None, words(0, 40), "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row_id string")
    kept = keep_one_of_each_group(spark, docs, workdir)
    assert {tuple(r) for r in kept.collect()} == {rows[0], rows[1], rows[3]} and kept.count() == 3
    spark.createDataFrame([(1, words(105, 20))], "item_id bigint, text string").write.parquet(f"{workdir}/benchmark.parquet")
    assert {tuple(r) for r in drop_benchmark_leaks(spark, kept, workdir).collect()} == {rows[0], rows[1]}
    none = keep_one_of_each_group(spark, docs.limit(0), workdir)
    assert none.columns == docs.columns and none.count() == 0
