"""Main text of web pages: the stretch of the page with the highest sum of word and tag scores.

Words score positive and tags negative.  Labelled pages, which mark their main text with ``article`` or
``main``, tell how likely words inside each kind of element belong to it; that moves a word's score up or down.
One pass over the page finds the stretch with the highest sum.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements whose content is never text of the page.
SILENT = ("script", "style", "title", "noscript", "template", "svg", "textarea", "select", "iframe", "object")
# Elements, and words in an element's class or id, that never hold main text.
ASIDE = {"nav", "aside", "footer", "header", "form", "button", "menu", "dialog"}
ASIDE_NAMES = re.compile(r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|comments?|cookies?|footer|header|menu|nav\w*|notice|promo|"
                         r"related|share|sidebar|social|sponsor\w*)(?:$|[\s_-])", re.I)
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "s", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that are tracked until they close; the others (p, li, headings, ...) often are not closed.
CONTAINERS = ASIDE | {"html", "body", "article", "main", "section", "div", "ul", "ol", "dl", "table", "figure", "blockquote"}
LABELS = {"article", "main"}
PAGE = {"html", "body"}
WORD, TAG, OUTSIDE = 1.0, -0.5, -20.0

_TOKEN = re.compile(r"<!--(?:(?!-->).)*+(?:-->)?|<(?P<silent>" + "|".join(SILENT) + r")\b(?:(?!</(?P=silent)\b).)*+(?:</(?P=silent)[^>]*+>?)?"
                    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>?|<[!?][^>]*+>?", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Element:
    """A container of a page: its kind (tag and names), and whether it is an aside."""

    __slots__ = ("tag", "kind", "aside")

    def __init__(self, tag: str, names: str):
        self.tag, self.kind = tag, f"{tag}.{names}" if names else tag
        self.aside = tag in ASIDE or tag not in PAGE and bool(ASIDE_NAMES.search(names))


def read_page(page: str) -> list[tuple[str, tuple[Element, ...], bool]]:
    """The page's pieces in order: (text, open containers, whether a block starts), with text "" for a tag.

    Names such as "has-header" or "right-sidebar" also stand on elements around the main text.  So an element
    that holds an article or main is no aside by its names, nor is a form around the whole page.
    """
    pieces: list[tuple[str, tuple[Element, ...], bool]] = []
    opened: tuple[Element, ...] = ()
    at, block = 0, True
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            pieces.append((html.unescape(page[at:token.start()]), opened, block))
            block = False
        at, tag = token.end(), (token["tag"] or "").lower()
        if tag == "br":
            pieces.append((" ", opened, False))
        if not tag or tag in INLINE:
            continue
        block = True
        pieces.append(("", opened, True))
        if tag in CONTAINERS:
            if not token["end"]:
                names = " ".join(filter(None, (n for m in _NAMES.findall(token["rest"]) for n in m)))
                new = Element(tag, names)
                if tag in LABELS and not new.aside:
                    for outer in opened:
                        outer.aside = outer.tag in ASIDE and outer.tag != "form"
                opened += (new,)
            else:
                match = [k for k, element in enumerate(opened) if element.tag == tag]
                opened = opened[:match[-1]] if match else opened
    if at < len(page):
        pieces.append((html.unescape(page[at:]), opened, block))
    return pieces


def text_containers(pieces: list[tuple[str, tuple[Element, ...], bool]]) -> set[Element]:
    """Each article and main; on pages without them, the innermost element with most of the page's words."""
    marked = {element for _, opened, _ in pieces for element in opened if element.tag in LABELS}
    if marked:
        return marked
    words: Counter = Counter()
    for text, opened, _ in pieces:
        if text and not any(element.aside for element in opened):
            words.update(dict.fromkeys((None, *opened), len(text.split())))
    # Outer elements are counted first, so the last one is the innermost.
    most = [element for element, n in words.items() if element and 2 * n > words[None] and element.tag not in PAGE]
    return set(most[-1:])


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The page's best stretch, without asides in it: blocks one a line, white space inside a block one space.

    An aside among other parts of the page separates them; one inside an element that holds the main text is
    only left out, so the text before and after it stays together.
    """
    pieces, scores, known = [], [], None
    read = read_page(page or "")
    containers = text_containers(read)
    for text, opened, block in read:
        if opened is not known:
            known = opened
            weight = sum(weights.get(element.kind, 0.0) for element in opened)
            aside = next((k for k, element in enumerate(opened) if element.aside), None)
            left_out = aside is not None or weight < -WORD
            within = left_out and not containers.isdisjoint(opened[:aside])
        if within:
            score = 0.0
        elif left_out:
            score = OUTSIDE if text.strip() else TAG
        else:
            score = len(text.split()) * max(0.1, WORD + weight) if text else TAG
        pieces.append(("" if left_out else text, block))
        scores.append(score)
    best, first, last, total, start = 0.0, 0, 0, 0.0, 0
    for k, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, k
        total += score
        if total > best:
            best, first, last = total, start, k + 1
    blocks: list[list[str]] = [[]]
    for text, block in pieces[first:last]:
        if block:
            blocks.append([])
        blocks[-1].append(text)
    return "\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks)))


def fit_weights(pages: DataFrame, html_col: str = "html", most: int = 1000) -> dict[str, float]:
    """Log-odds, per kind of container, that its words belong to the main text.

    Learned from about ``most`` pages that mark their main text, chosen by a hash of the page; that number is a
    bound on the training work only.  Without such pages there are no weights, and text density alone decides.
    """
    marked = pages.select(F.col(f"`{html_col}`").alias("html")).where(F.col("html").rlike("(?i)<(article|main)\\b"))
    share = min(1.0, most / max(1, marked.count()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside: Counter = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                for text, opened, _ in read_page(page):
                    main = any(element.tag in LABELS for element in opened) and not any(element.aside for element in opened)
                    for name in {element.kind for element in opened}:
                        inside[name, main] += len(text.split())
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in inside], pa.string()), pa.array([k[1] for k in inside], pa.bool_()),
                                          pa.array(list(inside.values()), pa.int64())], ["name", "main", "n"])

    words = (marked.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share * 1_000_000)
             .mapInArrow(count, "name string, main boolean, n bigint").groupBy("name").agg(
                 F.sum(F.when(F.col("main"), F.col("n")).otherwise(0)).alias("main"), F.sum("n").alias("n")))
    found = words.where("n >= 100").orderBy(F.desc("n"), "name").limit(10_000).collect()
    everywhere = next((np.log((r.main + 1) / (r.n - r.main + 1)) for r in found if r.name == "html"), 0.0)
    return {r.name: float(np.clip(np.log((r.main + 1) / (r.n - r.main + 1)) - everywhere, -3, 3)) for r in found}


def text_of(page: Column, weights: dict[str, float]) -> Column:
    """The main text of an HTML column; null and empty pages give an empty text."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), weights) for page in pages], pa.string())

    return extract(page)


def page_texts(spark, sf_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    texts = pages.select("page_id", "url", text_of(F.col("html"), fit_weights(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
