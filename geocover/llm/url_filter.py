"""Filter URLs by host rules and, where no rule speaks, by what is known about similar paths of the host.

Each host's paths form a tree of templates: segments that vary (numbers, long ids, and values that few of the
host's pages have at that place) become wildcards.  Labelled pages give each template a share of blocked pages.
A template whose share does not differ from its parent's by more than chance is merged into the parent.  A
template is rejected if its share, smoothed towards the share of all labelled pages, is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocover.session import checkpoint_root

# (host and path, verdict), the most specific rule wins.
RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]
VARIABLE = r"\d|^.{25,}$"
RARE_SHARE = 0.02
SMOOTHING = 5.0
LEAST_PAGES = 3
REJECT_FROM = 0.8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """A struct (rule, verdict) of the longest rule for the host or a domain above it whose path starts the path."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit("/" + start))
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def path_templates(urls: DataFrame) -> DataFrame:
    """(host, path, p, n) of every distinct URL path: the blocked share and count of labelled pages that speak for it.

    ``urls`` has host, path, n (pages), labelled and blocked (how many of them are).  The tree is walked from the root, one
    segment of all paths at a time, as long as any path has another one.  A path whose template holds fewer than ``LEAST_PAGES`` pages stays there: so few cannot differ from the template by more than chance.
    """
    segments = F.split(F.regexp_replace("path", "^/", ""), "/")
    root = urls.groupBy("host").agg(F.sum("n").alias("pages"), F.sum("labelled").alias("n"), F.sum("blocked").alias("hits"))
    root = root.select("host", "pages", F.col("n").cast("double").alias("n"), F.coalesce(F.col("hits") / F.nullif("n", F.lit(0)), F.lit(0.0)).alias("p"))
    walking = urls.join(root.withColumnRenamed("n", "known"), "host").select(
        "host", "path", "n", "labelled", "blocked", F.lit("/").alias("template"), "pages", "known", "p", segments.alias("segments"))
    done, depth = None, 0
    while True:
        goes_on = (F.size("segments") > depth) & (F.col("pages") >= LEAST_PAGES) & (F.col("known") > 0)
        walking = walking.checkpoint()
        ended = walking.where(~goes_on).select("host", "path", "p", F.col("known").alias("n"))
        done = ended if done is None else done.union(ended)
        walking = walking.where(goes_on)
        if walking.isEmpty():
            return done
        value = F.get("segments", F.lit(depth))
        here = walking.withColumn("value", F.when(value.rlike(VARIABLE), "*").otherwise(value))
        node = ["host", "template"]
        sizes = here.groupBy(*node, "value").agg(F.sum("n").alias("size"), F.max("pages").alias("total"))
        common = sizes.where(F.col("size") >= RARE_SHARE * F.col("total")).select(*node, "value", F.col("value").alias("common"))
        here = here.join(common, [*node, "value"], "left").withColumn("segment", F.coalesce("common", F.lit("*")))
        own = here.groupBy(*node, "segment").agg(F.sum("n").alias("own_pages"), F.sum("labelled").alias("own_n"), F.sum("blocked").alias("hits"))
        merged = here.join(own, [*node, "segment"])
        own_p = F.col("hits") / F.nullif("own_n", F.lit(0))
        chance = 2 * F.sqrt(F.greatest(F.col("p") * (1 - F.col("p")), F.lit(0.01)) / F.nullif("own_n", F.lit(0)))
        differs = F.coalesce(F.abs(own_p - F.col("p")) > chance, F.lit(False))
        walking = merged.select(
            "host", "path", "n", "labelled", "blocked", F.sha2(F.concat("template", "segment", F.lit("/")), 256).alias("template"),
            F.col("own_pages").alias("pages"), F.when(differs, F.col("own_n")).otherwise(F.col("known")).cast("double").alias("known"),
            F.when(differs, own_p).otherwise(F.col("p")).alias("p"), "segments")
        depth += 1


def rejected_paths(urls: DataFrame) -> DataFrame:
    """(host, path) of the paths to reject; ``urls`` has host, path and blocked (1, 0 or null where not known)."""
    checkpoint_root(urls.sparkSession)
    paths = urls.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.count("blocked").alias("labelled"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("blocked")).checkpoint()
    overall = paths.agg((F.sum("blocked") / F.nullif(F.sum("labelled"), F.lit(0))).alias("overall"))
    smooth = (F.col("p") * F.col("n") + SMOOTHING * F.col("overall")) / (F.col("n") + SMOOTHING)
    return path_templates(paths).join(F.broadcast(overall)).where(smooth >= REJECT_FROM).select("host", "path")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] = RULES, url_col: str = "url", keep: tuple[str, ...] = ("page_id",),
               label: Column | None = None) -> DataFrame:
    """``keep``, host, path, rule and verdict (allow or block) of every row.

    A rule's verdict holds where one fits.  Elsewhere the path templates decide, learned from the pages whose
    ``label`` (1 blocked, 0 allowed, null unknown) is known, by default those that a rule covers.  Without
    labelled pages like it a URL is allowed.  A null URL or one without ``://`` has an empty host and path.
    """
    url = F.col(f"`{url_col}`")
    known = F.lit(None).cast("int") if label is None else label.cast("int")
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), url_host(url).alias("host"), url_path(url).alias("path"),
                        known.alias("blocked")).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    if label is None:
        rows = rows.withColumn("blocked", F.when(F.col("found").isNotNull(), (F.col("found.verdict") == "block").cast("int")))
    rejected = rejected_paths(rows).withColumn("rejected", F.lit(True))
    judged = rows.join(rejected, ["host", "path"], "left")
    method = F.when(F.col("rejected"), "block").otherwise("allow")
    return judged.select("row.*", F.col("host"), F.col("path"), F.col("found.rule").alias("rule"), F.coalesce("found.verdict", method).alias("verdict"))


def page_verdicts(spark, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, with the rule that decided it, if one did."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url"))
