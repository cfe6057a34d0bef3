"""URL filter: explicit host and path rules first, then association rules mined from labelled pages.

FP-growth finds combinations of URL tokens that many bad pages have. Rules are kept for their confidence and support,
and only if no smaller one says as much. An inverted index finds the rules for a URL: each rule is listed under one
of its tokens, so a URL meets only rules that share a token with it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.llm.neardup import written
from lakeops.session import new_work_dir

#: A rule needs this many bad pages, so that it can't be chance, and this share of bad ones among all its pages.
LEAST_PAGES, LEAST_CONFIDENCE = 25, 0.7
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)\??([^#]*)"


class UrlRule(NamedTuple):
    """Allow or block a host, with its subdomains, where the path starts like this."""

    verdict: str
    host: str
    path: str


RULES = (UrlRule("block", "net", "/"), UrlRule("allow", "example.net", "/en/"), UrlRule("block", "example.com", "/de/"), UrlRule("allow", "org", "/fr/"))


def url_part(url: str, part: int) -> Column:
    """Host (1, A-Z in lower case), path (2) or query (3) of a URL; empty for null and for text without ``://``."""
    found = F.coalesce(F.regexp_extract(url, _PARTS, part), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz") if part == 1 else found


def url_tokens(url: str) -> Column:
    """Distinct tokens of a URL: the host and each domain above it, the path's segments and the query's names."""
    labels = F.split(url_part(url, 1), r"\.")
    hosts = F.transform(labels, lambda _, i: F.concat(F.lit("host:"), F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")))
    segments = F.transform(F.split(url_part(url, 2), "/"), lambda s: F.concat(F.lit("path:"), s))
    names = F.transform(F.split(url_part(url, 3), "&"), lambda s: F.concat(F.lit("query:"), F.substring_index(s, "=", 1)))
    return F.array_distinct(F.filter(F.concat(hosts, segments, names), lambda t: ~t.endswith(":")))


def pages_with_all(pages: DataFrame, index: DataFrame) -> DataFrame:
    """Join pages (with their URL's tokens) to the token sets (token, wanted) that they hold; each set is listed under one token."""
    met = pages.withColumn("token", F.explode("tokens")).join(index, "token")
    return met.where(F.size(F.array_except("wanted", "tokens")) == 0)


def mine_rules(labelled: DataFrame, least_pages: int = LEAST_PAGES, confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """Association rules (tokens, confidence, pages, token) from (url, bad) rows; none without bad rows.

    Sets of tokens are mined among the bad pages, of which a rule needs the same number however many pages there are;
    the other pages are then counted for each set. A rule's pages are its bad ones, its token is the rarest it has.
    """
    pages = labelled.select(url_tokens("url").alias("tokens"), "bad")
    bad = pages.where("bad")
    support = min(1.0, (least_pages - 0.5) / max(1, bad.count()))
    sets = FPGrowth(itemsCol="tokens", minSupport=support).fit(bad).freqItemsets.where(F.col("freq") >= least_pages)
    # a host's token implies those of the domains above it, so a set with two of them says no more than a smaller one
    sets = sets.where(F.size(F.filter("items", lambda t: t.startswith("host:"))) <= 1).select(F.array_sort("items").alias("tokens"), F.col("freq").alias("pages"))
    single = sets.where(F.size("tokens") == 1).select(F.col("tokens")[0].alias("token"), F.col("pages").alias("n"))
    rarest = sets.withColumn("token", F.explode("tokens")).join(single, "token").groupBy("tokens", "pages").agg(F.min(F.struct("n", "token")).alias("rarest"))
    sets = rarest.select("tokens", "pages", F.col("rarest.token").alias("token"))
    others = pages_with_all(pages.where("NOT bad"), sets.select("token", F.col("tokens").alias("wanted"))).groupBy("wanted").agg(F.count("*").alias("good"))
    counted = sets.join(others, sets.tokens == others.wanted, "left")
    sure = F.col("pages") / (F.col("pages") + F.coalesce("good", F.lit(0)))
    rules = counted.select("tokens", sure.alias("confidence"), "pages", "token").where(F.col("confidence") >= confidence)
    smaller = rules.select("tokens", "confidence", F.explode("tokens").alias("left_out")).withColumn("fewer", F.array_remove("tokens", F.col("left_out")))
    known = rules.select(F.col("tokens").alias("fewer"), F.col("confidence").alias("before"))
    needless = smaller.join(known, "fewer").where("before >= confidence").select("tokens").distinct()
    return rules.join(needless, "tokens", "left_anti")


def matched_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, confidence): different URLs that hold all tokens of a rule, with the surest such rule."""
    urls = pages.select("url").distinct().select("url", url_tokens("url").alias("tokens"))
    whole = pages_with_all(urls, rules.select("token", F.col("tokens").alias("wanted"), "confidence"))
    return whole.groupBy("url").agg(F.max("confidence").alias("confidence"))


def judge_urls(pages: DataFrame, mined: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """Judge each page row by its URL: page_id, host, path, rule, verdict, confidence.

    The longest explicit rule that fits decides. Without one, a page is blocked if a mined rule fits, else allowed.
    Rows are judged one by one, also those that share a page_id or have none. A null URL has no host and is allowed.
    """
    host, path = F.col("host"), F.col("path")
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    for known in sorted(rules, key=lambda r: len(r.host + r.path)):  # later ones, being longer, go first
        fits = ((host == known.host) | host.endswith("." + known.host)) & path.startswith(known.path)
        rule, verdict = F.when(fits, known.host + known.path).otherwise(rule), F.when(fits, known.verdict).otherwise(verdict)
    parts = pages.select("page_id", "url", url_part("url", 1).alias("host"), url_part("url", 2).alias("path"))
    judged = parts.join(matched_urls(pages, mined), "url", "left")
    return judged.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "confidence")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every crawled page; a page is bad if its label says low quality or toxic."""
    pages, labels = spark.read.parquet(f"{root}/pages.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    bad = labels.select(F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("bad"))
    labelled = pages.select("page_id", "url").join(bad.where("bad IS NOT NULL"), "page_id")
    return judge_urls(pages, written(spark, mine_rules(labelled), f"{new_work_dir(spark, 'urlrules')}/rules"))
