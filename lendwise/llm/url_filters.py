"""Judge URLs by host and path rules, and pass blocks on to their aliases.

Pages that redirect to each other or name each other as canonical are one page under several
addresses. These links form components; if a rule blocks one address of a component, the others
are blocked too, except those that an allow rule fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.stored import components, store

_CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _address(url: Column) -> Column:
    """The url without its scheme, fragment and closing slash: http and https forms are one address."""
    return F.concat(url_host(url), F.regexp_replace(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1), "/$", ""))


def page_links(pages: DataFrame) -> DataFrame:
    """Redirect and canonical links found in ``pages`` (url, html): (url, target), targets absolute."""
    found = F.array(F.regexp_extract("html", _CANONICAL, 1), F.regexp_extract("html", _REFRESH, 1))
    links = pages.where(F.col("url").contains("://")).select("url", F.explode(found).alias("to")).where("to <> ''")
    origin = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    target = (
        F.when(F.col("to").contains("://"), F.col("to"))
        .when(F.col("to").startswith("//"), F.concat(F.lit("http:"), "to"))
        .when(F.col("to").startswith("/"), F.concat(origin, "to"))
        .otherwise(F.concat(F.regexp_replace(folder, "/?$", "/"), "to"))
    )
    return links.select("url", target.alias("target"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each row of ``urls`` (id, host, path): (id, rule, verdict).

    A rule (host, path, verdict) fits its host and all subdomains where the path starts with the
    rule's. Each host is looked up by its suffixes, so the rule table may be large. Of equally long
    rules the one with the longer host wins, then the later in text order.
    """
    labels = F.split("host", r"\.")
    suffix = F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    known = rules.select(F.col("host").alias("suffix"), F.col("path").alias("start"), F.col("verdict").alias("said"))
    fits = urls.select("id", "path", suffix.alias("suffix")).join(known, "suffix").where(F.col("path").startswith(F.col("start")))
    rule = F.concat("suffix", "start")
    best = F.max(F.struct(F.length(rule), F.length("suffix"), rule.alias("rule"), F.col("said").alias("verdict")))
    return fits.groupBy("id").agg(best.alias("best")).select("id", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """A verdict for each row of ``pages`` (page_id, url, html): page_id, host, path, rule, verdict.

    ``rules`` has host, path and verdict (allow or block); ``links`` adds known redirects (url,
    target) to those found in the pages. ``rule`` is the longest rule that fits, else null. Without
    one the verdict is block if a rule blocks an alias of the page, else allow. A url that is null
    or has no ``://`` has an empty host and path and no alias.
    """
    urls = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    edges = page_links(pages)
    edges = edges if links is None else edges.unionByName(links.select("url", "target"))
    edges = store(edges.where(F.col("url").contains("://") & F.col("target").contains("://")), "links")
    groups = components(edges.select(_address(F.col("url")).alias("a"), _address(F.col("target")).alias("b")))

    ends = edges.select(F.col("url").alias("id")).unionByName(edges.select(F.col("target").alias("id")))
    seen = urls.select(F.col("url").alias("id")).where("url is not null").unionByName(ends).distinct()
    seen = seen.select("id", url_host(F.col("id")).alias("host"), url_path(F.col("id")).alias("path"))
    matched = store(match_rules(seen, rules).withColumn("address", _address(F.col("id"))), "matches")
    bad = matched.where("verdict = 'block'").select(F.col("address").alias("node")).distinct()
    bad = groups.join(bad, "node").select("component").distinct()
    aliases = groups.join(bad, "component").select(F.col("node").alias("address"), F.lit("block").alias("passed_on"))

    own = matched.select(F.col("id").alias("url"), "rule", "verdict")
    judged = urls.join(own, "url", "left").withColumn("address", _address(F.col("url"))).join(aliases, "address", "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", "passed_on", F.lit("allow")).alias("verdict"))
