"""URL filters: allow and block rules, carried over to the other addresses of a page.

Redirects and canonical links make several addresses one page.  Their connected components
share block decisions, so a blocked page can't come back under an alias; an address that a rule
allows keeps its page allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphshard.llm.batches import named
from graphshard.llm.components import connected_components


class Rule(NamedTuple):
    """``action`` (allow or block) for a host, its subdomains, and paths with this beginning."""

    action: str
    host: str
    path: str


DEFAULT_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits as a struct (rule, action); of equally long ones an allowing one."""
    out = F.lit(None).cast("struct<rule:string,action:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.action == "allow")):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        out = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.action).alias("action"))).otherwise(out)
    return out


def settled_address(url: Column) -> Column:
    """Where sites commonly redirect an address: https, no www or m, fragment, tracking or closing slash."""
    bare = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), r"(^|&)(utm_[^=&]*|ref|fbclid|gclid)=[^&]*", "")
    query = F.regexp_replace(query, "^&", "")
    path = F.regexp_replace(url_path(url), r"(/index)?(\.html?)?/?$", "")
    return F.concat(F.lit("https://"), bare, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def absolute_url(url: Column, target: Column) -> Column:
    """The address that a link to ``target`` means on the page at ``url``, or null if it means no other page."""
    origin = F.nullif(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0), F.lit(""))
    folder = F.regexp_replace(url_path(url), r"^/|[^/]*$", "")
    joined = (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
              .when((target == "") | target.rlike(r"^(#|[A-Za-z][A-Za-z0-9+.-]*:)"), F.lit(None))
              .when(target.startswith("//"), F.concat(F.regexp_extract(origin, r"^.*?:", 0), target))
              .when(target.startswith("/"), F.concat(origin, target))
              .when(target.startswith("?"), F.concat(origin, url_path(url), target))
              .otherwise(F.concat(origin, F.lit("/"), folder, target)))
    parts = F.split(F.regexp_replace(url_path(joined), r"/\.\.?$", "$0/"), "/")
    steps = F.aggregate(parts, F.array(F.lit("")).cast("array<string>"), lambda kept, part: F.when(
        part == "..", F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(2)))).when(part == ".", kept).otherwise(F.concat(kept, F.array(part))))
    plain = F.concat(F.regexp_extract(joined, r"(?s)^.*?://[^/?#]*", 0), F.array_join(F.slice(steps, F.lit(2), F.size(steps)), "/"),
                     F.regexp_extract(joined, r"(?s)^.*?://[^?#]*(.*)$", 1))
    return F.when(url_path(joined).rlike(r"/\.\.?(/|$)"), plain).otherwise(joined)


def page_links(pages: DataFrame) -> DataFrame:
    """Redirect and canonical-link edges (``url``, ``target``) between addresses.

    They come from each page's canonical link, its refresh redirect, and the redirect to its
    settled address.  Relative targets are resolved against the page's address.
    """
    def tag(kind: str) -> Column:
        return F.regexp_extract("html", rf"(?i)<{kind}[^>]*>", 0)

    canonical = F.regexp_extract(tag(r"link\b[^>]*\brel\s*=\s*[\"']?canonical\b"), r"(?i)href\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(tag(r"meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b"), r"(?i)url\s*=\s*[\"']?([^\"'\s>]+)", 1)
    stated = pages.select("url", F.explode(F.array(canonical, refresh)).alias("target")).select(
        "url", absolute_url(F.col("url"), F.col("target")).alias("target")).where("target IS NOT NULL")
    return stated.union(stated.select("target", settled_address(F.col("target")))).union(
        pages.where("url LIKE '%://%'").select("url", settled_address(F.col("url"))))


def filter_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to pages with a ``url``.

    A page that a rule fits gets that rule's action.  Any other is blocked if an address in its
    component of ``links`` (two columns of urls) is blocked by a rule and none is allowed by
    one; else it is allowed.  A missing url, or one without ``://``, has an empty host and path
    and is allowed.  The new columns replace input columns of the same names; repeated rows are
    judged alike.
    """
    names = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    members = connected_components(links)
    found = matching_rule(url_host(F.col("node")), url_path(F.col("node")), rules)["action"]
    blocked = (members.withColumn("action", found).groupBy("component")
               .agg(F.max(F.col("action") == "block").alias("blocked"), F.max(F.col("action") == "allow").alias("allowed"))
               .where("blocked AND NOT coalesce(allowed, false)"))
    aliases = members.join(blocked, "component").select(F.col("node").alias("alias"))
    judged = pages.select(F.struct(*named(names)).alias("row"), "url").withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    judged = judged.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    judged = judged.join(aliases, F.col("url") == F.col("alias"), "left")
    verdict = F.coalesce("match.action", F.when(F.col("alias").isNotNull(), "block").otherwise("allow"))
    return judged.select(*[F.col("row")[c].alias(c) for c in names], "host", "path", F.col("match.rule").alias("rule"), verdict.alias("verdict"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the crawl may keep each page, by the default rules."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return filter_urls(pages.select("page_id", "url"), page_links(pages)).drop("url")
