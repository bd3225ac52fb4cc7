"""Filtering web pages by URL rules, with block decisions carried over to aliases of blocked pages.

A rule names a host and a path prefix and fits the host, its subdomains and every path below; the
longest fitting rule decides. A page that no rule fits may still be an alias of one: pages are linked
to the addresses that their canonical links and redirects name. An address is all of a URL but its scheme
and fragment, so pages that differ in their query are apart. Every connected group of addresses is taken as
one page. If a rule allows any of them the group is allowed; else, if a rule blocks any of them, it is blocked.
Everything is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoflow.llm.documents import read_named
from sokoflow.plans.components import connected_components
from sokoflow.plans.materialize import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = [  # host, path prefix, verdict
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def address_of(url: Column) -> Column:
    """Host, path and query, which tell pages apart; empty without ``://``."""
    return F.concat(host_of(url), F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^#]*)", 1))


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, verdict) for the distinct addresses that some rule of (rule_host, rule_path, verdict) fits."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = addresses.select("host", "path").distinct().filter("host != ''").withColumn("rule_host", F.explode(suffixes))
    fits = asked.join(rules, (asked.rule_host == rules.rule_host) & F.col("path").startswith(F.col("rule_path")))
    rule = F.concat(rules.rule_host, "rule_path")
    best = fits.groupBy("host", "path").agg(F.max(F.struct(F.length(rule), rule.alias("rule"), "verdict")).alias("best"))
    return best.select("host", "path", "best.rule", "best.verdict")


def resolved(target: Column, url: Column) -> Column:
    """The URL that a link on the page ``url`` names; null for an empty link."""
    path = F.regexp_extract(target, r"^[^?#]*", 0)
    folder = F.concat(F.lit("/"), F.regexp_extract(path_of(url), r"(?s)^/(.*/)?", 1))
    path = F.when(path == "", path_of(url)).when(path.startswith("/"), path).otherwise(F.concat(folder, path))
    step = lambda kept, part: F.when(part == "..", F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(0)))).when(part == ".", kept).otherwise(F.array_append(kept, part))
    parts = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")  # a last dot or two name a folder
    plain = F.array_join(F.aggregate(F.slice(parts, F.lit(2), F.size(parts)), F.array().cast("array<string>"), step), "/")
    query = F.regexp_extract(F.when(target.startswith("#"), url).otherwise(target), r"^[^?#]*(\?[^#]*)", 1)
    relative = F.when(target != "", F.concat(F.lit("http://"), host_of(url), F.when(path != "", F.concat(F.lit("/"), plain)).otherwise(""), query))
    return F.when(target.startswith("//"), F.concat(F.lit("http:"), target)).when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target).otherwise(relative)


def alias_links(pages: DataFrame) -> DataFrame:
    """Links (src, dst) from the addresses of pages to the addresses they stand for."""
    url = F.col("url")
    named = F.array(F.regexp_extract("html", _CANONICAL, 1), F.regexp_extract("html", _REFRESH, 1))
    targets = F.filter(F.transform(F.coalesce(named, F.array()), lambda x: resolved(x, url)), lambda x: x.contains("://"))
    ends = pages.select(address_of(url).alias("src"), F.explode(targets).alias("to")).select("src", address_of(F.col("to")).alias("dst"))
    return ends.filter("src != '' and dst != '' and src != dst").distinct()


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows (page_id, host, path, rule, verdict), one for each row of ``pages`` (page_id, url, html).

    ``rule`` is null where none fits; the verdict is then that of the page's aliases, and ``allow``
    when they have none. URLs that are null or have no ``://`` have an empty host and path and are allowed.
    """
    groups = materialize(connected_components(materialize(alias_links(pages), "alias_links")), "alias_groups")
    url = F.concat(F.lit("://"), "node")
    members = groups.select("node", "component", host_of(url).alias("host"), path_of(url).alias("path"))
    located = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), address_of(F.col("url")).alias("node"))
    ruled = materialize(match_rules(located.select("host", "path").unionByName(members.select("host", "path")), rules), "ruled_addresses")
    known = members.join(ruled, ["host", "path"]).groupBy("component").agg(F.min("verdict").alias("inherited"))  # "allow" sorts before "block"
    inherited = groups.join(known, "component").select("node", "inherited")
    judged = located.join(ruled, ["host", "path"], "left").join(inherited, "node", "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", "inherited", F.lit("allow")).alias("verdict"))


def run_url_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = spark.createDataFrame(RULES, "rule_host string, rule_path string, verdict string")
    return judge_pages(read_named(spark, base_dir, "pages"), rules)
