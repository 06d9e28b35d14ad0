"""URL filters: pattern rules, found through their rarest literal token.

A rule is a regular expression over host and path, with the whole tokens
(runs of letters and digits) that every matching URL must hold.  Each rule is
filed under the one of them that is rarest among the URLs at hand.  A URL's
tokens fetch its candidate rules, and only those run their expression.  A rule
without such a token is tried on every URL.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsurvey.llm.staging import read
from voltsurvey.llm.wordhash import LOWER, UPPER

TOKEN = "[0-9A-Za-z]+"


@dataclass(frozen=True)
class Rule:
    """``site`` names a rule for a host, its subdomains and a path prefix."""

    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    site: str | None = None


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for ``host/path``: that host and all subdomains, and all paths
    that start so.  A path's last token may go on in the URL, so it counts as
    a whole token only if something else follows it in the rule."""
    whole = re.findall(f"{TOKEN}(?=[^0-9A-Za-z])", site)
    return Rule(verdict, rf"^([^/]*\.)?{re.escape(site)}", tuple(whole), site)


def host_word_rule(phrase: str) -> Rule:
    """Blocks hosts that hold these hyphenated words, as whole words."""
    return Rule("block", rf"^([^/]*[.-])?{re.escape(phrase)}[.-]", tuple(re.findall(TOKEN, phrase)))


SITE_RULES = [
    site_rule("allow", "org/"), site_rule("block", "example.org/es/"), site_rule("block", "example.org/en/1"),
    site_rule("allow", "com/fr/"), site_rule("block", "com/de/"),
]
UNWANTED_HOSTS = ["casino", "poker", "free-bets", "cheap-pills", "viagra", "spam-farm", "ads-track", "adult", "porn", "xxx"]
RULES = SITE_RULES + [host_word_rule(p) for p in UNWANTED_HOSTS]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both empty for null and for text without ``://``.  Hosts are lower-cased (A-Z)."""
    after = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^?#]*)", 1), F.lit(""))
    host = F.regexp_extract(after, "^[^/]*", 0)
    return F.translate(host, UPPER, LOWER), F.substring(after, F.length(host) + 1, F.length(after))


def judge(addresses: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """(host, path, rule, verdict) for each distinct host and path.

    The longest site rule that fits decides.  Without one, any other rule that
    matches blocks the address, and the rest is allowed.  ``rule`` is the site
    rule, or null.
    """
    spark = addresses.sparkSession
    addresses = addresses.select("host", "path").distinct()
    tokens = addresses.select("host", "path", F.explode(F.array_distinct(
        F.regexp_extract_all(F.concat("host", "path"), F.lit(TOKEN), F.lit(0)))).alias("token"))
    table = spark.createDataFrame([(i, r.verdict, r.pattern, r.site, list(r.tokens)) for i, r in enumerate(rules)],
                                  "number int, verdict string, pattern string, site string, tokens array<string>")
    literals = table.select("number", "verdict", "pattern", "site", F.explode("tokens").alias("token"))
    counts = tokens.join(literals.select("token").distinct(), "token").groupBy("token").count()
    index = (literals.join(counts, "token", "left").groupBy("number", "verdict", "pattern", "site")
             .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token")))
    matching = tokens.join(index, "token").where("concat(host, path) rlike pattern").select("host", "path", "verdict", "site")
    for rule in rules:
        if not rule.tokens:
            matching = matching.union(addresses.where(F.concat("host", "path").rlike(rule.pattern))
                                      .select("host", "path", F.lit(rule.verdict), F.lit(rule.site).cast("string")))
    best = matching.groupBy("host", "path").agg(
        F.max(F.when(F.col("site").isNotNull(), F.struct(F.length("site").alias("length"), "site", "verdict"))).alias("site"),
        F.max("verdict").alias("other"))
    return addresses.join(best, ["host", "path"], "left").select(
        "host", "path", F.col("site.site").alias("rule"), F.coalesce("site.verdict", "other", F.lit("allow")).alias("verdict"))


def filter_urls(pages: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``."""
    host, path = host_and_path(F.col("url"))
    own = pages.select("page_id", host.alias("host"), path.alias("path"))
    return own.join(judge(own, rules), ["host", "path"]).select("page_id", "host", "path", "rule", "verdict")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return filter_urls(read(spark, folder, "pages"))
