"""Verdicts must equal those of trying every rule on every URL."""

import itertools
import re

from voltsurvey.llm.urls import RULES, Rule, filter_urls, host_word_rule, judged_pages, site_rule

# URLs made up for the test.
URLS = [None, "", "no scheme.org/es/", "http://", "https://ORG/x", "http://org", "http://a.org?x=/es/", "http://notexample.org/es/a", "x://y://example.org/es/"]
URLS += [f"{s}://{h}{p}" for s, h, p in itertools.product(
    ["http", "HTTPS"], ["example.org", "A.b.Example.org", "example.com", "www.cheap-pills.example.net", "cheap-pillsx.net", "casino.example.org:80", "é.net"],
    ["", "/", "/es/1", "/ES/1", "/en/1", "/en/123#f", "/en/2?/1", "/fr/a/b", "/de/", "/de", "#/de/", "/a\nb/de/"])]


def expected(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = []
    for r in RULES:
        if r.site:
            own, start = r.site.split("/", 1)
            if (host == own or host.endswith("." + own)) and path.startswith("/" + start):
                fits.append((len(r.site), r.site, r.verdict))
    if fits:
        return host, path, *max(fits)[1:]
    other = any(not r.site and re.search(r.pattern, host + path) for r in RULES)
    return host, path, None, "block" if other else "allow"


def test_equals_trying_every_rule(spark, tmp_path):
    rows = [(i, u, "x") for i, u in enumerate(URLS)] + [(None, URLS[-1], "x"), (5, URLS[5], "x")]
    spark.createDataFrame(rows, "page_id long, url string, host string").write.parquet(f"{tmp_path}/pages.parquet")
    got = sorted((tuple(r) for r in judged_pages(spark, str(tmp_path)).collect()), key=str)
    assert got == sorted(((i, *expected(u)) for i, u, _ in rows), key=str)


def test_whole_tokens_and_empty_table(spark):
    assert site_rule("block", "example.org/en/1").tokens == ("example", "org", "en")
    assert host_word_rule("free-bets").tokens == ("free", "bets")
    assert filter_urls(spark.createDataFrame([], "page_id long, url string")).collect() == []


def test_rules_without_a_whole_token_apply(spark):
    pages = spark.createDataFrame([(1, "http://12.34.56.78/a"), (2, "http://a.org/x"), (3, "http://new.example/x")], "page_id int, url string")
    rules = [Rule("block", r"^[0-9.]+/", ()), site_rule("block", "new"), site_rule("allow", "a.org/")]
    got = {r.page_id: (r.rule, r.verdict) for r in filter_urls(pages, rules).collect()}
    assert got == {1: (None, "block"), 2: ("a.org/", "allow"), 3: ("new", "block")}
