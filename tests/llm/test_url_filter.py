"""URL rules against a plain reading of them, and the trees on unseen URLs."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from churnscope.llm import url_filter

URLS = [
    "https://Shop.Example.NET/en/1?x=2",
    "http://example.net/de/",
    "http://notexample.net/en/",
    "https://example.com/de/a",
    "https://m.example.com/den",
    "http://a.org/fr/?q=http://b.net/",
    "http://a.org",
    "ftp://x.org#://net/",
    "no scheme.net/en/",
    "://net/",
    "x://\u00c4.NET/\n/en",
    "",
    None,
    "http://w.test/" + "a" * 50_000,
]


def _address(url):
    found = re.search("://([^/?#]*)([^?#]*)", url or "")
    return (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")


def _rule(host, path):
    fits = [r for r in url_filter.RULES if (f".{host}").endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
    return max(fits, key=len, default=None)


def test_rules_and_odd_urls(spark):
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(URLS)] + [(0, URLS[0], "own")], "page_id bigint, url string, host string")
    found = url_filter.judge(pages, url_filter.example_urls(spark)).collect()
    assert sorted(r.page_id for r in found) == [0, *range(len(URLS))]
    for r in found:
        assert (r.host, r.path) == _address(URLS[r.page_id])
        assert r.rule == _rule(r.host, r.path)
        assert r.verdict == (url_filter.RULES[r.rule] if r.rule else "block" if r.p_unwanted > 0.5 else "allow")
    assert {r.rule for r in url_filter.judge(pages, url_filter.example_urls(spark), {}).collect()} == {None}
    assert url_filter.judge(pages.limit(0), url_filter.example_urls(spark)).count() == 0


def test_trees_judge_urls_they_have_not_seen(spark):
    examples = url_filter.example_urls(spark).withColumn("part", F.pmod(F.xxhash64("url"), F.lit(4))).cache()
    model, shares = url_filter.train(examples.where("part > 0"))
    rows = url_filter.score(examples.where("part = 0"), model, shares).collect()
    assert len(rows) > 30 and sum((r.p_unwanted > 0.5) == r.unwanted for r in rows) >= 0.85 * len(rows)
