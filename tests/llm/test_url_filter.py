from __future__ import annotations

import itertools
import re

import numpy as np

from tabstats.llm import url_filter

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("Com", "/fr/", "allow"),
    ("com", "/de/", "block"),
    ("both.net", "", "allow"),
    ("both.net", "", "block"),
    ("", "/x", "block"),
    (None, "/", "block"),
]


def expected(url):
    """The longest rule that fits, by trying all."""
    parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), parts[1]), parts[2]) if parts else ("", "")
    fit = [(len(h + p), len(h), h.lower() + p, v) for h, p, v in RULES if h and f".{host}".endswith(f".{h.lower()}") and path.startswith(p)]
    rule, verdict = max(fit)[2:] if fit else (None, "allow")
    return host, path, rule, verdict


def test_longest_fitting_rule_wins(spark):
    hosts = ["example.org", "WWW.Example.ORG", "notexample.org", "org", "a.com", "com", "com.", "both.net", "É.x.both.net", "example.net", "", "a b.org", ".org"]
    paths = ["", "/", "/es/", "/es", "/ES/1", "/en/12", "/fr/a b", "/de/?q=/fr/", "/de/#x", "?a=://b.org/", "/x\ny"]
    urls = [None, "", "no url", "://", "a://b://c.org/es/", "http:/example.org/"] + [f"{s}://{h}{p}" for s, h, p in itertools.product(["http", ""], hosts, paths)]
    pages = spark.createDataFrame([(i % 50, u, "h", "v") for i, u in enumerate(urls * 2)], "page_id int, url string, host string, verdict string")
    got = url_filter.judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert sorted((r.page_id, r.url or "", r.url is None) for r in got) == sorted((i % 50, u or "", u is None) for i, u in enumerate(urls * 2))
    for row in got:
        assert tuple(row.judged) == expected(row.url), row.url
        assert (row.host, row.verdict) == ("h", "v")


def test_filter_holds_every_entry_and_few_others(spark):
    keys = [f"site{i}.org /path" for i in range(3000)]
    found = url_filter.build_filter(spark.createDataFrame([(k,) for k in keys], "key string"), 3000 * url_filter.BITS_PER_ENTRY // url_filter.BLOCK_BITS + 1)
    assert url_filter.may_hold(found, keys).all()
    assert np.mean(url_filter.may_hold(found, [k + "x" for k in keys])) < 0.02


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id int, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert [r.judged.verdict for r in url_filter.judge_urls(pages, rules, unlisted="block").collect()] == ["block"]
    assert url_filter.judge_urls(pages.where("page_id > 1"), rules).collect() == []
