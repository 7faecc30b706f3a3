"""Url rules against a plain reading of them, and templates on made-up sites."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from cytocohort.llm import url_filter
from cytocohort.llm.url_filter import RULES, Rule


def parts(url):
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.match(r"[^?#]*", rest[len(host) :])[0]


def fitting(host, path):
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


def judge(spark, rows, **options):
    """rows: url and whether the page is bad."""
    pages = spark.createDataFrame([(i, u, b, "x") for i, (u, b) in enumerate(rows)], "page_id long, url string, bad boolean, host string")
    return {r["page_id"]: r for r in url_filter.judge_urls(pages, F.col("bad"), **options).collect()}


def test_rules_win(spark):
    urls = [None, "", "no scheme", "http://", "http://Example.COM", "http://example.com/en/1", "http://WWW.example.com/en/1", "http://a.www.example.com/en/", "https://notexample.com/en/x",
            "http://x.net/es/1?u=http://a.com/", "http://net/fr/", "http://x.net/fr", "http://x.net/ES/1", "http://x.net?/es/", "http://x.org/en/1#/a", "a://b://c.com/d", "http://É.com/É\n/ü?x", "http://x.com:80/"]
    rows = judge(spark, [(u, None) for u in urls])
    assert len(rows) == len(urls)
    for i, url in enumerate(urls):
        host, path = parts(url)
        rule = fitting(host, path)
        assert (rows[i]["host"], rows[i]["path"], rows[i]["rule"]) == (host, path, rule and rule.host + rule.path), url
        assert rows[i]["verdict"] == ("allow" if rule is None or rule.allow else "block")


def test_templates_follow_their_labels(spark):
    """Made-up site: numbered pages below /casino/ are bad, those below /news/ and /sport/ are good, and a third has no label."""
    rows = [(f"http://site.org/{part}/{i}.html", None if i % 3 == 0 else part == "casino") for part in ("casino", "news", "sport") for i in range(90)]
    rows += [(f"http://other.org/{i}/casino/a/b/c", False) for i in range(30)] + [("http://site.org/casino/new", None), ("http://site.org/news/new/", None)]
    got = judge(spark, rows, rules=[Rule("x.org", "/", False)])
    for i, (url, _) in enumerate(rows):
        assert got[i]["verdict"] == ("block" if re.search(r"site.org/casino/\d", url) else "allow"), url
    templates = {r["template"] for r in got.values()}
    assert {"/casino/*.html", "/news|sport/*.html", "/*/casino/a/**"} <= templates


def test_few_labels_do_not_reject(spark):
    rows = [("http://small.org/a/1", True)] + [(f"http://big.org/a/{i}", False) for i in range(50)]
    assert {r["verdict"] for r in judge(spark, rows).values()} == {"allow"}
    assert judge(spark, []) == {}


def test_telling_words(spark):
    docs = spark.createDataFrame([(i, f"The common text {'Vile! ' if i % 4 == 0 else ''}w{i}") for i in range(100)] + [(200, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)] + [(200, 1), (None, 1), (7, None)], "doc_id long, toxic int")
    assert url_filter.telling_words(docs, labels) == ["vile"]
    assert url_filter.telling_words(docs, labels.limit(0)) == []


def test_page_verdicts(spark, sf001):
    urls = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    rows = url_filter.page_verdicts(spark, sf001).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path = parts(urls[r["page_id"]])
        rule = fitting(host, path)
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule and rule.host + rule.path)
        assert r["verdict"] in ("allow", "block") and (rule is None or r["verdict"] == ("allow" if rule.allow else "block"))
