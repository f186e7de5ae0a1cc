from __future__ import annotations

import re

from pyspark.sql import functions as F

from quayside.llm.url_filter import build_cascade, is_listed, judge_urls

RULES = [("block", "net", "/"), ("allow", "Example.net", "/en/"), ("block", "a.org", "/x"),
         ("allow", "org", "/xy"), ("block", "same.org", "/"), ("allow", "same.org", "/")]


def _plain(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
    host = host.translate({c: c + 32 for c in range(65, 91)})
    fits = [(len(h + p), len(h), action == "block", h.lower() + p, action) for action, h, p in RULES
            if (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    return (host, path, *max(fits)[3:]) if fits else (host, path, None, "allow")


def test_verdicts_match_a_plain_search(spark):
    urls = [None, "", "net/", "http://net", "http://NET/?a", "https://www.example.net/en/1#t",
            "http://notexample.net/en/", "x://b.a.org/xyz", "x://b.org/xyz", "x://a.org/x",
            "x://same.org/", "x://://net/", "x://..net/a\nb", "x://É.net/é", "x://h.com/" + "p" * 100_000]
    pages = spark.createDataFrame([(u, "x") for u in urls + urls[:3]], "url string, rule string")
    rules = spark.createDataFrame(RULES, "action string, host string, path string")
    found = judge_urls(pages, rules).collect()
    assert len(found) == len(urls) + 3
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == _plain(r.url)
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_cascade_is_exact_for_every_key(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("host"), "id").alias("key"))
    listed = keys.where("crc32(key) % 30 = 0")
    cascade = build_cascade(listed, keys)
    assert len(cascade) > 1
    wrong = keys.where(is_listed(F.col("key"), cascade) != F.expr("crc32(key) % 30 = 0"))
    assert wrong.count() == 0
