"""URL filter: parsing and rules against plain Python, reputations on made-up hosts."""

from __future__ import annotations

import re

from pitlane.llm import url_filter


def judged(spark, urls, outcomes=()):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    return url_filter.judge(pages, spark.createDataFrame(list(outcomes), "host string, n long, good long")).collect()


def expected(url: str | None) -> tuple:
    rest = (url or "").partition("://")[2]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in url_filter.RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_parts_and_rules(spark):
    urls = ["http://a.example.net/en/1", "http://a.example.net/de/1", "https://EXAMPLE.com/de/x?y#z", "https://example.com/de", "x://net/",
            "x://net", "x://b.org/fr/://net/", None, "", "no scheme", "http://", "http://É.Org/fr/é", "http://notexample.com/de/",
            "http://h?q://net/", "http://a.net#/", "\nx://a\nb.net/\n", "http://a.net/", "http://a.net/", "x://" + "a." * 3000 + "net/"]
    for r in judged(spark, urls):
        host, path, rule, verdict = expected(urls[r["page_id"]])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict or verdict is None and r["verdict"] in ("allow", "block")


def test_reputation_shrinks_hosts_towards_their_domain(spark):
    outcomes = [(f"h{i}.good.edu", 40, 39) for i in range(9)] + [(f"h{i}.bad.edu", 40, 2) for i in range(9)]
    outcomes += [("one.good.edu", 1, 0), ("one.bad.edu", 1, 1), ("big.own.edu", 4000, 3900)]
    urls = [f"http://{h}/" for h in ("one.good.edu", "one.bad.edu", "new.good.edu", "new.bad.edu", "big.own.edu")]
    assert [r["verdict"] for r in sorted(judged(spark, urls, outcomes))] == ["allow", "block", "allow", "block", "allow"]


def test_tables(spark, sf001):
    got = url_filter.page_verdicts(spark, sf001)
    pages = spark.read.parquet(f"{sf001}/pages.parquet").collect()
    assert sorted(r["page_id"] for r in got.collect()) == sorted(p["page_id"] for p in pages)
    assert judged(spark, []) == []
