"""URL filter against a plain scan of its lists."""

import random

from pyspark.sql import functions as F

from tidemark.llm.url_filter import judge, possible_hits

RULES = [("com", "/", "allow"), ("shop.com", "/de/", "block"), ("a.shop.com", "/de/x", "allow"), ("org", "", "block"), ("org", "", "allow"), ("", "/", "block"), (None, "/", "block")]
URLS = ["http://one.net/page/", "https://Two.net:443/a?b=1#c", "no address", None]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    if fits:
        return host, path, max(fits)[2], max(fits)[3]
    return host, path, None, "block" if (host.split(":")[0], path.rstrip("/")) in {("one.net", "/page"), ("two.net", "/a")} else "allow"


def test_equals_plain_scan(spark):
    rng = random.Random(4)
    hosts = ["com", "x.com", "SHOP.com", "a.shop.com", "notshop.com", "b.a.shop.com", "q.org", "one.net", "two.net", "two.net:80", "m.one.net", "", "." * 500 + "org"]
    paths = ["", "/", "/de", "/de/", "/de/x1", "/page", "/page//", "/a", "/a/b", "?u=http://x.com/", "#/de/", "/a?q", "/" + "long/" * 3000]
    urls = [rng.choice(["http", "https", "x y"]) + "://" + rng.choice(hosts) + rng.choice(paths) for _ in range(600)] + [None, "", "one.net/page", "://one.net/page", "http:/one.net/page"]
    pages = spark.createDataFrame([(i // 2, u, "r") for i, u in enumerate(urls)], "page_id bigint, url string, row string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = judge(pages, rules, spark.createDataFrame([(u,) for u in URLS], "url string")).collect()
    assert sorted(map(repr, ((r.page_id, r.url, *r[2:]) for r in found))) == sorted(repr((i // 2, u, *plain(u))) for i, u in enumerate(urls))


def test_empty_lists_and_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id bigint, url string")
    rules, urls = spark.createDataFrame([], "host string, path string, verdict string"), spark.createDataFrame([], "url string")
    assert [tuple(r) for r in judge(pages, rules, urls).collect()] == [(1, "http://a.com/", "a.com", "/", None, "allow")]
    assert judge(pages.limit(0), rules, urls).collect() == []


def test_filter_keeps_listed_keys_and_few_others(spark):
    keys = spark.range(2000).select(F.xxhash64("id").alias("h"))
    rows = spark.range(40_000).select("id", F.xxhash64("id").alias("h"))
    passed = {r.id for r in possible_hits(rows, keys).collect()}
    assert set(range(2000)) <= passed and len(passed) < 2000 + 400
