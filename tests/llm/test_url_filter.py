import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparkmine.llm import url_filter as uf

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "com", "/de/")]


def test_hosts_paths_and_rules(spark):
    rows = [(1, "http://A.Example.ORG/es/1?x=/es/"), (2, "https://example.org"), (3, "https://example.org/"),
            (4, None), (5, "no scheme/es/"), (6, ""), (7, "http://badcom/de/"), (8, "http://x.com/de/#a"),
            (9, "http://x.com?q=/de/"), (10, "http://casino.com/en/://x"), (10, "http://casino.com/en/://x"),
            (None, "http://my-casino.net/" + "a" * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("host", F.lit("clash"))
    got = {(r.page_id, r.host, r.path[:20], r.rule, r.verdict)
           for r in uf.filter_urls(pages, uf.unwanted_host(F.col("host")), RULES).collect()}
    assert got == {
        (1, "a.example.org", "/es/1", "example.org/es/", "block"), (2, "example.org", "", None, "allow"),
        (3, "example.org", "/", "org/", "allow"), (4, "", "", None, "allow"), (5, "", "", None, "allow"),
        (6, "", "", None, "allow"), (7, "badcom", "/de/", None, "allow"), (8, "x.com", "/de/", "com/de/", "block"),
        (9, "x.com", "", None, "allow"), (10, "casino.com", "/en/://x", None, "block"),
        (None, "my-casino.net", "/" + "a" * 19, None, "block")}


@pytest.mark.parametrize("limit", [64 << 20, 200])
def test_cascade_is_exact_for_every_key(spark, monkeypatch, limit):
    monkeypatch.setattr(uf, "MAX_FILTER_BYTES", limit)
    monkeypatch.setattr(uf, "BITS_PER_KEY", 3)  # many mistakes, so many levels
    keys = spark.range(4000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    pages = keys.select("key").union(keys.select("key").limit(10)).union(spark.createDataFrame([(None,)], "key string"))
    got = uf.with_listed(pages, "key", keys).collect()
    assert len(got) == 4011
    assert all(r.listed == (r.key is not None and int(r.key[1:]) % 7 == 0) for r in got)


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert uf.filter_urls(pages, uf.unwanted_host(F.col("host"))).collect() == []


def test_given_pages(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    want = []
    for page in pq.read_table(f"{path}/pages.parquet", columns=["page_id", "url"]).to_pylist():
        _, found, rest = (page["url"] or "").partition("://")
        host, at = re.match(r"([^/?#]*)([^?#]*)", rest if found else "").groups()
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fitting = [(len(h + p), h + p, verdict) for verdict, h, p in uf.SITE_RULES if f".{host}".endswith(f".{h}") and at.startswith(p)]
        _, rule, verdict = max(fitting, default=(0, None, "block" if set(re.split(r"[.-]", host)) & set(uf.UNWANTED_WORDS) else "allow"))
        want.append((page["page_id"], host, at, rule, verdict))
    got = sorted(map(tuple, uf.page_verdicts(spark, path).collect()), key=repr)
    assert got == sorted(want, key=repr)
    assert {w[4] for w in want} == {"allow", "block"}
