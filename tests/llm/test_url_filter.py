"""Verdicts and cascades against plain Python."""

import re

import numpy as np
from pyspark.sql import functions as F

from almanac.llm import url_filter
from tests.conftest import data_dir

URLS = [None, "", "no scheme.net/", "http://a.example.NET/en/1", "http://example.net", "http://example.net?x=/en/",
        "x://b.net/en/", "http://notexample.com/de/", "http://w.example.com/de/x#y", "http://org/fr/", "a://b://c.net/",
        "http://example.net/en/", "http://example.net/en/"]


def brute(url, rules):
    found = re.search("://", url or "")
    rest = url[found.end():] if found else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in rules if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0]))
            and path.startswith("/" + r.split("/", 1)[1])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, rules[rule] if rule else "allow"


def rules_table(spark, rules):
    rows = [(r.split("/")[0], "/" + r.split("/", 1)[1], v) for r, v in rules.items()]
    return spark.createDataFrame(rows, "host string, path string, verdict string")


def test_odd_urls(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, rule string")
    for per_cascade in (1, 8_000_000):
        rows = url_filter.judge_urls(pages, rules_table(spark, url_filter.RULES), keys_per_cascade=per_cascade).collect()
        assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == {
            i: brute(u, url_filter.RULES) for i, u in enumerate(URLS)}


def test_query_on_given_pages(spark):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet").collect()}
    rows = url_filter.url_verdicts_at(spark, data_dir("sf0.01")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == {i: brute(u, url_filter.RULES) for i, u in urls.items()}


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(20000).select(F.xxhash64("id").alias("first"), F.xxhash64("id", F.lit(1)).alias("second"), (F.col("id") % 7 == 0).alias("listed"))
    cascade = url_filter.build_cascade(keys)
    rows = keys.toPandas()
    got = cascade.listed(rows["first"].to_numpy().view(np.uint64), rows["second"].to_numpy().view(np.uint64))
    assert (got == rows["listed"].to_numpy()).all() and len(cascade.levels) > 2


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert url_filter.judge_urls(pages, rules_table(spark, url_filter.RULES).limit(0)).first()["verdict"] == "allow"
    assert url_filter.judge_urls(pages.limit(0), rules_table(spark, url_filter.RULES)).count() == 0
