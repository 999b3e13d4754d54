"""WARC archives round-trip, and URL rules agree with trying every rule."""

from __future__ import annotations

import base64
import hashlib
import random

import zstandard
from corpus_rows import pairs
from pyspark.sql import functions as F

from leaselake.llm.queries import SITE_RULES
from leaselake.llm.url_rules import UrlRule, judge_urls
from leaselake.llm.warc import read_archive, write_archive

PAGES = [
    (1, "http://a.net/", "<p>same</p>"),
    (2, "http://b.net/", "<p>same</p>"),
    (2, "http://b.net/", "<p>same</p>"),
    (3, None, None),
    (4, "no scheme", ""),
    (5, "http://c.org/x\ny", "été\r\n\r\n<b>" * 40_000),
    (None, "http://d.org", "<p>same</p>"),
    (None, "http://e.org", "only here"),
]


def test_archive_gives_every_page_back(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("frame", F.lit(1))
    expected = []
    for page, _, html in PAGES:
        payload = (html or "").encode()
        same = [p for p, _, h in PAGES if (h or "") == (html or "") and p is not None]
        holder = max(same, default=None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        revisit = holder is not None and page != holder
        expected.append((page, len(payload), digest, "revisit" if revisit else "response", holder if revisit else None))
    found = read_archive(write_archive(pages, scratch))
    assert found.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert pairs(found) == sorted(expected, key=lambda r: [(v is not None, str(type(v)), v) for v in r])


def test_archive_is_an_ordinary_zstandard_file(spark, scratch):
    pages = spark.createDataFrame([(i, f"http://h/{i}", str(i) * 50_000) for i in range(12)], "page_id long, url string, html string")
    for row in write_archive(pages.coalesce(1), scratch).select("file").distinct().collect():
        with open(row.file.removeprefix("file:"), "rb") as file:
            whole = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
        assert whole.count(b"WARC/1.1\r\n") == 12


def test_empty_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archive(write_archive(pages, scratch)).collect() == []
    assert judge_urls(pages, SITE_RULES).collect() == []


def judged(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut], rest[cut:].split("?")[0].split("#")[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (len(str(r)), len(r.host), r.verdict), default=None)
    return host, path, best and str(best), best.verdict if best else "allow"


def test_rules_equal_trying_each(spark):
    rng = random.Random(3)
    labels = ["net", "org", "example", "com", "a", "b", "exa", "É"]
    rules = [*SITE_RULES, UrlRule("a.example.net", "/", "block"), UrlRule("example", "", "block"), UrlRule("a.b.com", "/x", "allow"), UrlRule("a.b.com", "/", "block")]
    urls = [None, "", "http:/x", "://", "x://EXAMPLE.net/en/?q", "http://example.net?/en/", "http://net", "http://a..net/", "http://x.\nnet/y"]
    for _ in range(2500):
        host = ".".join(rng.choice(labels) for _ in range(rng.randrange(1, 5)))
        urls.append(f"http://{host}{rng.choice(['', '/', '/en/', '/de/x', '/fr/a?b#c', '/x#y', '?p/'])}")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(4)
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert found == {i: judged(u, rules) for i, u in enumerate(urls)}
