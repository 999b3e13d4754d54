"""Benchmark matches equal a search for every window in every document."""

from __future__ import annotations

import hashlib
import random
import re

from corpus_rows import odd_documents, sentence
from pyspark.sql import functions as F

from leaselake.llm import decontaminate
from leaselake.llm.decontaminate import remove_contaminated, report_contamination


def words(text):
    plain = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain)


def expected(docs, items):
    found = []
    for doc_id, text in docs:
        own, hit, seen = words(text), set(), set()
        for item_id, item in items:
            theirs = words(item)
            size = min(13, len(theirs))
            wanted = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if theirs else set()
            for i in range(len(own) - size + 1) if wanted else ():
                if tuple(own[i : i + size]) in wanted:
                    hit |= set(range(i, i + size))
                    seen.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(seen)).encode()).hexdigest()
        found.append((doc_id, len(own), len(hit), len(seen), digest, len(hit) > 0 and 20 * len(hit) >= len(own)))
    return found


def made_up(spark):
    rng = random.Random(11)
    items = [(i, sentence(rng, rng.choice([1, 2, 5, 12, 13, 14, 30]), 150)) for i in range(30)]
    items += [(30, ""), (31, None), (32, "?!"), (3, items[4][1]), (33, "w1"), (34, "É 日本")]
    extra = []
    for i in range(60):
        passage = rng.choice(items)[1] or ""
        extra.append((100 + i, f"{sentence(rng, rng.randrange(80), 150)}. {passage.upper()}; {sentence(rng, rng.randrange(80), 150)}"))
    docs = odd_documents(spark, extra)
    return docs, spark.createDataFrame(items, "item_id long, text string"), items


def test_matches_equal_brute_force(spark, scratch, monkeypatch):
    docs, benchmark, items = made_up(spark)
    order = lambda r: [(v is not None, v or 0) for v in r[:4]]
    wanted = sorted(expected([(r.doc_id, r.text) for r in docs.collect()], items), key=order)
    for k, size in enumerate((32 << 20, 900)):  # in one block, then in several
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", size)
        found = report_contamination(docs, benchmark, f"{scratch}/{k}")
        assert sorted((tuple(r)[:6] for r in found.collect()), key=order) == wanted


def test_longest_match_joins_windows(spark, scratch):
    item = " ".join(f"q{i}" for i in range(40))
    docs = spark.createDataFrame([(1, f"x {item} y"), (2, item.replace("q20", "no")), (3, "q1 q2")], "doc_id long, text string")
    found = report_contamination(docs, spark.createDataFrame([(1, item)], "item_id long, text string"), scratch)
    assert {r.doc_id: r.longest_match for r in found.collect()} == {1: 40, 2: 20, 3: 0}


def test_removal_keeps_clean_rows_whole(spark, scratch):
    docs, benchmark, _ = made_up(spark)
    found = report_contamination(docs, benchmark, f"{scratch}/a").where(~F.col("contaminated"))
    clean = remove_contaminated(docs, benchmark, f"{scratch}/b")
    assert clean.columns == docs.columns
    assert sorted(str(r.doc_id) for r in clean.collect()) == sorted(str(r.doc_id) for r in found.collect())


def test_empty_tables(spark, scratch):
    docs, benchmark, _ = made_up(spark)
    assert report_contamination(docs.limit(0), benchmark, f"{scratch}/a").collect() == []
    none = report_contamination(docs, benchmark.limit(0), f"{scratch}/b")
    assert none.where("contaminated OR n_hit > 0").count() == 0 and none.count() == docs.count()
