"""Groups equal those of a comparison of all pairs."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pytest
from corpus_rows import odd_documents, pairs, sentence
from pyspark.sql import functions as F

from leaselake.llm import near_duplicates
from leaselake.llm.near_duplicates import found_often, keep_one_of_each, near_duplicate_groups, read_sets, shared_rare


def shingles(text):
    plain = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", plain)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    label = {i: i for i, _ in rows if i is not None}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for k, (a, x) in enumerate(sets):
        for b, y in sets[:k]:
            if a is not None and b is not None and x and y and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((root(a), root(b)))
                label[high] = low
    return [(i, len(s), None if i is None else root(i)) for i, s in sets]


def edited(rng, text, share):
    return " ".join(f"new{rng.randrange(10**6)}" if rng.random() < share else w for w in text.split())


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_all_pairs(spark, scratch, seed):
    """Made-up near copies at every distance, chains of them, shared passages
    and a large group, among unrelated texts."""
    rng = random.Random(seed)
    texts, passage = [], sentence(rng, 60)
    for _ in range(25):
        text = sentence(rng, rng.choice([3, 6, 12, 40, 150, 300]), 3000)
        texts += [text, text.upper()] + [edited(rng, text, rng.choice([0.01, 0.03, 0.05, 0.08])) for _ in range(3)]
        texts.append(f"{text} {passage}")
    for _ in range(10):
        texts.append(edited(rng, texts[-1], 0.03))
    base = sentence(rng, 120, 3000)
    texts += [edited(rng, base, rng.choice([0.005, 0.02, 0.04])) for _ in range(80)]
    rng.shuffle(texts)
    docs = odd_documents(spark, [(1000 + i, t) for i, t in enumerate(texts)])
    found = near_duplicate_groups(docs, scratch)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    order = lambda r: [(v is not None, v or 0) for v in r]
    wanted = sorted(expected([(r.doc_id, r.text) for r in docs.collect()]), key=order)
    assert sorted(map(tuple, found.collect()), key=order) == wanted


def test_near_misses_of_a_large_group(spark, scratch, monkeypatch):
    """Made-up edits of one text, from copies to texts too far from it to link,
    some of which link with each other or with other followers only."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 2000)
    rng = random.Random(3)
    base = sentence(rng, 110, 3000)
    texts = [edited(rng, base, rng.uniform(0, 0.12)) for _ in range(160)]
    texts += [edited(rng, t, 0.02) for t in rng.sample(texts, 40)] + [t + " " + sentence(rng, 12, 3000) for t in rng.sample(texts, 40)]
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert pairs(near_duplicate_groups(docs, scratch)) == sorted(expected(list(enumerate(texts))))


def test_a_shared_shingle_can_lie_beyond_one_prefix(spark, scratch):
    """Made-up texts with one beginning; only the two with short ends link, and
    the shorter one's prefix holds shingles that lie beyond the other's."""
    start = [f"w{i}" for i in range(94)]
    rows = [(k, " ".join(start + [f"own{k}x{i}" for i in range(n)])) for k, n in ((1, 22), (2, 20), (3, 10))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert pairs(near_duplicate_groups(docs, scratch)) == [(1, 112, 1), (2, 110, 2), (3, 100, 2)]


@pytest.mark.parametrize("parts", [1, 5])
def test_a_shared_passage_is_one_row_for_each_holder(spark, parts):
    """Made-up prefixes: 1, 2 and 3 share a long run of shingles, 2 and 3 another one."""
    first, second = list(range(1, 10**4)), [10**12 + k * 10**15 for k in range(1, 3000)]
    rows = [(1, 20000, 3, first + [-1]), (2, 20001, 4, first + second), (3, 20002, 5, first + second + [-2]), (4, 20003, 6, [-3])]
    found = shared_rare(spark.createDataFrame(rows, "doc long, n long, matches long, rare array<long>"), parts)
    assert pairs(found.select("times", "doc", "n", "matches", "leader.doc")) == [
        (2999, 2, 20001, 4, 2), (2999, 3, 20002, 5, 2), (9999, 1, 20000, 3, 1), (9999, 2, 20001, 4, 1), (9999, 3, 20002, 5, 1),
    ]


def test_texts_are_not_shuffled_to_read_some(spark):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    ids = docs.where("doc_id % 100 = 0").select(F.col("doc_id").alias("doc"))
    found = read_sets(docs, ids, "doc_id", "text")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and "strategy=broadcast" in plan
    assert {r.doc for r in found.collect()} >= set(range(0, 1000, 100))


def test_a_copy_without_an_id_hides_no_links(spark, scratch):
    """Made-up texts: the first has no id, the second equals it, the third is near."""
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(None, text), (1, text), (2, text + " end")], "doc_id long, text string").coalesce(1)
    assert pairs(near_duplicate_groups(docs, scratch)) == [(None, 96, None), (1, 96, 1), (2, 97, 1)]


def test_one_of_each_group_stays(spark, scratch):
    text = "a b c d e f g h i j k l m n o p q r s t u v w x y z " * 3
    rows = [(3, text), (1, text), (1, text), (2, text + "end"), (7, None), (8, None), (None, text), (9, "apart"), (9, "other text")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, number int")
    left = keep_one_of_each(docs, scratch)
    assert left.columns == docs.columns
    assert pairs(left.select("doc_id")) == [(None,), (1,), (7,), (8,), (9,), (9,)]


def test_no_documents(spark, scratch):
    assert near_duplicate_groups(odd_documents(spark).limit(0), scratch).collect() == []


@pytest.mark.parametrize("times", [1, 2, 5, 1000])
def test_values_found_often(times):
    values = np.random.default_rng(0).zipf(1.5, 900).astype(np.uint64)
    unique, counts = np.unique(values, return_counts=True)
    found, often = found_often(values, times)
    assert (found.tolist(), often.tolist()) == (unique[counts > times].tolist(), counts[counts > times].tolist())


def test_values_found_often_take_little_memory():
    """Nearly all shingles of a batch are found once; no copy of them is made."""
    values = np.random.default_rng(0).integers(0, 1 << 63, 1 << 20, np.uint64)
    values[:3] = 7
    tracemalloc.start()
    found, often = found_often(values, 2)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found.tolist(), often.tolist()) == ([7], [3])
    assert most < values.nbytes / 4
