"""Quality traits equal a plain reading of each text; votes find bad texts."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from corpus_rows import odd_documents, pairs
from pyspark.sql import functions as F

from leaselake.llm.quality import fit_votes, judge_quality, keep_good


def traits(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    triples = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_traits_equal_a_plain_reading(spark, scratch):
    docs = odd_documents(spark)
    found = judge_quality(docs, scratch)
    expected = []
    for row in docs.collect():
        t = traits(row.text)
        expected.append((row.doc_id, *t, t[0] < 50 or 100 * t[4] > 50 * t[0]))
    order = lambda r: [(v is not None, v or 0) for v in r]
    assert sorted((tuple(r)[:7] for r in found.collect()), key=order) == sorted(expected, key=order)
    assert all(not r.kept for r in found.collect() if r.base_failed)


def test_good_rows_keep_their_columns(spark, scratch):
    docs = odd_documents(spark)
    good = keep_good(docs, scratch)
    assert good.columns == docs.columns
    assert set(pairs(good.select("doc_id", "text"))) <= set(pairs(docs.select("doc_id", "text")))
    assert good.where(F.length("text") > 400).count() > 10


def test_votes_recover_planted_accuracies():
    """Made-up votes: 2 in 10 texts are bad, and each rule sees 40 % of those."""
    rng = np.random.default_rng(1)
    bad = rng.random(20_000) < 0.2
    votes = np.where(rng.random((20_000, 6)) < np.where(bad[:, None], 0.4, 0.01), 2, 1)
    votes[rng.random(votes.shape) < 0.2] = 0
    rows, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_votes(rows, counts)
    weights = np.array(model.weights)
    odds = model.prior + np.where(votes == 1, weights[:, 0], np.where(votes == 2, weights[:, 1], 0)).sum(1)
    assert ((odds < 0) == bad).mean() > 0.93


def test_held_out_labels(spark, sf_medium, scratch):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    labels = spark.read.parquet(f"{sf_medium}/labels.parquet")
    found = judge_quality(docs, scratch).join(labels, "doc_id").where("n_words >= 50").groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
    share = dict(map(tuple, found.collect()))
    assert share[1] > 0.95 and share[0] < 0.2


def test_no_documents(spark, scratch):
    assert judge_quality(odd_documents(spark).limit(0), scratch).collect() == []
