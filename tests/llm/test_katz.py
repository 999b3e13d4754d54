"""Scores equal a word-by-word evaluation, and probabilities add up to 1."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import pytest
from corpus_rows import odd_documents
from pyspark.sql import functions as F

from leaselake.llm import katz


def tokens(text):
    plain = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", plain) + [None]


class Model:
    def __init__(self, texts):
        lists = [tokens(t) for t in texts]
        self.words = Counter(w for ws in lists for w in ws)
        self.total = sum(self.words.values())
        self.pairs = Counter(p for ws in lists for p in zip([None, *ws], ws))
        self.factors = katz.discounts(Counter(self.pairs.values()))
        self.whole = self.total + 0.5 * (len(self.words) + 1)

    def single(self, w):
        return (self.words[w] + 0.5) / self.whole

    def seen(self, v, w):
        n = self.pairs[v, w]
        return (self.factors[n - 1] if n <= len(self.factors) else 1) * n / self.words[v]

    def probability(self, v, w):
        if (v, w) in self.pairs:
            return self.seen(v, w)
        after = [b for a, b in self.pairs if a == v]
        rest = (1 - sum(self.seen(v, b) for b in after)) / (1 - sum(map(self.single, after)))
        return max(rest, 1e-9) * self.single(w)


@pytest.mark.parametrize("known_in", [10**6, 60])
def test_scores_equal_a_walk_over_the_words(spark, scratch, monkeypatch, known_in):
    monkeypatch.setattr(katz, "KNOWN_IN", known_in)
    docs = odd_documents(spark)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    held = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 5 == 1
    model = Model([t for i, t in rows if not held(i)])
    expected = []
    for i, text in rows:
        ws = tokens(text)
        base = sum(math.log10(model.single(w)) for w in ws)
        score = sum(math.log10(model.probability(v, w)) for v, w in zip([None, *ws], ws))
        expected.append((i, held(i), len(ws), sum(w in model.words for w in ws), model.total, base, score))
    found = katz.score_documents(docs, scratch)
    assert found.columns == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    order = lambda r: (r[0] is not None, r[0] or 0, r[2], r[5])
    for got, want in zip(sorted(map(tuple, found.collect()), key=order), sorted(expected, key=order), strict=True):
        assert got[:5] == want[:5]
        assert got[5:] == pytest.approx(want[5:])


def test_probabilities_add_up():
    model = Model(["a b a c a b d", "b a b", "c c a b", "a", "d a b c"] * 3)
    for v in [None, *"abcd"]:
        assert sum(model.probability(v, w) for w in [*model.words, "never seen"]) == pytest.approx(1)


def test_pairs_help_on_held_out_text(spark, sf_medium, scratch):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    sums = katz.score_documents(docs, scratch).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > sums[1]


def test_pairs_of_rare_words_count(spark, scratch):
    """Made-up text where two rare words always meet, among 300,000 others."""
    rows = [(0, "rare pair"), (1, "rare pair"), (2, "rare pair"), *((i, "the same words again " * 250) for i in range(3, 303))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = katz.score_texts(docs, "true", scratch).where("doc_id = 0").first()
    assert found.score > found.base_score + 3


def test_no_documents(spark, scratch):
    assert katz.score_documents(odd_documents(spark).limit(0), scratch).collect() == []
