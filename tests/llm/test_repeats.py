"""Removed text equals a search for every string in all smaller documents."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from corpus_rows import odd_documents, sentence

from leaselake.llm import repeats
from leaselake.llm.repeats import first_documents, remove_repeats


def expected(rows):
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - 49 if i is not None else 0):
            s = data[k : k + 50]
            first[s] = min(first.get(s, i), i)
    found = []
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - 49 if i is not None else 0):
            if first[data[k : k + 50]] < i:
                gone[k : k + 50] = True
        left = bytes(b for b, g in zip(data, gone) if not g)
        found.append((i, len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(left).hexdigest()))
    return found


@pytest.mark.parametrize("seed, merged", [(1, 1 << 20), (2, 500)])
def test_removal_equals_brute_force(spark, scratch, monkeypatch, seed, merged):
    """Made-up passages of about 50 bytes, copies, edited copies and loops."""
    monkeypatch.setattr(repeats, "MERGED_BYTES", merged)
    rng = random.Random(seed)
    passages = [sentence(rng, rng.choice([9, 10, 11, 12, 40]), 5000) for _ in range(12)] + ["é" * 24 + "ab", "é" * 25, "ab " * 60, "\0" * 70]
    texts = []
    for _ in range(90):
        parts = [rng.choice([rng.choice(passages), sentence(rng, rng.randrange(30), 5000)]) for _ in range(rng.randrange(1, 6))]
        texts.append(rng.choice(["", " ", "\n"]).join(parts))
    for _ in range(20):
        text = rng.choice(texts)
        cut = rng.randrange(len(text) + 1)
        texts += [text, text[:cut] + "#" + text[cut:]]
    rng.shuffle(texts)
    docs = odd_documents(spark, [(1000 + i, t) for i, t in enumerate(texts)])
    found = remove_repeats(docs, scratch)
    assert found.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    order = lambda r: [(v is not None, v or 0) for v in r]
    assert sorted((tuple(r)[:5] for r in found.collect()), key=order) == sorted(expected([(r.doc_id, r.text) for r in docs.collect()]), key=order)


def test_merged_transforms_find_the_first_document():
    rng = random.Random(5)
    texts = list({bytes(rng.choice(b"ab") for _ in range(rng.randrange(50, 82))) for _ in range(60)} | {b"a" * 50, b"a" * 70, b"ab" * 30})
    docs = np.array([rng.randrange(100) for _ in texts])
    for text, found in zip(texts, first_documents(texts, docs)):
        for k, doc in enumerate(found):
            assert doc == min(d for t, d in zip(texts, docs) if text[k : k + 50] in t)


def test_no_documents(spark, scratch):
    assert remove_repeats(odd_documents(spark).limit(0), scratch).collect() == []
