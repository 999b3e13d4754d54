"""Groups of near copies equal those of a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from corpus_rows import odd_documents, sentence

from leaselake.llm import sketches


def shingles(text):
    plain = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", plain)
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def expected(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    label = {i: i for i, _ in rows if i is not None}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for k, (a, x) in enumerate(sets):
        for b, y in sets[:k]:
            if a is not None and b is not None and x and y and 100 * len(x & y) >= 85 * len(x | y):
                low, high = sorted((root(a), root(b)))
                label[high] = low
    return by_id((i, len(s), None if i is None else root(i), i is None or root(i) == i) for i, s in sets)


def by_id(rows):
    return sorted(map(tuple, rows), key=lambda r: [(v is not None, v or 0) for v in r])


def edited(rng, text, share):
    return " ".join(f"new{rng.randrange(10**6)}" if rng.random() < share else w for w in text.split())


@pytest.mark.parametrize(("seed", "block"), [(1, 1 << 19), (2, 2500)])
def test_groups_equal_all_pairs(spark, scratch, monkeypatch, seed, block):
    """Made-up near copies at every distance, a large group of copies of one
    original, one whose original is missing, and texts around a shared passage."""
    monkeypatch.setattr(sketches, "BLOCK", block)
    rng = random.Random(seed)
    texts, passage = [], sentence(rng, 60)
    for _ in range(20):
        text = sentence(rng, rng.choice([2, 5, 12, 40, 150, 300]), 3000)
        texts += [text, text.upper()] + [edited(rng, text, rng.choice([0.01, 0.03, 0.05])) for _ in range(3)]
        texts.append(f"{text} {passage}")
    for size, shares in ((60, [0.005, 0.02, 0.04]), (50, [0.02, 0.03])):
        base = sentence(rng, 120, 3000)
        texts += [edited(rng, base, rng.choice(shares)) for _ in range(size)]
    rng.shuffle(texts)
    docs = odd_documents(spark, [(1000 + i, t) for i, t in enumerate(texts)] + [(1000, texts[7]), (1000, texts[9])])
    found = sketches.find_near_copies(docs, scratch)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert by_id(found.collect()) == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_similarity_follows_from_registers():
    rng = np.random.default_rng(4)
    errors = []
    for n, share in [(50, 0.9), (3000, 0.85), (3000, 0.5), (100_000, 0.85), (400, 0.1)] * 4:
        pool = rng.integers(0, 1 << 63, 2 * n, dtype=np.uint64) * np.uint64(2)
        both = int(2 * n * share / (1 + share))
        sets = [np.sort(pool[:n]), np.sort(pool[n - both : 2 * n - both])]
        a, b = (np.frombuffer(r, np.uint8) for r in sketches.sketch(sets))
        sizes = np.array([n], float)
        likely = sketches.likely_similarity(np.array([(a > b).sum()]), np.array([(a < b).sum()]), sizes, sizes)
        errors.append(likely[0] - both / (2 * n - both))
    assert np.abs(errors).max() < 0.1 and abs(np.mean(errors)) < 0.02


def test_registers_merge():
    shingles = np.random.default_rng(6).integers(0, 1 << 63, 90_000, dtype=np.uint64)
    parts = np.stack([np.frombuffer(r, np.uint8) for r in sketches.sketch([shingles[:20_000], shingles[20_000:]])])
    assert sketches.sketch([shingles])[0] == parts.max(0).tobytes()


def test_no_documents(spark, scratch):
    assert sketches.find_near_copies(odd_documents(spark).limit(0), scratch).collect() == []
