"""The mix keeps every source within one block of its share at every slot."""

from __future__ import annotations

from collections import Counter

import pytest
from corpus_rows import odd_documents, pairs

from leaselake.llm.mixing import in_mixed_order, mix_sources, plan_period


def corpus(spark, sizes):
    rows = [(1000 * k + i, f"s{k}") for k, n in enumerate(sizes) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, source string").repartition(4)


@pytest.mark.parametrize("shares", [[1], [1, 1], [3, 2, 1], [50, 1, 1, 1, 7], [7, 7, 5, 3, 3, 2, 1, 1]])
def test_period_meets_every_release_and_deadline(spark, shares):
    plan = plan_period(spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(shares)], "key string, share long")).collect()
    assert sorted(t for row in plan for t in row.turns) == list(range(sum(shares)))
    for row in plan:
        assert row.period == sum(shares) and len(row.turns) == row.share
        for k, slot in enumerate(row.turns):
            assert k * row.period // row.share <= slot < -(-(k + 1) * row.period // row.share)


def test_every_prefix_is_within_a_block_of_the_weights(spark):
    weights = {"s0": 0.5, "s1": 0.3, "s2": 0.2}
    mixed = mix_sources(corpus(spark, [900, 540, 360]), weights, block_docs=10, slots=10).orderBy("slot", "place").collect()
    seen = Counter()
    for i, row in enumerate(mixed, 1):
        seen[row.source] += 1
        if i % 10 == 0:
            assert row.release <= row.slot < row.due
            assert all(abs(seen[s] - w * i) < 10 for s, w in weights.items())


def test_each_row_comes_once_though_sources_run_dry(spark):
    docs = corpus(spark, [500, 3, 40])
    mixed = mix_sources(docs, block_docs=7)
    assert pairs(mixed.select("doc_id", "source")) == pairs(docs)
    assert mixed.select("slot", "place").distinct().count() == 543
    assert mix_sources(docs, block_docs=7).exceptAll(mixed).count() == 0


def test_odd_rows_keep_their_columns(spark):
    docs = odd_documents(spark).withColumnRenamed("traits", "slot")
    mixed = in_mixed_order(docs, block_docs=2)
    assert mixed.columns == docs.columns
    assert mixed.exceptAll(docs).count() == 0 and docs.exceptAll(mixed).count() == 0
    assert in_mixed_order(docs.limit(0)).collect() == []
