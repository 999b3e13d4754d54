"""The Merkle tree against one built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from leaselake.llm import manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The top of ``nodes`` and for each the siblings of its path in order."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for k in run:
                for i in under[k]:
                    paths[i] += [nodes[j] for j in run if j != k]
        under = [[i for k in run for i in under[k]] for run in runs]
        nodes = [sha(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


def expected(rows: list[tuple], fanout: int) -> list[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops, found = [], []
    for name in names:
        ordered = sorted(((r[0] is not None, r[0] or 0, leaf_of(r), r) for r in groups[name]), key=lambda x: x[:3])
        leaves = [x[2] for x in ordered]
        top, paths = tree(leaves, fanout)
        tops.append(top)
        found.append(list(zip([x[3][0] for x in ordered], leaves, paths)))
    root, upper = tree(tops, fanout)
    return sorted(
        ((i, leaf, top, root, sha(*path, *above)) for top, above, group in zip(tops, upper, found) for i, leaf, path in group),
        key=str,
    )


def made_up_rows(sizes: dict) -> list[tuple]:
    rng, rows = random.Random(3), []
    for lang, n in sizes.items():
        for _ in range(n):
            text = rng.choice([None, "", "Éa B\n", "x" * 3000, f"Text {rng.random()}"])
            rows.append((len(rows) * 7 % 1009, rng.choice(["a", None]), lang, rng.choice([1, None]), text))
    return rows


@pytest.mark.parametrize(("sizes", "fanout"), [({"en": 73, None: 1, "é": 9, "z": 8, "a": 2}, 8), ({"en": 1}, 8), ({"en": 65}, 4), ({str(k): k % 3 + 1 for k in range(20)}, 3)])
def test_tree_and_proofs_equal_plain_python(spark, scratch, sizes, fanout):
    rows = made_up_rows(sizes)
    rows += [rows[0], (None, None, rows[0][2], None, None)]  # a repeated row and one without an id
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    df = df.withColumn("leaf", F.lit(1)).withColumn("node", F.lit(2)).repartition(5)
    found = manifest.prove_rows(df, scratch, manifest.record_hash(COLUMNS), fanout=fanout)
    got = found.select("doc_id", "leaf", "subroot", "root", manifest.siblings_hash(), manifest.fold("leaf")).collect()
    assert sorted((tuple(r[:5]) for r in got), key=str) == expected(rows, fanout)
    assert all(r[5] == r[3] for r in got)


def test_a_changed_value_breaks_only_its_own_proof(spark, scratch):
    rows = made_up_rows({"en": 30, "de": 5})
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    altered = F.when(F.col("doc_id") == rows[4][0], manifest.record_hash([*COLUMNS[:-1], F.lit("other")]))
    found = manifest.prove_rows(df, scratch, manifest.record_hash(COLUMNS), carry={"altered": altered})
    broken = found.where(manifest.fold(F.coalesce("altered", "leaf")) != F.col("root"))
    assert [r.doc_id for r in broken.collect()] == [rows[4][0]]


def test_empty_table_has_no_proofs(spark, scratch):
    df = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert manifest.prove_rows(df, scratch, manifest.record_hash(COLUMNS)).count() == 0
