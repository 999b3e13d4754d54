"""Identity clusters against a brute-force union-find. Tax ids and phones
below are made up for the tests."""

from __future__ import annotations

import re

from rental_rows import frame

from leaselake.operators.identity import identity_clusters
from leaselake.sources.tables import read_table


def brute_force(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owners = {}
    for pid, tax, phone in rows:
        if pid is None:
            continue
        parent.setdefault(pid, pid)
        keys = []
        if tax is not None and re.sub(r"[^0-9]", "", tax):
            keys.append("t" + re.sub(r"[^0-9]", "", tax))
        if phone is not None and len(re.sub(r"[^0-9]", "", phone)) >= 8:
            keys.append("p" + re.sub(r"[^0-9]", "", phone))
        for k in keys:
            if k in owners:
                union(owners[k], pid)
            else:
                owners[k] = pid
    return {p: find(p) for p in parent}


def test_chains_and_short_phones(spark):
    rows = [
        (1, "111.111.111-11", "(11) 90000-0001"),
        (2, "11111111111", "11 90000 0002"),
        (3, None, "(11) 90000-0002"),
        (4, "999", "1234"),
        (5, None, None),
        (6, "---", "11900000001"),
        (6, "---", "11900000001"),
        (7, "9-9-9", "1234"),
        (8, "", "+55 (11) 90000-0001"),
    ]
    people = frame(spark, "rent_person", [(pid, "x", tax, "", "", phone, "M") for pid, tax, phone in rows])
    got = {r.person_id: r.cluster_id for r in identity_clusters(people).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 1, 7: 4, 8: 8}
    assert got == brute_force(rows)


def test_matches_union_find(spark, sf_small):
    people = read_table(spark, sf_small, "rent_person")
    expected = brute_force([(r.person_id, r.tax_id, r.phone) for r in people.collect()])
    got = {r.person_id: r.cluster_id for r in identity_clusters(people).collect()}
    assert got == expected
    assert any(p != c for p, c in got.items())


def test_long_chain_settles(spark):
    n = 300
    rows = [(i, f"{i:011d}", f"{i + 1:011d}") for i in range(n, 0, -1)]
    chained = [(pid, tax if pid % 2 else f"{pid - 1:011d}", phone) for pid, tax, phone in rows]
    people = frame(spark, "rent_person", [(pid, "x", tax, "", "", phone, "M") for pid, tax, phone in chained])
    got = {r.person_id: r.cluster_id for r in identity_clusters(people).collect()}
    assert got == brute_force(chained)
    assert len(set(got.values())) < n
