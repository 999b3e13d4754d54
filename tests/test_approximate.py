"""Approximate reports stay within their stated error."""

from __future__ import annotations

from compare import duckdb_connection

from leaselake import entrypoints as q
from leaselake.plans.layers_sql import with_layers


def test_distinct_tenants_within_five_percent(spark, sf_medium):
    got = {(r.city_name, r.state_name): r.tenants for r in q.approx_distinct_tenants_by_city(spark, sf_medium).collect()}
    con = duckdb_connection(sf_medium)
    exact = dict(
        ((c, s), n)
        for c, s, n in con.execute(
            with_layers("SELECT city_name, state_name, count(DISTINCT tenant_id) FROM geo GROUP BY 1, 2")
        ).fetchall()
    )
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_median_rank_within_one_percent(spark, sf_medium):
    got = {(r.city_name, r.state_name): (r.median_amount, r.lease_count) for r in q.approx_median_amount_by_city(spark, sf_medium).collect()}
    con = duckdb_connection(sf_medium)
    amounts = {}
    for c, s, a in con.execute(with_layers("SELECT city_name, state_name, amount FROM geo")).fetchall():
        amounts.setdefault((c, s), []).append(a)
    assert set(got) == set(amounts)
    for key, values in amounts.items():
        values.sort()
        n = len(values)
        median, count = got[key]
        assert count == n
        assert median in values
        tolerance = max(1, 0.01 * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == median]
        assert any(abs(rank - n / 2) <= tolerance for rank in ranks) or (
            values[max(0, int(n / 2 - tolerance))] <= median <= values[min(n - 1, int(n / 2 + tolerance))]
        ), key
