"""A hand-checked example: every report on a few rows with known answers.

Silver drops location 103 (short postal code), property 5 (price 0), person
3 (same tax id as person 1) and lease 8 (amount 0). The fact holds leases
1-6 (lease 7's property was dropped); geographic reports also lose lease 6,
and the broker ranking loses lease 5 (its broker was person 3).
"""

from __future__ import annotations

import datetime as dt

import pytest
from rental_rows import worked_example

from leaselake.context import RunContext
from leaselake.plans import reports
from leaselake.plans.layers import Layers

AS_OF = dt.date(2024, 2, 29)


@pytest.fixture(scope="module")
def layers(spark):
    return Layers(worked_example(spark), RunContext(dt.datetime(2024, 2, 29, 12), AS_OF))


def rows(df, digits=4):
    out = set()
    for r in df.collect():
        out.add(tuple(round(v, digits) if isinstance(v, float) else v for v in r))
    return out


def test_fact_and_dimensions(layers):
    assert sorted(r.lease_id for r in layers.fact_lease.collect()) == [1, 2, 3, 4, 5, 6]
    assert sorted(r.location_id for r in layers.dim_location.collect()) == [100, 101, 102]
    assert rows(layers.dim_person.select("person_id", "person_name", "tax_id")) == {
        (1, "ANA", "11111111111"),
        (2, "BIA", "22222222222"),
        (4, "CAIO", "33333333333"),
    }


def test_geo_reports(layers):
    f, d = layers.fact_lease, layers.dim_location
    assert rows(reports.avg_rent_by_region(f, d)) == {
        ("Santos", "São Paulo", 2166.6667, 3),
        ("Barros", "São Paulo", 2000.0, 1),
        ("Barros", "Acre", 1000.0, 1),
    }
    assert rows(reports.leases_by_city(f, d)) == {
        ("Santos", "São Paulo", 3, 6500),
        ("Barros", "São Paulo", 1, 2000),
        ("Barros", "Acre", 1, 1000),
    }
    assert rows(reports.leases_by_city_label(f, d)) == {("Santos (SP)", 3), ("Barros (SP)", 1), ("Barros (AC)", 1)}
    assert rows(reports.occupancy_by_city(f, d, layers.silver_property_rows)) == {("Santos", 60.0, 3), ("Barros", 40.0, 2)}
    assert rows(reports.rent_per_m2_by_city(f, d, layers.silver_property_rows)) == {
        ("Santos", "São Paulo", 43.3333, 2166.6667),
        ("Barros", "São Paulo", 20.0, 2000.0),
        ("Barros", "Acre", 40.0, 1000.0),
    }
    assert rows(reports.rent_per_m2_by_state(f, d, layers.silver_property_rows)) == {
        ("SP", 34.0, 2125.0),
        ("AC", 40.0, 1000.0),
    }
    assert rows(reports.monthly_change_by_city(f, d)) == {
        ("Santos", 2024, 1, 2000.0, None),
        ("Santos", 2024, 3, 2500.0, 25.0),
        ("Barros", 2024, 2, 1500.0, None),
    }
    assert rows(reports.avg_monthly_rent_by_city(f, d)) == {("Santos", 2250.0), ("Barros", 1500.0)}
    assert rows(reports.vacancy_by_city(f, layers.silver_property_rows, d)) == {
        ("Santos", "São Paulo", 1, 0, 0.0),
        ("Barros", "São Paulo", 2, 1, 50.0),
        ("Barros", "Acre", 1, 0, 0.0),
    }
    assert rows(reports.rent_gap_by_city(f, d)) == {
        ("Santos", "São Paulo", 1000.0, 2166.6667, 2.1667),
        ("Barros", "São Paulo", 2000.0, 2000.0, 1.0),
        ("Barros", "Acre", 1000.0, 1000.0, 1.0),
    }


def test_fact_reports(layers):
    f = layers.fact_lease
    assert rows(reports.revenue_by_month(f)) == {(2024, 1, 4000, 2), (2024, 2, 3000, 2), (2024, 3, 4000, 2)}
    assert rows(reports.total_revenue(f)) == {(11000, 6)}
    assert rows(reports.term_months_by_month(f, AS_OF)) == {(2024, 1, -1.2258), (2024, 2, -0.3065), (2024, 3, 0.6935)}
    assert rows(reports.term_months_overall(f, AS_OF)) == {(-0.2796,)}
    assert rows(reports.expiring_leases(f, AS_OF)) == {(3,)}
    assert rows(reports.expiring_leases(f, AS_OF, horizon_days=10)) == {(2,)}
    assert rows(reports.occupancy_overall(f, layers.silver_property_rows)) == {(4, 5, 80.0)}
    by_location = reports.occupancy_overall(f, layers.silver_property_rows, by=["location_id"])
    assert rows(by_location) == {(100, 1, 1, 100.0), (101, 1, 2, 50.0), (102, 1, 1, 100.0), (103, 1, 1, 100.0)}
    assert rows(reports.price_to_rent(layers.silver_property_rows)) == {(125.0,)}
    assert rows(reports.monthly_change_overall(f)) == {
        (2024, 1, 2000.0, None),
        (2024, 2, 1500.0, -25.0),
        (2024, 3, 2000.0, 33.3333),
    }


def test_tenant_history(layers):
    got = rows(reports.tenant_history(layers.fact_lease, layers.dim_person))
    assert got == {
        (4, "CAIO", 4, dt.date(2024, 1, 15), dt.date(2024, 3, 31), 8500),
        (1, "ANA", 2, dt.date(2024, 2, 10), dt.date(2024, 3, 10), 2500),
    }


def test_broker_ranking_and_top_k(layers):
    ranking = reports.broker_ranking(layers.fact_lease, layers.dim_person)
    assert rows(ranking) == {(1, "ANA", 2, 3500, 1), (2, "BIA", 2, 5000, 1), (4, "CAIO", 1, 1500, 2)}
    assert {r.broker_id for r in reports.broker_top_k(layers.fact_lease, layers.dim_person, k=1).collect()} == {1, 2}
    with pytest.raises(ValueError):
        reports.broker_top_k(layers.fact_lease, layers.dim_person, k=0)


def test_lazy_and_written_fact_agree(layers):
    """The fact built from lease rows equals the fact built from the full
    silver lease table (its lookups never change which leases exist)."""
    from leaselake.plans import star

    full = star.fact_lease(layers.silver_lease, layers.silver_property)
    assert rows(full) == rows(layers.fact_lease)
