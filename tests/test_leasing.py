"""The rent index against a full least-squares fit, and the history of properties."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from leaselake.operators.order_statistics import range_kth
from leaselake.plans.history import add_day
from leaselake.plans.leasing import same_property_rent_index
from leaselake.sources.lake import SILVER, Lake


def full_fit(rows):
    """ln(amount) by one indicator for each property and month; month -> effect."""
    properties, months = sorted({r[0] for r in rows}), sorted({r[2].replace(day=1) for r in rows})
    design = np.zeros((len(rows), len(properties) + len(months)))
    for k, (p, _, d) in enumerate(rows):
        design[k, properties.index(p)] = design[k, len(properties) + months.index(d.replace(day=1))] = 1
    effects = np.linalg.lstsq(design, np.log([r[1] for r in rows]), rcond=None)[0][len(properties) :]
    return dict(zip(months, effects))


def test_index_equals_the_full_fit(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(12), rng.randrange(100, 9000), dt.date(2024, rng.randrange(1, 8), rng.randrange(1, 28))) for _ in range(90)]
    apart = [(99, 500, dt.date(2025, 1, 5)), (99, 700, dt.date(2025, 3, 5))]  # no property links these to the others
    undated = [(3, 100, None)]
    found = same_property_rent_index(spark.createDataFrame(rows + apart + undated, "property_id long, amount long, term_date date").repartition(3))
    effects = full_fit(rows)
    counts = {m: sum(r[2].replace(day=1) == m for r in rows) for m in effects}
    base = min(effects, key=lambda m: (-counts[m], m))
    got = {dt.date(r.year, r.month, 1): (r.lease_count, r.rent_index) for r in found.collect()}
    assert got.pop(dt.date(2025, 1, 1)) == (1, None) and got.pop(dt.date(2025, 3, 1)) == (1, None)
    assert {m: n for m, (n, _) in got.items()} == counts
    for m, (_, index) in got.items():
        assert index == pytest.approx(100 * np.exp(effects[m] - effects[base]), rel=1e-9)


def test_index_of_no_leases(spark):
    assert same_property_rent_index(spark.createDataFrame([], "property_id long, amount long, term_date date")).count() == 0


def test_history_keeps_every_version(spark, scratch):
    lake = Lake(spark, scratch)
    days = [dt.date(2025, 1, d) for d in (1, 2, 3, 4)]
    exports = [[(1, 10), (2, None), (3, 5), (3, 5)], [(1, 11), (2, None)], [(1, 10), (2, None), (3, 5)], [(2, None), (3, 5)]]
    for day, rows in zip(days, exports):
        for _ in range(2):  # the same day again changes nothing
            found = add_day(lake, spark.createDataFrame(rows, "property_id long, rent long"), day)
        valid = found.where((found.valid_from <= day) & found.valid_to.isNull()).select("property_id", "rent")
        assert sorted(map(tuple, valid.collect())) == sorted(set(rows))
    a, b, c, d = days
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, 10, a, a), (1, 11, b, b), (1, 10, c, c), (2, None, a, None), (3, 5, a, a), (3, 5, c, None)], key=str
    )
    with pytest.raises(ValueError):
        add_day(lake, spark.createDataFrame([(1, 1)], "property_id long, rent long"), a)
    assert lake.in_parts(SILVER, "property_history")


def test_order_statistics_of_ranges():
    rng = np.random.default_rng(3)
    values, weights = rng.integers(0, 9, 50), rng.integers(1, 4, 50)
    starts = rng.integers(0, 49, 200)
    ends = starts + 1 + rng.integers(0, 50 - starts)
    sizes = np.array([weights[a:b].sum() for a, b in zip(starts, ends)])
    kth = rng.integers(0, sizes)
    wanted = [np.sort(np.repeat(values[a:b], weights[a:b]))[k] for a, b, k in zip(starts, ends, kth)]
    assert range_kth(values, weights, starts, ends, kth).tolist() == wanted
