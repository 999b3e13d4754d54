"""The dashboard's cube of lease totals."""

from __future__ import annotations

from leaselake.plans.dashboard import lease_cube


def test_all_levels_of_the_cube_share_one_shuffle(spark):
    fact = spark.createDataFrame(
        [(1, 1, 7, 10, "2024-01-05"), (1, 2, 7, 20, "2024-02-05"), (2, 2, None, 30, None), (3, 1, 8, None, "2025-01-01")],
        "location_id long, property_id long, tenant_id long, amount long, term_date string",
    ).selectExpr("location_id", "property_id", "tenant_id", "amount", "CAST(term_date AS date) AS term_date")
    places = spark.createDataFrame([(1, "S", "A"), (2, "S", "B"), (3, "T", "A")], "location_id long, state_name string, city_name string")
    cube = lease_cube(fact, places)
    assert cube._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(kind") == 2
    found = {tuple(r)[:6]: tuple(r)[6:] for r in cube.collect()}
    assert found["all", "all", None, None, None, None] == (4, 60, 2, 2)
    assert found["state", "all", "S", None, None, None] == (3, 60, 1, 2)
    assert found["all", "year", None, None, 2024, None] == (2, 30, 1, 2)
    assert found["all", "month", None, None, None, None] == (1, 30, 0, 1)
    assert found["city", "month", "T", "A", 2025, 1] == (1, None, 1, 1)
    assert len(found) == 1 + 2 + 3 + 3 + 3 + 3 + 4 + 4 + 4
