"""Physical plans: no Python in the task, no Cartesian product, filters and
column pruning reach the Parquet scan, no window over raw rows."""

from __future__ import annotations

import pytest

from leaselake import entrypoints as q

REPORTS = [
    "avg_rent_by_region",
    "broker_ranking",
    "occupancy_by_city",
    "rent_per_m2_by_city",
    "monthly_change_by_city",
    "approx_distinct_tenants_by_city",
    "approx_median_amount_by_city",
    "occupancy_overall",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans_stay_in_the_jvm(spark, sf_small, name):
    plan = plan_text(getattr(q, name)(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_filters_and_pruning_reach_the_scan(spark, sf_small):
    plan = plan_text(q.filter_positive(spark, sf_small))
    assert "PushedFilters: [IsNotNull(monthly_rent), IsNotNull(purchase_price), GreaterThan(monthly_rent,0)" in plan
    names = plan_text(q.clean_tax_id(spark, sf_small))
    assert "ReadSchema: struct<person_id:bigint,tax_id:string>" in names


def test_ranking_has_no_window_over_rows(spark, sf_small):
    df = q.broker_ranking(spark, sf_small)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "row_number() windowspecdefinition(_range" in plan
    assert "Aggregate [_range" in plan
    assert "dense_rank" not in plan


@pytest.mark.parametrize(
    "name", ["avg_rent_by_region", "monthly_change_by_city", "approx_distinct_tenants_by_city", "approx_median_amount_by_city"]
)
def test_geo_reports_aggregate_before_the_location_join(spark, sf_small, name):
    plan = getattr(q, name)(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    join_at = next(i for i, line in enumerate(lines) if "Join Inner" in line and "location_id" in line)
    below = "\n".join(lines[join_at:])
    assert "Aggregate [location_id" in below


def test_foreign_keys_are_checked_without_sorting_child_rows(spark, sf_small):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(q.audit_foreign_key(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan and plan.count("ShuffledHashJoin") == 7
