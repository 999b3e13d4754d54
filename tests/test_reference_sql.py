"""Every query that has reference SQL gives the same rows as DuckDB.

Lineage columns carry the run's clock, so bronze and silver tables are
compared on their data columns.
"""

from __future__ import annotations

import pytest
from compare import duckdb_connection, rows_differ

from leaselake import entrypoints as q
from leaselake.functions.lineage import BRONZE_LINEAGE, SILVER_LINEAGE
from leaselake.operators import cleaning_sql as C
from leaselake.operators import quality_sql as Q
from leaselake.plans import dashboard_sql as D
from leaselake.plans import jobs_sql as J
from leaselake.plans import layers_sql as L
from leaselake.plans import lease_quality_sql as LQ
from leaselake.plans import leasing_sql as LS
from leaselake.plans import market_sql as M
from leaselake.plans import people_sql as P
from leaselake.plans import reports_sql as R
from leaselake.streaming.log_daily import STREAMING_LOG_DAILY_SQL

LINEAGE = set(BRONZE_LINEAGE) | set(SILVER_LINEAGE)

CASES = {
    "clean_text_ascii": (q.clean_text_ascii, C.CLEAN_TEXT_ASCII_SQL),
    "clean_text_unicode": (q.clean_text_unicode, C.CLEAN_TEXT_UNICODE_SQL),
    "clean_tax_id": (q.clean_tax_id, C.CLEAN_TAX_ID_SQL),
    "clean_phone": (q.clean_phone, C.CLEAN_PHONE_SQL),
    "normalize_name": (q.normalize_name_query, C.NORMALIZE_NAME_SQL),
    "validate_date": (q.validate_date, C.VALIDATE_DATE_SQL),
    "apply_contract": (q.apply_contract, C.APPLY_CONTRACT_SQL),
    "dedup_rows": (q.dedup_rows, C.DEDUP_ROWS_SQL),
    "dedup_by_key": (q.dedup_by_key, C.DEDUP_BY_KEY_SQL),
    "drop_null_typed": (q.drop_null_typed, C.DROP_NULL_TYPED_SQL),
    "require_fields": (q.require_fields, C.REQUIRE_FIELDS_SQL),
    "filter_positive": (q.filter_positive, C.FILTER_POSITIVE_SQL),
    "filter_postal_code": (q.filter_postal_code, C.FILTER_POSTAL_CODE_SQL),
    "audit_primary_key": (q.audit_primary_key, Q.AUDIT_PRIMARY_KEY_SQL),
    "audit_foreign_key": (q.audit_foreign_key, Q.AUDIT_FOREIGN_KEY_SQL),
    "audit_columns": (q.audit_columns, Q.AUDIT_COLUMNS_SQL),
    "bronze_state": (q.bronze_state, L.BRONZE_STATE_ROWS_SQL),
    "bronze_city": (q.bronze_city, L.BRONZE_CITY_ROWS_SQL),
    "bronze_category": (q.bronze_category, L.BRONZE_CATEGORY_ROWS_SQL),
    "bronze_person": (q.bronze_person, L.BRONZE_PERSON_ROWS_SQL),
    "bronze_location": (q.bronze_location, L.BRONZE_LOCATION_ROWS_SQL),
    "bronze_property": (q.bronze_property, L.BRONZE_PROPERTY_ROWS_SQL),
    "bronze_lease": (q.bronze_lease, L.BRONZE_LEASE_ROWS_SQL),
    "bronze_log": (q.bronze_log, L.BRONZE_LOG_ROWS_SQL),
    "lake_overwrite": (q.lake_overwrite, L.BRONZE_LEASE_ROWS_SQL),
    "silver_person": (q.silver_person, L.SILVER_PERSON_ROWS_SQL),
    "silver_location": (q.silver_location, L.SILVER_LOCATION_ROWS_SQL),
    "silver_property": (q.silver_property, L.SILVER_PROPERTY_ROWS_SQL),
    "silver_lease": (q.silver_lease, L.SILVER_LEASE_ROWS_SQL),
    "silver_city": (q.silver_city, L.SILVER_CITY_ROWS_SQL),
    "dim_location": (q.dim_location, L.DIM_LOCATION_SQL),
    "dim_person": (q.dim_person, L.DIM_PERSON_SQL),
    "fact_lease": (q.fact_lease, L.FACT_LEASE_SQL),
    "bronze_layer": (q.bronze_layer, J.BRONZE_LAYER_SQL),
    "quality_ratio": (q.quality_ratio, J.QUALITY_RATIO_SQL),
    "silver_layer": (q.silver_layer, J.SILVER_LAYER_SQL),
    "gold_layer": (q.gold_layer, J.GOLD_LAYER_SQL),
    "avg_rent_by_region": (q.avg_rent_by_region, R.AVG_RENT_BY_REGION_SQL),
    "broker_ranking": (q.broker_ranking, R.BROKER_RANKING_SQL),
    "broker_top_k": (q.broker_top_k, R.BROKER_TOP_K_SQL),
    "revenue_by_month": (q.revenue_by_month, R.REVENUE_BY_MONTH_SQL),
    "leases_by_city": (q.leases_by_city, R.LEASES_BY_CITY_SQL),
    "leases_by_city_label": (q.leases_by_city_label, R.LEASES_BY_CITY_LABEL_SQL),
    "occupancy_by_city": (q.occupancy_by_city, R.OCCUPANCY_BY_CITY_SQL),
    "rent_per_m2_by_city": (q.rent_per_m2_by_city, R.RENT_PER_M2_BY_CITY_SQL),
    "rent_per_m2_by_state": (q.rent_per_m2_by_state, R.RENT_PER_M2_BY_STATE_SQL),
    "monthly_change_by_city": (q.monthly_change_by_city, R.MONTHLY_CHANGE_BY_CITY_SQL),
    "monthly_change_by_city_state": (q.monthly_change_by_city_state, R.MONTHLY_CHANGE_BY_CITY_STATE_SQL),
    "monthly_change_overall": (q.monthly_change_overall, R.MONTHLY_CHANGE_OVERALL_SQL),
    "avg_monthly_rent_by_city": (q.avg_monthly_rent_by_city, R.AVG_MONTHLY_RENT_BY_CITY_SQL),
    "term_months_by_month": (q.term_months_by_month, R.TERM_MONTHS_BY_MONTH_SQL),
    "term_months_overall": (q.term_months_overall, R.TERM_MONTHS_OVERALL_SQL),
    "total_revenue": (q.total_revenue, R.TOTAL_REVENUE_SQL),
    "occupancy_overall": (q.occupancy_overall, R.OCCUPANCY_OVERALL_SQL),
    "expiring_leases": (q.expiring_leases, R.EXPIRING_LEASES_SQL),
    "price_to_rent": (q.price_to_rent, R.PRICE_TO_RENT_SQL),
    "owner_portfolio": (q.owner_portfolio, R.OWNER_PORTFOLIO_SQL),
    "broker_monthly_revenue": (q.broker_monthly_revenue, R.BROKER_MONTHLY_REVENUE_SQL),
    "rent_gap_by_city": (q.rent_gap_by_city, R.RENT_GAP_BY_CITY_SQL),
    "vacancy_by_city": (q.vacancy_by_city, R.VACANCY_BY_CITY_SQL),
    "tenant_history": (q.tenant_history, R.TENANT_HISTORY_SQL),
    "lease_corrections": (q.lease_corrections, LQ.LEASE_CORRECTIONS_SQL),
    "quarantine_rejected_rows": (q.quarantine_rejected_rows, P.QUARANTINE_REJECTED_ROWS_SQL),
    "merge_reregistered_people": (q.merge_reregistered_people, P.MERGE_REREGISTERED_PEOPLE_SQL),
    "upcoming_vacancies": (q.upcoming_vacancies, LS.upcoming_vacancies_sql(q.CLOSING_DAY.isoformat())),
    "suspect_lease_amounts": (q.suspect_lease_amounts, LS.SUSPECT_LEASE_AMOUNTS_SQL),
    "comparable_rents": (q.comparable_rents, M.COMPARABLE_RENTS_SQL),
    "market_trends_by_city": (q.market_trends_by_city, M.MARKET_TRENDS_BY_CITY_SQL),
    "dashboard_lease_cube": (q.dashboard_lease_cube, D.DASHBOARD_LEASE_CUBE_SQL),
    "dashboard_refresh": (q.dashboard_refresh, D.dashboard_sql(q.CLOSING_DAY.isoformat())),
    "orphan_leases_by_reason": (q.orphan_leases_by_reason, LQ.ORPHAN_LEASES_BY_REASON_SQL),
}


def check(spark, tables_dir: str, name: str) -> None:
    fn, sql = CASES[name]
    df = fn(spark, tables_dir)
    df = df.select(*[c for c in df.columns if c not in LINEAGE])
    con = duckdb_connection(tables_dir)
    expected = con.execute(sql).fetchall()
    assert df.columns == [d[0] for d in con.description]
    diff = rows_differ(df.collect(), expected)
    assert diff is None, diff


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf_small, name):
    check(spark, sf_small, name)


ODD_CASES = [
    "quarantine_rejected_rows",
    "merge_reregistered_people",
    "comparable_rents",
    "upcoming_vacancies",
    "suspect_lease_amounts",
    "market_trends_by_city",
    "dashboard_lease_cube",
    "dashboard_refresh",
    "bronze_person",
    "bronze_lease",
    "silver_person",
    "silver_lease",
    "fact_lease",
    "dedup_by_key",
    "audit_primary_key",
    "audit_foreign_key",
    "broker_ranking",
    "monthly_change_by_city",
    "rent_per_m2_by_city",
    "occupancy_overall",
    "owner_portfolio",
    "lease_corrections",
    "orphan_leases_by_reason",
    "vacancy_by_city",
    "rent_gap_by_city",
]


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    check(spark, odd_dir, name)


@pytest.mark.parametrize("name", ["avg_rent_by_region", "broker_ranking", "silver_person", "monthly_change_by_city"])
def test_matches_reference_sql_medium(spark, sf_medium, name):
    check(spark, sf_medium, name)


def test_daily_log_reference(spark, sf_small):
    from leaselake.sources.tables import read_table
    from leaselake.streaming.log_daily import daily_entries

    con = duckdb_connection(sf_small)
    expected = con.execute(STREAMING_LOG_DAILY_SQL).fetchall()
    got = daily_entries(read_table(spark, sf_small, "rent_log")).collect()
    assert rows_differ(got, expected) is None
