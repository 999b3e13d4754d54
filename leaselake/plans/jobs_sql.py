"""Reference SQL (DuckDB dialect) for what the layer jobs report.

Statuses and row counts of a successful run follow from the layer
definitions, so they can be stated over the raw source tables: a table's
``rows_out`` is the row count of its layer query.
"""

from __future__ import annotations

from leaselake.plans import reports_sql as R
from leaselake.plans.layers_sql import with_layers

_BRONZE = ["rent_state", "rent_city", "rent_category", "rent_person", "rent_location", "rent_property", "rent_lease"]
_SILVER = [
    "rent_person",
    "rent_log",
    "rent_state",
    "rent_city",
    "rent_category",
    "rent_location",
    "rent_property",
    "rent_lease",
]


def _bronze_cte(table: str) -> str:
    return "bronze_" + table.removeprefix("rent_")


def _silver_cte(table: str) -> str:
    return "silver_" + table.removeprefix("rent_")


BRONZE_LAYER_SQL = with_layers(
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, 'ok' AS status, count(*) AS rows_out, CAST(NULL AS VARCHAR) AS error "
        f"FROM {_bronze_cte(t)}"
        for t in _BRONZE
    )
)

QUALITY_RATIO_SQL = with_layers(
    "SELECT table_name, rows_in, rows_out, rows_out / NULLIF(rows_in, 0) * 100 AS quality_pct FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_in, "
        f"(SELECT count(*) FROM {_bronze_cte(t)}) AS rows_out"
        for t in _BRONZE
    )
    + ")"
)

SILVER_LAYER_SQL = with_layers(
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, 'ok' AS status, count(*) AS rows_out, CAST(NULL AS VARCHAR) AS error "
        f"FROM {_silver_cte(t)}"
        for t in _SILVER
    )
)

EXTRACT_TO_LANDING_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'ok' AS status, count(*) AS rows_out, CAST(NULL AS VARCHAR) AS error FROM {t}"
    for t in _BRONZE
)

_REPORTS = {
    "avg_rent_by_region": R.AVG_RENT_BY_REGION_SQL,
    "broker_ranking": R.BROKER_RANKING_SQL,
    "revenue_by_month": R.REVENUE_BY_MONTH_SQL,
    "leases_by_city": R.LEASES_BY_CITY_SQL,
    "occupancy_by_city": R.OCCUPANCY_BY_CITY_SQL,
    "term_months_by_month": R.TERM_MONTHS_BY_MONTH_SQL,
    "rent_per_m2_by_city": R.RENT_PER_M2_BY_CITY_SQL,
    "monthly_change_by_city": R.MONTHLY_CHANGE_BY_CITY_SQL,
}

_GOLD_COUNTS = [with_layers(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}") for t in ("dim_location", "dim_person", "fact_lease")] + [
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})" for name, sql in _REPORTS.items()
]

#: ``(table_name, row_count)`` of the eleven gold tables.
GOLD_TABLE_COUNTS_SQL = "\nUNION ALL\n".join(f"SELECT * FROM ({q})" for q in _GOLD_COUNTS)

GOLD_LAYER_SQL = (
    "SELECT table_name, 'ok' AS status, row_count AS rows_out, CAST(NULL AS VARCHAR) AS error "
    f"FROM ({GOLD_TABLE_COUNTS_SQL})"
)

#: The lease table after a CSV load into a text-only database.
LOAD_CSV_TO_DATABASE_SQL = """
SELECT CAST(lease_id AS VARCHAR) AS lease_id, CAST(tenant_id AS VARCHAR) AS tenant_id,
       CAST(amount AS VARCHAR) AS amount, term_date, CAST(location_id AS VARCHAR) AS location_id,
       CAST(broker_id AS VARCHAR) AS broker_id, CAST(property_id AS VARCHAR) AS property_id
FROM rent_lease
"""
