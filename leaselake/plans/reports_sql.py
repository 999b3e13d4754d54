"""Reference SQL (DuckDB dialect) for the gold reports.

Every report is stated directly over raw leases joined to geography
(``geo``) or over the fact, with no pre-aggregation, so the tests check the
Spark plans' two-step aggregates against the plain definition. DuckDB types
are cast to the Spark result types (its integer sums are HUGEINT, its
``year`` BIGINT).
"""

from __future__ import annotations

from leaselake.plans.layers_sql import with_layers


def months_sql(d: str, as_of: str) -> str:
    """Signed fractional months from ``as_of`` to ``d`` (both dates):
    whole when the days are equal or both end their month, else the day
    difference over 31."""
    return (
        f"((12 * (year({d}) - year({as_of})) + month({d}) - month({as_of})) + "
        f"CASE WHEN day({d}) = day({as_of}) OR ({d} = last_day({d}) AND {as_of} = last_day({as_of})) "
        f"THEN 0 ELSE (day({d}) - day({as_of})) / 31.0 END)"
    )


AVG_RENT_BY_REGION_SQL = with_layers(
    "SELECT city_name, state_name, avg(amount) AS avg_amount, count(*) AS lease_count "
    "FROM geo GROUP BY city_name, state_name"
)

BROKER_RANKING_SQL = with_layers(
    """
SELECT broker_id, person_name, lease_count, total_amount,
       CAST(dense_rank() OVER (ORDER BY lease_count DESC) AS INTEGER) AS ranking
FROM (
  SELECT f.broker_id, d.person_name, count(*) AS lease_count, CAST(sum(f.amount) AS BIGINT) AS total_amount
  FROM fact_lease f JOIN dim_person d ON f.broker_id = d.person_id
  GROUP BY f.broker_id, d.person_name)
"""
)

BROKER_TOP_K_SQL = f"SELECT * FROM ({BROKER_RANKING_SQL}) WHERE ranking <= 10"

REVENUE_BY_MONTH_SQL = with_layers(
    "SELECT CAST(year(term_date) AS INTEGER) AS year, CAST(month(term_date) AS INTEGER) AS month, "
    "CAST(sum(amount) AS BIGINT) AS revenue, count(*) AS lease_count FROM fact_lease GROUP BY 1, 2"
)

LEASES_BY_CITY_SQL = with_layers(
    "SELECT city_name, state_name, count(*) AS lease_count, CAST(sum(amount) AS BIGINT) AS revenue "
    "FROM geo GROUP BY city_name, state_name"
)

LEASES_BY_CITY_LABEL_SQL = with_layers(
    "SELECT city_name || ' (' || state_code || ')' AS city_label, count(*) AS lease_count "
    "FROM geo GROUP BY city_name, state_code"
)

OCCUPANCY_BY_CITY_SQL = with_layers(
    """
SELECT city_name,
       count(*) / NULLIF((SELECT count(*) FROM silver_property), 0) * 100 AS occupancy_pct,
       count(*) AS lease_count
FROM geo GROUP BY city_name
"""
)


def _rent_per_m2(keys: str) -> str:
    return with_layers(
        f"""
SELECT {keys},
       avg(CASE WHEN p.area_m2 IS NOT NULL THEN g.amount END)
         / NULLIF(avg(CAST(p.area_m2 AS DOUBLE)), 0) AS amount_per_m2,
       avg(g.amount) AS avg_amount
FROM geo g LEFT JOIN silver_property p ON g.property_id = p.property_id
GROUP BY {keys}
"""
    )


RENT_PER_M2_BY_CITY_SQL = _rent_per_m2("city_name, state_name")
RENT_PER_M2_BY_STATE_SQL = _rent_per_m2("state_code")


def _monthly_change(keys: list[str], source: str) -> str:
    k = ", ".join(keys)
    part = f"PARTITION BY {k} " if keys else ""
    lead = f"{k}, " if keys else ""
    return with_layers(
        f"""
SELECT {lead}year, month, avg_amount,
       CASE WHEN prev = 0 THEN NULL ELSE (avg_amount - prev) / prev * 100 END AS change_pct
FROM (
  SELECT *, lag(avg_amount) OVER ({part}ORDER BY year NULLS FIRST, month NULLS FIRST) AS prev
  FROM (
    SELECT {lead}CAST(year(term_date) AS INTEGER) AS year, CAST(month(term_date) AS INTEGER) AS month,
           avg(amount) AS avg_amount
    FROM {source} GROUP BY ALL))
"""
    )


MONTHLY_CHANGE_BY_CITY_SQL = _monthly_change(["city_name"], "geo")
MONTHLY_CHANGE_BY_CITY_STATE_SQL = _monthly_change(["city_name", "state_code"], "geo")
MONTHLY_CHANGE_OVERALL_SQL = _monthly_change([], "fact_lease")

AVG_MONTHLY_RENT_BY_CITY_SQL = with_layers(
    """
SELECT city_name, avg(avg_amount) AS avg_monthly_amount FROM (
  SELECT city_name, year(term_date) AS y, month(term_date) AS m, avg(amount) AS avg_amount
  FROM geo GROUP BY city_name, y, m)
GROUP BY city_name
"""
)

TERM_MONTHS_BY_MONTH_SQL = with_layers(
    "SELECT CAST(year(term_date) AS INTEGER) AS year, CAST(month(term_date) AS INTEGER) AS month, "
    f"avg({months_sql('term_date', 'current_date')}) AS avg_months FROM fact_lease GROUP BY 1, 2"
)

TERM_MONTHS_OVERALL_SQL = with_layers(
    f"SELECT avg({months_sql('term_date', 'current_date')}) AS avg_months FROM fact_lease "
    "WHERE term_date IS NOT NULL"
)

TOTAL_REVENUE_SQL = with_layers(
    "SELECT CAST(sum(amount) AS BIGINT) AS revenue, count(*) AS lease_count FROM fact_lease"
)

OCCUPANCY_OVERALL_SQL = with_layers(
    """
SELECT leased, registered, leased / NULLIF(registered, 0) * 100 AS occupancy_pct FROM (
  SELECT count(DISTINCT p.property_id) FILTER (
           WHERE p.property_id IN (SELECT property_id FROM fact_lease)) AS leased,
         count(DISTINCT p.property_id) AS registered
  FROM silver_property p)
"""
)

EXPIRING_LEASES_SQL = with_layers(
    "SELECT count(*) FILTER (WHERE term_date >= current_date) AS lease_count FROM fact_lease"
)

PRICE_TO_RENT_SQL = with_layers(
    "SELECT CAST(sum(purchase_price) AS DOUBLE) / NULLIF(CAST(sum(monthly_rent) AS DOUBLE), 0) AS price_to_rent "
    "FROM silver_property"
)

OWNER_PORTFOLIO_SQL = with_layers(
    """
SELECT p.owner_id, d.person_name, count(*) AS properties,
       CAST(sum(p.purchase_price) AS BIGINT) AS total_purchase_price,
       CAST(sum(p.monthly_rent) AS BIGINT) AS total_monthly_rent,
       CAST(coalesce(sum(l.leases), 0) AS BIGINT) AS leases
FROM silver_property p
JOIN dim_person d ON p.owner_id = d.person_id
LEFT JOIN (SELECT property_id, count(*) AS leases FROM fact_lease GROUP BY property_id) l
  ON p.property_id = l.property_id
GROUP BY p.owner_id, d.person_name
"""
)

BROKER_MONTHLY_REVENUE_SQL = with_layers(
    """
SELECT f.broker_id, d.person_name, CAST(year(f.term_date) AS INTEGER) AS year,
       CAST(month(f.term_date) AS INTEGER) AS month, CAST(sum(f.amount) AS BIGINT) AS revenue,
       count(*) AS lease_count
FROM fact_lease f JOIN dim_person d ON f.broker_id = d.person_id
GROUP BY 1, 2, 3, 4
"""
)

RENT_GAP_BY_CITY_SQL = with_layers(
    """
SELECT city_name, state_name, avg(monthly_rent) AS avg_listed_rent, avg(amount) AS avg_amount,
       avg(amount) / NULLIF(avg(monthly_rent), 0) AS amount_to_rent
FROM geo GROUP BY city_name, state_name
"""
)

VACANCY_BY_CITY_SQL = with_layers(
    """
SELECT d.city_name, d.state_name, count(*) AS properties,
       count(*) FILTER (WHERE p.property_id NOT IN (SELECT property_id FROM fact_lease)) AS vacant,
       count(*) FILTER (WHERE p.property_id NOT IN (SELECT property_id FROM fact_lease)) / count(*) * 100
         AS vacancy_pct
FROM (SELECT DISTINCT property_id, location_id FROM silver_property) p
JOIN dim_location d ON p.location_id = d.location_id
GROUP BY d.city_name, d.state_name
"""
)

TENANT_HISTORY_SQL = with_layers(
    """
SELECT f.tenant_id, d.person_name, count(*) AS leases, min(f.term_date) AS first_term_date,
       max(f.term_date) AS last_term_date, CAST(sum(f.amount) AS BIGINT) AS total_amount
FROM fact_lease f JOIN dim_person d ON f.tenant_id = d.person_id
GROUP BY f.tenant_id, d.person_name
"""
)
