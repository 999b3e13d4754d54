"""Reference SQL (DuckDB dialect) for the dashboard's tables: each level and
each figure is computed on its own."""

from __future__ import annotations

from leaselake.plans.layers_sql import with_layers
from leaselake.plans.reports_sql import months_sql

DASHBOARD_LEASE_CUBE_SQL = with_layers(
    """
SELECT CASE WHEN grouping(city_name) = 0 THEN 'city' WHEN grouping(state_name) = 0 THEN 'state' ELSE 'all' END AS place_level,
       CASE WHEN grouping(month) = 0 THEN 'month' WHEN grouping(year) = 0 THEN 'year' ELSE 'all' END AS period_level,
       state_name, city_name, year, month,
       count(*) AS lease_count, CAST(sum(amount) AS BIGINT) AS revenue,
       count(DISTINCT tenant_id) AS tenants, count(DISTINCT property_id) AS properties
FROM (SELECT *, CAST(year(term_date) AS INTEGER) AS year, CAST(month(term_date) AS INTEGER) AS month FROM geo)
GROUP BY GROUPING SETS ((), (year), (year, month), (state_name), (state_name, year), (state_name, year, month),
                        (state_name, city_name), (state_name, city_name, year), (state_name, city_name, year, month))
HAVING count(*) > 0
"""
)


def dashboard_sql(as_of: str) -> str:
    """All figures of the dashboard on the day ``as_of`` (ISO format)."""
    day = f"DATE '{as_of}'"
    return with_layers(
        f"""
SELECT 'total_revenue' AS panel, NULL AS label, CAST(sum(amount) AS DOUBLE) AS value FROM fact_lease
UNION ALL SELECT 'occupancy_overall', NULL,
  count(DISTINCT property_id) FILTER (property_id IN (SELECT property_id FROM fact_lease)) / count(DISTINCT property_id) * 100
  FROM silver_property
UNION ALL SELECT 'expiring_leases', NULL, count(*) FILTER (term_date >= {day}) FROM fact_lease
UNION ALL SELECT 'term_months_overall', NULL, avg({months_sql('term_date', day)}) FROM fact_lease
UNION ALL SELECT 'price_to_rent', NULL, sum(purchase_price) / sum(monthly_rent) FROM silver_property
UNION ALL SELECT 'leases_by_city_label', city_name || ' (' || state_code || ')', count(*) FROM geo GROUP BY city_name, state_code
UNION ALL SELECT 'rent_per_m2_by_state', state_code,
  avg(g.amount) FILTER (p.area_m2 IS NOT NULL) / avg(p.area_m2)
  FROM geo g JOIN silver_property p ON g.property_id = p.property_id GROUP BY state_code
UNION ALL SELECT 'avg_monthly_rent_by_city', city_name, avg(mean)
  FROM (SELECT city_name, avg(amount) AS mean FROM geo GROUP BY city_name, year(term_date), month(term_date)) GROUP BY city_name
UNION ALL SELECT 'monthly_change_overall', strftime(month, '%Y-%m'), (mean - lag(mean) OVER w) / lag(mean) OVER w * 100
  FROM (SELECT date_trunc('month', term_date) AS month, avg(amount) AS mean FROM fact_lease GROUP BY 1)
  WINDOW w AS (ORDER BY month NULLS FIRST)
"""
    )
