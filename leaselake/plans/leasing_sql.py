"""Reference SQL (DuckDB dialect) for the letting jobs."""

from __future__ import annotations

from leaselake.plans.layers_sql import with_layers


def upcoming_vacancies_sql(as_of: str) -> str:
    """Last contracts that end on the day ``as_of`` (ISO format) or later."""
    person = lambda role: f"LEFT JOIN people {role} ON {role}.person_id = {'p.owner_id' if role == 'owner' else f'f.{role}_id'}"
    return with_layers(
        f"""
SELECT DISTINCT f.property_id, f.term_date, f.lease_id,
  tenant.person_name AS tenant_name, tenant.phone AS tenant_phone, broker.person_name AS broker_name,
  broker.phone AS broker_phone, owner.person_name AS owner_name, owner.phone AS owner_phone
FROM (SELECT *, max(term_date) OVER (PARTITION BY property_id) AS latest FROM fact_lease) f
JOIN silver_property p ON p.property_id = f.property_id
{person("tenant")} {person("broker")} {person("owner")}
WHERE f.term_date = f.latest AND f.latest >= DATE '{as_of}'
"""
    ).replace("WITH ", "WITH people AS (SELECT DISTINCT person_id, person_name, phone FROM rent_person), ", 1)


SUSPECT_LEASE_AMOUNTS_SQL = with_layers(
    """
SELECT lease_id, property_id, amount, city_name, state_name, median_amount, avg_amount, avg_without FROM (
  SELECT *, avg(amount) OVER w AS avg_amount, avg(CASE WHEN NOT odd THEN amount END) OVER w AS avg_without FROM (
    SELECT *, amount > 10 * median_amount OR amount < median_amount / 10 AS odd FROM (
      SELECT f.*, d.city_name, d.state_name, median(amount) OVER (PARTITION BY d.city_name, d.state_name) AS median_amount
      FROM fact_lease f LEFT JOIN dim_location d ON f.location_id = d.location_id))
  WINDOW w AS (PARTITION BY city_name, state_name))
WHERE odd
"""
)
