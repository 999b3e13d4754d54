"""Reference SQL (DuckDB dialect) for the bronze, silver and star tables.

``LAYER_CTES`` defines every layer as common table expressions over the raw
source tables (registered as views under their names). Lineage columns
carry the run's clock, so these queries give the *data* columns of each
table; the tests compare them with the Spark tables minus lineage.
"""

from __future__ import annotations

from leaselake.operators.cleaning_sql import clean_sql, date_sql, digits_sql


def _c(col: str) -> str:
    return f"{clean_sql(col)} AS {col}"


LAYER_CTES = f"""
bronze_state AS (
  SELECT DISTINCT state_id, {_c('state_name')}, {_c('state_code')}
  FROM rent_state WHERE state_name IS NOT NULL AND state_code IS NOT NULL),
bronze_city AS (
  SELECT DISTINCT city_id, {_c('city_name')}, state_id
  FROM rent_city WHERE city_name IS NOT NULL AND state_id IS NOT NULL),
bronze_category AS (
  SELECT DISTINCT category_id, {_c('category_name')}, {_c('description')},
         CAST(created_at AS TIMESTAMP) AS created_at, CAST(updated_at AS TIMESTAMP) AS updated_at
  FROM rent_category),
bronze_person AS (
  SELECT DISTINCT person_id, {_c('person_name')}, {_c('tax_id')}, {date_sql('birth_date')} AS birth_date,
         {_c('address')}, {_c('phone')}, {_c('sex')}
  FROM rent_person
  WHERE person_name IS NOT NULL AND tax_id IS NOT NULL AND birth_date IS NOT NULL
    AND address IS NOT NULL AND phone IS NOT NULL AND sex IS NOT NULL),
bronze_location AS (
  SELECT DISTINCT location_id, {_c('postal_code')}, {_c('street_number')}, {_c('unit_type')},
         {_c('landmark')}, city_id, category_id
  FROM rent_location WHERE postal_code IS NOT NULL AND street_number IS NOT NULL),
bronze_property AS (
  SELECT DISTINCT property_id, location_id, owner_id, purchase_price, monthly_rent, area_m2
  FROM rent_property),
bronze_lease AS (
  SELECT DISTINCT lease_id, tenant_id, amount, {date_sql('term_date')} AS term_date,
         location_id, broker_id, property_id
  FROM rent_lease
  WHERE tenant_id IS NOT NULL AND amount IS NOT NULL AND term_date IS NOT NULL
    AND location_id IS NOT NULL AND broker_id IS NOT NULL AND property_id IS NOT NULL),
bronze_log AS (
  SELECT DISTINCT log_id, {_c('title')}, {_c('description')}, CAST(logged_at AS TIMESTAMP) AS logged_at
  FROM rent_log WHERE title IS NOT NULL AND description IS NOT NULL AND logged_at IS NOT NULL),
silver_state AS (SELECT DISTINCT * FROM bronze_state),
silver_city AS (SELECT DISTINCT * FROM bronze_city),
silver_category AS (SELECT DISTINCT * FROM bronze_category),
silver_log AS (SELECT DISTINCT * FROM bronze_log),
silver_person AS (
  SELECT person_id, person_name, tax_id, birth_date, address, phone, sex FROM (
    SELECT *, row_number() OVER (
      PARTITION BY tax_id
      ORDER BY person_id NULLS FIRST, person_name NULLS FIRST, birth_date NULLS FIRST,
               address NULLS FIRST, phone NULLS FIRST, sex NULLS FIRST) AS rn
    FROM (
      SELECT person_id, trim(upper(person_name)) AS person_name, {digits_sql('tax_id')} AS tax_id,
             birth_date, address, {digits_sql('phone')} AS phone, sex
      FROM bronze_person)
    WHERE tax_id IS NOT NULL)
  WHERE rn = 1),
silver_location AS (
  SELECT l.location_id, {digits_sql('l.postal_code')} AS postal_code, l.street_number, l.unit_type,
         l.landmark, l.city_id, l.category_id, c.city_name, c.state_id
  FROM bronze_location l LEFT JOIN bronze_city c ON l.city_id = c.city_id
  WHERE length({digits_sql('l.postal_code')}) = 8),
silver_property AS (
  SELECT p.property_id, p.location_id, p.owner_id, p.purchase_price, p.monthly_rent, p.area_m2,
         l.postal_code, l.street_number, l.unit_type, l.landmark, l.city_id, l.category_id
  FROM bronze_property p LEFT JOIN bronze_location l ON p.location_id = l.location_id
  WHERE p.monthly_rent > 0 AND p.purchase_price > 0),
silver_lease AS (
  SELECT s.lease_id, s.tenant_id, s.amount, s.term_date, s.location_id, s.broker_id, s.property_id,
         p.location_id AS property_location_id, p.owner_id, p.purchase_price, p.monthly_rent, p.area_m2,
         t.person_name AS tenant_name, t.tax_id AS tenant_tax_id, t.birth_date AS tenant_birth_date,
         t.address AS tenant_address, t.phone AS tenant_phone, t.sex AS tenant_sex
  FROM bronze_lease s
  LEFT JOIN bronze_property p ON s.property_id = p.property_id
  LEFT JOIN bronze_person t ON s.tenant_id = t.person_id
  WHERE s.amount > 0),
dim_location AS (
  SELECT l.location_id, l.postal_code, c.city_name, s.state_name, s.state_code
  FROM silver_location l
  JOIN silver_city c ON l.city_id = c.city_id
  JOIN silver_state s ON c.state_id = s.state_id),
dim_person AS (SELECT person_id, person_name, tax_id, birth_date FROM silver_person),
fact_lease AS (
  SELECT l.lease_id, l.property_id, l.tenant_id, l.amount, l.term_date, l.broker_id, l.location_id,
         p.monthly_rent
  FROM silver_lease l JOIN silver_property p ON l.property_id = p.property_id),
geo AS (
  SELECT f.*, d.city_name, d.state_name, d.state_code
  FROM fact_lease f JOIN dim_location d ON f.location_id = d.location_id)
"""


def with_layers(select: str) -> str:
    """A query over the layer CTEs."""
    return f"WITH {LAYER_CTES}\n{select}"


BRONZE_STATE_ROWS_SQL = with_layers("SELECT * FROM bronze_state")
BRONZE_CITY_ROWS_SQL = with_layers("SELECT * FROM bronze_city")
BRONZE_CATEGORY_ROWS_SQL = with_layers("SELECT * FROM bronze_category")
BRONZE_PERSON_ROWS_SQL = with_layers("SELECT * FROM bronze_person")
BRONZE_LOCATION_ROWS_SQL = with_layers("SELECT * FROM bronze_location")
BRONZE_PROPERTY_ROWS_SQL = with_layers("SELECT * FROM bronze_property")
BRONZE_LEASE_ROWS_SQL = with_layers("SELECT * FROM bronze_lease")
BRONZE_LOG_ROWS_SQL = with_layers("SELECT * FROM bronze_log")

SILVER_PERSON_ROWS_SQL = with_layers("SELECT * FROM silver_person")
SILVER_LOCATION_ROWS_SQL = with_layers("SELECT * FROM silver_location")
SILVER_PROPERTY_ROWS_SQL = with_layers("SELECT * FROM silver_property")
SILVER_LEASE_ROWS_SQL = with_layers("SELECT * FROM silver_lease")
SILVER_CITY_ROWS_SQL = with_layers("SELECT * FROM silver_city")

DIM_LOCATION_SQL = with_layers("SELECT * FROM dim_location")
DIM_PERSON_SQL = with_layers("SELECT * FROM dim_person")
FACT_LEASE_SQL = with_layers("SELECT * FROM fact_lease")
