"""Reference SQL (DuckDB dialect) for the quality audits.

Each constant is a query over the raw source tables, registered as views
under their names, stating what the matching audit in ``quality`` returns.
"""

from __future__ import annotations

_KEYS = [
    ("rent_state", "state_id"),
    ("rent_city", "city_id"),
    ("rent_category", "category_id"),
    ("rent_person", "person_id"),
    ("rent_location", "location_id"),
    ("rent_property", "property_id"),
    ("rent_lease", "lease_id"),
]

AUDIT_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, count(*) AS row_count "
    f"FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for t, k in _KEYS
)

_RELATIONS = [
    ("rent_city", "city_id", "state_id", "rent_state", "state_id"),
    ("rent_location", "location_id", "city_id", "rent_city", "city_id"),
    ("rent_location", "location_id", "category_id", "rent_category", "category_id"),
    ("rent_property", "property_id", "location_id", "rent_location", "location_id"),
    ("rent_property", "property_id", "owner_id", "rent_person", "person_id"),
    ("rent_lease", "lease_id", "tenant_id", "rent_person", "person_id"),
    ("rent_lease", "lease_id", "property_id", "rent_property", "property_id"),
]

AUDIT_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{child}.{fk}' AS relation, CAST(c.{ck} AS BIGINT) AS child_key, "
    f"CAST(c.{fk} AS BIGINT) AS fk_value FROM {child} c "
    f"WHERE c.{fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{fk})"
    for child, ck, fk, parent, pk in _RELATIONS
)

#: (table, column, declared length or None, required)
_COLUMNS = [
    ("rent_state", "state_id", None, False),
    ("rent_state", "state_name", 45, True),
    ("rent_state", "state_code", 2, True),
    ("rent_city", "city_id", None, False),
    ("rent_city", "city_name", 45, True),
    ("rent_city", "state_id", None, True),
    ("rent_category", "category_id", None, False),
    ("rent_category", "category_name", 45, False),
    ("rent_category", "description", 45, False),
    ("rent_category", "created_at", None, False),
    ("rent_category", "updated_at", None, False),
    ("rent_person", "person_id", None, False),
    ("rent_person", "person_name", 45, True),
    ("rent_person", "tax_id", 11, True),
    ("rent_person", "birth_date", None, True),
    ("rent_person", "address", 45, True),
    ("rent_person", "phone", 45, True),
    ("rent_person", "sex", 45, True),
    ("rent_location", "location_id", None, False),
    ("rent_location", "postal_code", 8, True),
    ("rent_location", "street_number", 10, True),
    ("rent_location", "unit_type", 45, False),
    ("rent_location", "landmark", 45, False),
    ("rent_location", "city_id", None, False),
    ("rent_location", "category_id", None, False),
    ("rent_property", "property_id", None, False),
    ("rent_property", "location_id", None, False),
    ("rent_property", "owner_id", None, False),
    ("rent_property", "purchase_price", None, False),
    ("rent_property", "monthly_rent", None, False),
    ("rent_property", "area_m2", None, False),
    ("rent_lease", "lease_id", None, False),
    ("rent_lease", "tenant_id", None, True),
    ("rent_lease", "amount", None, True),
    ("rent_lease", "term_date", None, True),
    ("rent_lease", "location_id", None, True),
    ("rent_lease", "broker_id", None, True),
    ("rent_lease", "property_id", None, True),
]

AUDIT_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({'NULL' if n is None else n} AS INTEGER) AS declared_length, "
    f"{str(r).upper()} AS required, "
    + (f"CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT)" if n is not None else "CAST(0 AS BIGINT)")
    + f" AS over_length, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM {t}"
    for t, c, n, r in _COLUMNS
)
