"""Reference SQL (DuckDB dialect) for rejected rows and people registered more than once."""

from __future__ import annotations

from leaselake.contracts import SOURCE_TABLES
from leaselake.operators.cleaning_sql import digits_sql
from leaselake.plans.layers_sql import with_layers


def _survivor(column: str) -> str:
    return (
        f"coalesce((SELECT min(s.person_id) FROM rent_person r JOIN silver_person s ON s.tax_id = {digits_sql('r.tax_id')} "
        f"WHERE r.person_id = f.{column} AND s.tax_id != ''), f.{column})"
    )


MERGE_REREGISTERED_PEOPLE_SQL = with_layers(
    f"SELECT lease_id, property_id, {_survivor('tenant_id')} AS tenant_id, amount, term_date, "
    f"{_survivor('broker_id')} AS broker_id, location_id, monthly_rent FROM fact_lease f"
)


def _rejected(table: str, key: str, column: str, rule: str, condition: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, {key} AS record_id, '{column}' AS column_name, '{rule}' AS rule, "
        f"count(*) AS row_count FROM {table} WHERE {condition} GROUP BY {key}"
    )


_REPEATED = (
    "person_name IS NOT NULL AND tax_id IS NOT NULL AND birth_date IS NOT NULL AND address IS NOT NULL AND phone IS NOT NULL "
    f"AND sex IS NOT NULL AND person_id != (SELECT s.person_id FROM silver_person s WHERE s.tax_id = {digits_sql('rent_person.tax_id')})"
)

QUARANTINE_REJECTED_ROWS_SQL = with_layers(
    " UNION ALL ".join(
        [_rejected(t.name, t.key, c, "missing", f"{c} IS NULL") for t in SOURCE_TABLES for c in t.required]
        + [
            _rejected("rent_lease", "lease_id", "amount", "invalid", "amount <= 0"),
            _rejected("rent_property", "property_id", "monthly_rent", "invalid", "coalesce(monthly_rent, 0) <= 0"),
            _rejected("rent_property", "property_id", "purchase_price", "invalid", "coalesce(purchase_price, 0) <= 0"),
            _rejected("rent_location", "location_id", "postal_code", "invalid", f"length({digits_sql('postal_code')}) != 8"),
            _rejected("rent_person", "person_id", "tax_id", "repeated", _REPEATED),
        ]
    )
)
