"""Reference SQL (DuckDB dialect) for the cleaning operators.

Each constant is a query over the raw source tables, registered as views
under their names (``rent_person``, ``rent_lease`` ...), stating what the
matching operator returns. The tests run both and compare. The fragments
below are plain SQL expressions shared by several constants.
"""

from __future__ import annotations

#: Characters deleted by text cleaning (RE2 syntax, as in the Spark operator).
UNICODE_DELETE = r"[^\p{L}\p{M}\p{N}_ \t\n\x0B\f\r-]"
ASCII_DELETE = r"[^A-Za-z0-9_ \t\n\x0B\f\r-]"
#: ISO day with an optional time of day.
DATE_TEXT = r"\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?"


def clean_sql(col: str, ascii_only: bool = False) -> str:
    pattern = ASCII_DELETE if ascii_only else UNICODE_DELETE
    return f"regexp_replace(trim({col}), '{pattern}', '', 'g')"


def digits_sql(col: str) -> str:
    return f"regexp_replace({col}, '[^0-9]', '', 'g')"


def date_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({col}), '{DATE_TEXT}') "
        f"THEN CAST(try_strptime(substr(trim({col}), 1, 10), '%Y-%m-%d') AS DATE) END"
    )


PERSON_TEXT = ["person_name", "tax_id", "birth_date", "address", "phone", "sex"]

CLEAN_TEXT_ASCII_SQL = "SELECT person_id, " + ", ".join(
    f"{clean_sql(c, True)} AS {c}" for c in PERSON_TEXT
) + " FROM rent_person"

CLEAN_TEXT_UNICODE_SQL = "SELECT person_id, " + ", ".join(
    f"{clean_sql(c)} AS {c}" for c in PERSON_TEXT
) + " FROM rent_person"

CLEAN_TAX_ID_SQL = f"SELECT person_id, {digits_sql('tax_id')} AS tax_id FROM rent_person"

CLEAN_PHONE_SQL = f"SELECT person_id, {digits_sql('phone')} AS phone FROM rent_person"

NORMALIZE_NAME_SQL = "SELECT person_id, trim(upper(person_name)) AS person_name FROM rent_person"

VALIDATE_DATE_SQL = (
    f"SELECT lease_id, CASE WHEN ({date_sql('term_date')}) IS NOT NULL THEN term_date END AS term_date "
    "FROM rent_lease"
)

APPLY_CONTRACT_SQL = (
    "SELECT lease_id, tenant_id, amount, "
    f"{date_sql('term_date')} AS term_date, location_id, broker_id, property_id FROM rent_lease"
)

DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM rent_lease"

DEDUP_BY_KEY_SQL = """
SELECT person_id, person_name, tax_id, birth_date, address, phone, sex FROM (
  SELECT *, row_number() OVER (
    PARTITION BY tax_id
    ORDER BY person_id NULLS FIRST, person_name NULLS FIRST, birth_date NULLS FIRST,
             address NULLS FIRST, phone NULLS FIRST, sex NULLS FIRST) AS rn
  FROM rent_person WHERE tax_id IS NOT NULL)
WHERE rn = 1
"""

DROP_NULL_TYPED_SQL = """
SELECT * FROM rent_property
WHERE property_id IS NOT NULL AND location_id IS NOT NULL AND owner_id IS NOT NULL
  AND purchase_price IS NOT NULL AND monthly_rent IS NOT NULL AND area_m2 IS NOT NULL
"""

REQUIRE_FIELDS_SQL = """
SELECT * FROM rent_person
WHERE person_name IS NOT NULL AND tax_id IS NOT NULL AND birth_date IS NOT NULL
  AND address IS NOT NULL AND phone IS NOT NULL AND sex IS NOT NULL
"""

FILTER_POSITIVE_SQL = "SELECT * FROM rent_property WHERE monthly_rent > 0 AND purchase_price > 0"

FILTER_POSTAL_CODE_SQL = f"""
SELECT location_id, {digits_sql('postal_code')} AS postal_code, street_number, unit_type, landmark,
       city_id, category_id
FROM rent_location
WHERE length({digits_sql('postal_code')}) = 8
"""
