"""Audits and schema drift."""

from __future__ import annotations

from compare import duckdb_connection
from rental_rows import frame

from leaselake import entrypoints as q
from leaselake.contracts import ALL_TABLES, PROPERTY
from leaselake.operators import quality


def test_schema_drift_on_raw_tables(spark, sf_small):
    drift = {(r.table_name, r.column_name): r for r in q.schema_drift(spark, sf_small).collect()}
    assert set(drift) == {("rent_person", "birth_date"), ("rent_lease", "term_date")}
    assert all(r.issue == "type" for r in drift.values())
    con = duckdb_connection(sf_small)
    for table, column in [("rent_person", "birth_date"), ("rent_lease", "term_date")]:
        bad = con.execute(
            f"SELECT count(*) FROM {table} WHERE {column} IS NOT NULL AND NOT (regexp_full_match(trim({column}), "
            r"'\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?') AND "
            f"try_strptime(substr(trim({column}), 1, 10), '%Y-%m-%d') IS NOT NULL)"
        ).fetchall()[0][0]
        row = drift[(table, column)]
        assert (row.found_type, row.expected_type, row.bad_values) == ("string", "date", bad)
        assert bad > 0


def test_schema_drift_missing_and_extra(spark):
    props = frame(spark, "rent_property", [(1, 1, 1, 1, 1, 1)]).drop("owner_id").drop("area_m2")
    props = props.withColumn("color", props["property_id"].cast("string"))
    tables = {t.name: frame(spark, t.name, []) for t in ALL_TABLES}
    tables["rent_property"] = props
    got = {(r.column_name, r.issue) for r in quality.schema_drift(tables, [PROPERTY]).collect()}
    assert got == {("owner_id", "missing"), ("color", "extra")}


def test_primary_key_audit_finds_null_and_repeats(spark):
    rows = [(1, 1, 1, 1, 1, 1), (1, 1, 1, 1, 1, 1), (None, 1, 1, 1, 1, 1), (2, 1, 1, 1, 1, 1)]
    tables = {"rent_property": frame(spark, "rent_property", rows)}
    got = {(r.key_value, r.row_count) for r in quality.audit_primary_key(tables, [PROPERTY]).collect()}
    assert got == {(1, 2), (None, 1)}


def test_foreign_key_audit_ignores_null(spark):
    tables = {
        "rent_property": frame(spark, "rent_property", [(1, 10, None, 1, 1, 1), (2, 99, 5, 1, 1, 1), (3, None, 5, 1, 1, 1)]),
        "rent_location": frame(spark, "rent_location", [(10, "1", "1", None, None, 1, 1)]),
        "rent_person": frame(spark, "rent_person", [(5, "A", "1", "", "", "", "")]),
    }
    got = {tuple(r) for r in quality.audit_foreign_key(tables, [PROPERTY]).collect()}
    assert got == {("rent_property.location_id", 2, 99)}


def test_schema_drift_reports_other_type_changes(spark):
    from leaselake.contracts import CATEGORY

    text_times = spark.createDataFrame(
        [(1, "a", "b", "2024-01-01 10:00:00", "not a time")],
        "category_id long, category_name string, description string, created_at string, updated_at string",
    )
    tables = {"rent_category": text_times}
    got = {(r.column_name, r.found_type, r.expected_type, r.bad_values) for r in quality.schema_drift(tables, [CATEGORY]).collect()}
    assert got == {("created_at", "string", "timestamp", 0), ("updated_at", "string", "timestamp", 1)}
