"""Reference SQL (DuckDB dialect) for the readers: what a round trip through
CSV, a database or an overwritten lake folder must give back."""

from __future__ import annotations

#: The operations log, read back from CSV with its declared schema.
CSV_SCAN_SQL = "SELECT log_id, title, description, logged_at FROM rent_log"

#: The lease table, read back from the database in key ranges.
JDBC_SCAN_SQL = "SELECT * FROM rent_lease"

#: The property table, after a narrower version of it was replaced.
LAKE_OVERWRITE_SCHEMA_SQL = "SELECT * FROM rent_property"
