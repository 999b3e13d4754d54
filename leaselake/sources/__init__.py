"""Readers and writers: table folders, the layered lake, CSV and JDBC."""
from leaselake.sources.lake import Lake
from leaselake.sources.tables import read_table, read_tables

__all__ = [
    "Lake",
    "read_table",
    "read_tables",
]
