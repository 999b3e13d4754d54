"""leaselake: a Spark-native lakehouse for property-rental data.

Source tables (people, states, cities, location categories, locations,
properties, leases and an operations log) move through landing, bronze,
silver and gold layers. Every step is a function from DataFrames to a
DataFrame built from Spark's built-in expressions, so Catalyst plans the
whole chain and the same code runs on one machine or a cluster.

Sub-packages:

* ``functions`` -- column expressions (text cleaning, date validation,
  lineage columns).
* ``operators`` -- table-level building blocks (deduplication, filters,
  contract casts, quality audits, lookups, ranking, identity resolution,
  rent estimation).
* ``plans`` -- the layer transforms (bronze, silver, star schema), the
  reports and the layer jobs that write them.
* ``sources`` -- readers and writers: Parquet table folders, the layered
  lake, CSV and JDBC.
* ``streaming`` -- Structured Streaming versions of bronze ingestion and
  the daily log count.
"""

from leaselake.context import RunContext

__all__ = ["RunContext"]
__version__ = "0.1.0"
