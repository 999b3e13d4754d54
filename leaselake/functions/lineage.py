"""Lineage columns stamped on bronze and silver rows.

Values come from one ``RunContext`` per run, so a whole run shares one
``processing_date`` and one ``batch_id``. They are literals: Catalyst folds
them and the plan never reads the clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselake.context import RunContext
from leaselake.functions.dates import run_timestamp

BRONZE_LINEAGE = ("processing_date", "source_layer", "source_file", "batch_id")
SILVER_LINEAGE = ("silver_processing_date", "silver_batch_id")


def add_bronze_lineage(df: DataFrame, table_name: str, ctx: RunContext) -> DataFrame:
    """Append processing_date, source_layer ('landing'), source_file (the
    source table name) and batch_id (``yyyyMMdd_HHmmss``)."""
    return df.withColumns(
        {
            "processing_date": run_timestamp(ctx.run_ts),
            "source_layer": F.lit("landing"),
            "source_file": F.lit(table_name),
            "batch_id": F.lit(ctx.batch_id),
        }
    )


def add_silver_lineage(df: DataFrame, ctx: RunContext) -> DataFrame:
    """Append silver_processing_date and silver_batch_id; bronze lineage stays."""
    return df.withColumns(
        {
            "silver_processing_date": run_timestamp(ctx.run_ts),
            "silver_batch_id": F.lit(ctx.batch_id),
        }
    )
