"""History of a table that its source overwrites every day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselake.sources.lake import SILVER, Lake


def add_day(lake: Lake, export: DataFrame, day: dt.date, table: str = "property_history") -> DataFrame:
    """Add one day's ``export`` to the stored history of a table and return it.

    A version is a longest stretch of successive runs in which a row is there
    with the same values, NULLs included: ``valid_from`` is its first day,
    ``valid_to`` its last, NULL while it lasts. Repeated rows count once. Only
    the history is needed, no earlier export, and adding the latest day again
    changes nothing. Days must come in order.

    Versions are stored in parts by the day they ended. A run writes the part of
    current versions and that of the versions it ends; all older parts keep
    their files, so the cost of a day does not grow with the history.
    """
    columns = export.columns
    dates = ("valid_from", "valid_to", "last_day")
    today = export.distinct().select(*columns, F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("last_day"))
    stored = lake.read(SILVER, table) if lake.exists(SILVER, table) else None
    if stored is None:
        versions, only = today, None
    else:
        latest = stored.agg(F.max("last_day")).first()[0]
        if latest is not None and day < latest:
            raise ValueError(f"{table} already holds {latest}, which is after {day}")
        current = stored.where("valid_to IS NULL").select(*columns, "valid_from", "last_day")
        versions = current.unionByName(today)
    # A row that the export does not have keeps the last day on which it was seen.
    still = F.max(F.col("last_day").isNull()).alias("still")
    merged = versions.groupBy(*columns).agg(F.min("valid_from").alias("valid_from"), F.max("last_day").alias("last_day"), still)
    merged = merged.select(
        *columns, "valid_from", F.when(~F.col("still"), F.col("last_day")).alias("valid_to"),
        F.when(F.col("still"), F.lit(day)).otherwise(F.col("last_day")).alias("last_day"),
    )
    if stored is not None:
        ended = merged.agg(F.collect_set("valid_to")).first()[0]
        merged = merged.unionByName(stored.where(F.col("valid_to").isin(ended)).select(*columns, *dates))
        only = [0, *(int(d.strftime("%Y%m%d")) for d in ended)]
    part = F.coalesce(F.date_format("valid_to", "yyyyMMdd").cast("int"), F.lit(0))
    lake.overwrite_parts(merged.withColumn("part", part), SILVER, table, "part", only)
    return lake.read(SILVER, table).drop("last_day")
