"""People registered more than once: every reference to their one surviving record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselake.functions.text import digits_only
from leaselake.operators.joins import enrich


def surviving_ids(people: DataFrame, silver_person: DataFrame) -> DataFrame:
    """``(old_id, new_id)`` for every person whose tax id, by its digits,
    silver keeps under another id. ``people`` is the source table: records
    that bronze rejects are renamed too. One row per ``old_id``."""
    held = people.select(F.col("person_id").alias("old_id"), digits_only("tax_id").alias("digits")).where("digits != ''")
    kept = silver_person.select(F.col("tax_id").alias("digits"), F.col("person_id").alias("new_id"))
    renamed = held.join(kept, "digits").where("old_id != new_id")
    return renamed.groupBy("old_id").agg(F.min("new_id").alias("new_id"))


def merge_people(rows: DataFrame, renamed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` with the ids in ``columns`` replaced by those of the surviving
    records; all other ids stay, NULLs too. No row is merged or dropped, and a
    second application changes nothing."""
    merged = rows
    for column in columns:
        new = f"__new_{column}"
        merged = enrich(merged, renamed, column, "old_id", {"new_id": new})
        merged = merged.withColumn(column, F.coalesce(new, column)).drop(new)
    return merged.select(*rows.columns)
