"""Where leases go: corrections and the reasons leases leave the reports.

Both reports read the bronze and silver layers and explain the gold numbers
to a data team: which contracts were corrected (one lease id, several
versions) and how many leases, with how much money, each cleaning rule keeps
out of the fact and out of the geographic reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselake.operators.joins import enrich


def lease_corrections(bronze_lease: DataFrame) -> DataFrame:
    """Lease ids with more than one distinct bronze row: ``lease_id``,
    ``versions`` (distinct rows of the id), ``min_amount``, ``max_amount``.
    One aggregate with a map-side partial step per lease id."""
    per_id = bronze_lease.groupBy("lease_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    return per_id.where(F.col("versions") > 1)


#: Reasons, in the order they are tested; a lease gets the first that applies.
ORPHAN_REASONS = (
    "property_missing",
    "property_unknown",
    "property_rejected",
    "location_missing",
    "location_outside_dimension",
    "geo",
)


def orphan_leases_by_reason(
    silver_lease_rows: DataFrame,
    bronze_property: DataFrame,
    silver_property_rows: DataFrame,
    dim_location: DataFrame,
) -> DataFrame:
    """Silver lease rows counted by the first reason that applies:
    no property id; a property id that names no bronze property; a property
    dropped by silver cleaning; no location id; a location outside the
    location dimension; or ``geo`` (in the fact and in geographic reports).
    Output: ``reason, lease_count, amount`` (sum of amounts).

    A lease's reason depends only on its property and location, so leases
    are first aggregated per (property_id, location_id) -- map-side, so a
    hot property collapses before the shuffle -- and the three checks, left
    lookups of a marker column on a primary key, run on those pairs; NULL
    keys are spread across partitions by the lookups."""
    mark = F.lit(True)
    pairs = silver_lease_rows.groupBy("property_id", "location_id").agg(
        F.count(F.lit(1)).alias("_leases"), F.sum("amount").alias("_amount")
    )
    known = bronze_property.select("property_id", mark.alias("_known")).distinct()
    kept = silver_property_rows.select("property_id", mark.alias("_kept")).distinct()
    located = dim_location.select("location_id", mark.alias("_located"))
    flagged = enrich(pairs, known, "property_id", "property_id", ["_known"])
    flagged = enrich(flagged, kept, "property_id", "property_id", ["_kept"])
    flagged = enrich(flagged, located, "location_id", "location_id", ["_located"])
    reason = (
        F.when(F.col("property_id").isNull(), F.lit("property_missing"))
        .when(F.col("_known").isNull(), F.lit("property_unknown"))
        .when(F.col("_kept").isNull(), F.lit("property_rejected"))
        .when(F.col("location_id").isNull(), F.lit("location_missing"))
        .when(F.col("_located").isNull(), F.lit("location_outside_dimension"))
        .otherwise(F.lit("geo"))
    )
    return flagged.groupBy(reason.alias("reason")).agg(
        F.sum("_leases").alias("lease_count"), F.sum("_amount").alias("amount")
    )
