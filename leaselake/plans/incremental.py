"""Daily refresh of the lease fact from what changed since the stored one.

The fact is stored in parts of consecutive lease ids. New contracts have the
highest ids and corrections are mostly recent, so a day's changes touch few
parts, and only those are written again. The changes themselves are kept as a
table for downstream users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselake.operators.changes import changed_rows
from leaselake.sources.lake import GOLD, Lake

FACT, CHANGES = "fact_lease", "fact_lease_changes"
#: Today's fact as planned, from which the changes and the changed parts are read.
TODAY = "fact_lease_today"
#: Lease ids in a part of the stored fact.
PART_IDS = 5_000_000


def with_part(fact: DataFrame, part_ids: int = PART_IDS) -> DataFrame:
    """The fact with the number of each row's part; leases without an id are part -1."""
    return fact.withColumn("part", F.coalesce(F.floor(F.col("lease_id") / part_ids), F.lit(-1)).cast("int"))


def refresh_fact(lake: Lake, fact: DataFrame, part_ids: int = PART_IDS) -> DataFrame:
    """Bring the stored fact up to ``fact``, the plan of today's, and return
    the changes, read back from the lake.

    Today's plan is run once and its rows are kept in a table of their own.
    Changed parts are written from them, not by applying the changes, so the
    result is today's fact even where an earlier run stopped between two
    writes. Without changes the stored fact stays untouched. A fact that is not
    stored yet, or not in parts, is written whole.
    """
    is_stored = lake.exists(GOLD, FACT)
    lake.overwrite(fact, GOLD, TODAY)
    lake.discard_superseded(GOLD, TODAY)
    today = lake.read(GOLD, TODAY)
    changed = changed_rows(lake.read(GOLD, FACT), today) if is_stored else today.select(F.lit("added").alias("change"), "*")
    lake.overwrite(changed, GOLD, CHANGES)
    changes = lake.read(GOLD, CHANGES)
    if not is_stored or not lake.in_parts(GOLD, FACT):
        lake.overwrite_parts(with_part(today, part_ids), GOLD, FACT, "part")
        return changes
    touched = with_part(changes, part_ids).agg(F.sort_array(F.collect_set("part"))).first()[0]
    if touched:
        lake.overwrite_parts(with_part(today, part_ids).where(F.col("part").isin(touched)), GOLD, FACT, "part", touched)
    return changes
