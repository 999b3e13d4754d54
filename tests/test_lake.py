"""Tables are replaced whole or in parts, and never seen half written."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from leaselake.operators.changes import changed_rows
from leaselake.plans import incremental
from leaselake.sources.lake import GOLD, Lake


def test_failed_write_leaves_the_old_version(spark, scratch):
    lake = Lake(spark, scratch, options={"maxRecordsPerFile": "5"})
    lake.overwrite(spark.range(40), GOLD, "t")
    before = lake.folders(GOLD, "t")
    fails = F.when(F.col("id") == 99, F.raise_error(F.lit("lost")).cast("bigint")).otherwise(F.col("id"))
    with pytest.raises(PySparkException):
        lake.overwrite(spark.range(0, 100, 1, 2).select(fails.alias("id")), GOLD, "t")
    assert lake.folders(GOLD, "t") == before and lake.read(GOLD, "t").count() == 40
    assert lake.overwrite(spark.range(7), GOLD, "t") == 7
    assert sorted(r.id for r in lake.read(GOLD, "t").collect()) == list(range(7))
    assert lake.superseded(GOLD, "t") == before


def test_an_unpublished_version_is_never_read(spark, scratch):
    """What a writer that was killed leaves behind: files, but no published version."""
    lake = Lake(spark, scratch)
    lake.overwrite(spark.range(3), GOLD, "t")
    spark.range(50).write.parquet(f"{lake.path(GOLD, 't')}/0000000002-killed")
    assert lake.read(GOLD, "t").count() == 3
    lake.overwrite(spark.range(4), GOLD, "t")
    assert lake.read(GOLD, "t").count() == 4


def test_a_table_can_be_made_from_itself_with_other_columns(spark, scratch):
    lake = Lake(spark, scratch)
    lake.overwrite(spark.range(3), GOLD, "t")
    lake.overwrite(lake.read(GOLD, "t").withColumn("twice", F.col("id") * 2), GOLD, "t")
    assert sorted(map(tuple, lake.read(GOLD, "t").collect())) == [(0, 0), (1, 2), (2, 4)]


def test_files_are_compressed_with_zstandard(spark, scratch):
    lake = Lake(spark, scratch)
    lake.overwrite(spark.range(3), GOLD, "t")
    names = [f.rpartition("/")[2] for f in lake.read(GOLD, "t").inputFiles()]
    assert names and all(".zstd." in n for n in names)


def test_parts_are_replaced_alone(spark, scratch):
    lake, rows = Lake(spark, scratch), spark.range(30).withColumn("part", (F.col("id") / 10).cast("int"))
    assert lake.overwrite_parts(rows, GOLD, "t", "part") == 30
    before = lake.folders(GOLD, "t")
    assert lake.overwrite_parts(rows.where("part = 1 AND id < 13"), GOLD, "t", "part", [1, 2]) == 3
    assert sorted(r.id for r in lake.read(GOLD, "t").collect()) == list(range(13))
    assert lake.folders(GOLD, "t")[0] == before[0] and lake.superseded(GOLD, "t") == before[1:]
    lake.overwrite_parts(rows.limit(0), GOLD, "t", "part", [0, 1])
    assert lake.read(GOLD, "t").columns == ["id"] and lake.read(GOLD, "t").count() == 0


def test_changed_rows_count_repeats_and_nulls(spark):
    state = lambda rows: spark.createDataFrame(rows, "a int, b string")
    before = state([(1, None), (1, None), (1, None), (2, "x"), (None, None), (4, "gone")])
    now = state([(1, None), (2, "x"), (2, "x"), (None, None), (4, "new")])
    found = sorted(map(tuple, changed_rows(before, now).collect()), key=str)
    assert found == sorted([("removed", 1, None)] * 2 + [("added", 2, "x"), ("removed", 4, "gone"), ("added", 4, "new")], key=str)


FACT = "lease_id long, property_id long, amount long"


def test_fact_refresh_writes_only_changed_parts(spark, scratch):
    lake = Lake(spark, scratch)
    rows = [(i, i % 7, 100 + i) for i in range(40)] + [(None, 1, 1), (5, 5, 999)]
    today = [(i, p, a + (1 if i == 12 else 0)) for i, p, a in rows if i != 14] + [(41, 1, 5)]
    frame = lambda r: spark.createDataFrame(r, FACT)
    assert incremental.refresh_fact(lake, frame(rows), 10).count() == len(rows)
    before = lake.folders(GOLD, "fact_lease")
    changes = sorted(map(tuple, incremental.refresh_fact(lake, frame(today), 10).collect()))
    assert changes == [("added", 12, 5, 113), ("added", 41, 1, 5), ("removed", 12, 5, 112), ("removed", 14, 0, 114)]
    assert sorted(map(tuple, lake.read(GOLD, "fact_lease").collect()), key=str) == sorted(today, key=str)
    after = lake.folders(GOLD, "fact_lease")
    assert len(set(before) - set(after)) == 1 and len(set(after) - set(before)) == 2
    assert incremental.refresh_fact(lake, frame(today), 10).count() == 0
    assert lake.folders(GOLD, "fact_lease") == after


def test_fact_refresh_repairs_a_stopped_run(spark, scratch):
    """Changes were published, but the run stopped before the fact was written."""
    lake, frame = Lake(spark, scratch), lambda r: spark.createDataFrame(r, FACT)
    incremental.refresh_fact(lake, frame([(1, 1, 1), (2, 1, 1)]), 10)
    lake.overwrite(changed_rows(lake.read(GOLD, "fact_lease"), frame([(1, 1, 1)])), GOLD, "fact_lease_changes")
    assert [tuple(r) for r in incremental.refresh_fact(lake, frame([(1, 1, 1)]), 10).collect()] == [("removed", 2, 1, 1)]
    assert [tuple(r) for r in lake.read(GOLD, "fact_lease").collect()] == [(1, 1, 1)]


def test_todays_fact_is_planned_once(spark, scratch):
    rows_made = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def amount(lease_id):
        rows_made.add(1)
        return lease_id + 100

    fact = spark.range(20).select(F.col("id").alias("lease_id"), F.lit(1).alias("property_id"), amount("id").alias("amount"))
    lake = Lake(spark, scratch)
    assert incremental.refresh_fact(lake, fact, 10).count() == 20 and rows_made.value == 20
    assert incremental.refresh_fact(lake, fact.where("lease_id > 0"), 10).count() == 1 and rows_made.value == 39
