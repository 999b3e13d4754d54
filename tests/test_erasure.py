"""Erased people leave no trace but their ids, and totals stay. People and tax ids are made up for the test."""

from __future__ import annotations

import pathlib

from rental_rows import worked_example

from leaselake.context import RunContext
from leaselake.plans import erasure, jobs
from leaselake.sources.lake import GOLD, LANDING, SILVER, Lake


def test_no_file_keeps_erased_values(spark, scratch):
    lake, sources = Lake(spark, scratch), worked_example(spark)
    lake.overwrite(sources["rent_person"], LANDING, "rent_person")
    jobs.bronze_layer(lake, RunContext(), sources=sources)
    jobs.silver_layer(lake, RunContext())
    jobs.gold_layer(lake, RunContext())
    total = lake.read(SILVER, "rent_lease").groupBy().sum("amount").first()[0]
    one = lake.read(GOLD, "dim_person").orderBy("person_id").first()
    requests = spark.createDataFrame([(one.person_id,)], "person_id long")
    assert erasure.erase_people(lake, requests) == []
    for layer, table, _, key, columns in erasure.HOLDERS:
        files = [str(p.parent) for p in pathlib.Path(lake.path(layer, table)).rglob("*.parquet")]
        rows = spark.read.parquet(*sorted(set(files)))
        assert rows.count() == lake.read(layer, table).count()
        for row in rows.where(rows[key] == one.person_id).collect():
            assert all(row[c] is None for c in columns), table
    assert lake.read(SILVER, "rent_lease").groupBy().sum("amount").first()[0] == total
    before = sorted(map(tuple, erasure.personal_data(lake).collect()), key=str)
    erasure.erase_people(lake, requests)
    assert sorted(map(tuple, erasure.personal_data(lake).collect()), key=str) == before


def test_versions_of_earlier_runs_are_named_not_deleted(spark, scratch):
    Lake(spark, scratch).overwrite(spark.range(2), GOLD, "t")
    lake = Lake(spark, scratch)
    old = lake.folders(GOLD, "t")
    lake.overwrite(spark.range(3), GOLD, "t")
    lake.overwrite(spark.range(4), GOLD, "t")
    assert lake.discard_superseded(GOLD, "t") == old and lake.superseded(GOLD, "t") == old


def test_tables_are_not_shuffled_to_erase_few_people(spark, scratch, monkeypatch):
    lake, sources = Lake(spark, scratch), worked_example(spark)
    lake.overwrite(sources["rent_person"], LANDING, "rent_person")
    jobs.bronze_layer(lake, RunContext(), sources=sources)
    jobs.silver_layer(lake, RunContext())
    jobs.gold_layer(lake, RunContext())
    plans, join = [], erasure.enrich
    monkeypatch.setattr(erasure, "enrich", lambda *a: plans.append(join(*a)) or plans[-1])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        erasure.erase_people(lake, spark.createDataFrame([(1,)], "person_id long"))
        assert len(plans) == 5
        assert all("Exchange hashpartitioning" not in p._jdf.queryExecution().executedPlan().toString() for p in plans)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
