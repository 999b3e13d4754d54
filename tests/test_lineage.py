"""Lineage columns: one run timestamp and batch id on every row."""

from __future__ import annotations

import datetime as dt

from leaselake import entrypoints as q
from leaselake.context import RunContext
from leaselake.functions.lineage import add_bronze_lineage, add_silver_lineage
from leaselake.sources.tables import read_table


def test_bronze_and_silver_lineage_share_one_clock(spark, sf_small):
    states = read_table(spark, sf_small, "rent_state")
    ctx = RunContext(dt.datetime(2024, 2, 29, 23, 59, 58))
    bronze = add_bronze_lineage(states, "rent_state", ctx)
    rows = bronze.collect()
    assert len(rows) == states.count()
    assert {(r.processing_date, r.source_layer, r.source_file, r.batch_id) for r in rows} == {
        (dt.datetime(2024, 2, 29, 23, 59, 58), "landing", "rent_state", "20240229_235958")
    }
    silver = add_silver_lineage(bronze, RunContext(dt.datetime(2024, 3, 1, 0, 0, 1)))
    assert silver.columns[-2:] == ["silver_processing_date", "silver_batch_id"]
    assert {(r.batch_id, r.silver_batch_id) for r in silver.collect()} == {("20240229_235958", "20240301_000001")}


def test_lineage_queries(spark, sf_small):
    for fn, extra in ((q.lineage_bronze, 4), (q.lineage_silver, 6)):
        df = fn(spark, sf_small)
        assert len(df.columns) == 3 + extra
        stamps = df.select("processing_date", "batch_id").distinct().collect()
        assert len(stamps) == 1 and stamps[0].batch_id == stamps[0].processing_date.strftime("%Y%m%d_%H%M%S")
