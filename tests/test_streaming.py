"""Streaming jobs on files the tests write, including repeats that arrive in
later files, invalid dates and late log entries."""

from __future__ import annotations

import datetime as dt

from rental_rows import RAW_SCHEMAS, frame

from leaselake.contracts import LEASE
from leaselake.plans.bronze import bronze_rows
from leaselake.streaming.lease_bronze import run_bronze_stream_available
from leaselake.streaming.log_daily import daily_entries, run_log_daily_available

DATA = ["lease_id", "tenant_id", "amount", "term_date", "location_id", "broker_id", "property_id"]


def test_lease_stream_equals_batch_bronze(spark, scratch):
    first = [
        (1, 10, 1000, "2024-01-31", 100, 1, 1),
        (2, 11, 2000, "31/01/2024", 100, 1, 1),
        (3, None, 500, "2024-02-01", 100, 1, 1),
        (4, 12, 700, " 2024-02-30 ", 100, 1, 1),
    ]
    second = [
        (1, 10, 1000, "2024-01-31", 100, 1, 1),
        (1, 10, 1500, "2024-01-31", 100, 1, 1),
        (5, 13, 900, "2024-03-01 00:00:00", 101, 2, 2),
    ]
    third = [(5, 13, 900, "2024-03-01 00:00:00", 101, 2, 2), (6, 14, 100, "", 101, 2, 2)]
    source, sink, checkpoint = f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp"
    schema = frame(spark, "rent_lease", []).schema
    for batch in (first, second):
        frame(spark, "rent_lease", batch).coalesce(1).write.mode("append").parquet(source)
    run_bronze_stream_available(spark, source, sink, checkpoint, schema, max_files_per_trigger=1)
    frame(spark, "rent_lease", third).coalesce(1).write.mode("append").parquet(source)
    run_bronze_stream_available(spark, source, sink, checkpoint, schema)
    run_bronze_stream_available(spark, source, sink, checkpoint, schema)
    streamed = sorted(tuple(r) for r in spark.read.parquet(sink).select(*DATA).collect())
    batch = bronze_rows(frame(spark, "rent_lease", first + second + third), LEASE)
    assert streamed == sorted(tuple(r) for r in batch.select(*DATA).collect())
    assert len(streamed) == 6
    stamps = spark.read.parquet(sink).select("processing_date", "batch_id").distinct().collect()
    assert all(r.batch_id == r.processing_date.strftime("%Y%m%d_%H%M%S") for r in stamps)


def test_log_daily_counts_late_entries(spark, scratch):
    def ts(day, hour=12):
        return dt.datetime(2024, 1, day, hour)

    chunks = [
        [(1, "a", "x", ts(10)), (2, "b", "y", ts(10)), (3, "c", "z", ts(11))],
        [(4, "d", "x", ts(2)), (5, "e", "y", ts(11)), (2, "b", "y", ts(10)), (6, "f", "z", None)],
        [(7, "g", "x", ts(1, 1)), (4, "d", "x", ts(2))],
    ]
    source, table, checkpoint = f"{scratch}/in", f"{scratch}/daily", f"{scratch}/cp"
    schema = spark.createDataFrame([], RAW_SCHEMAS["rent_log"]).schema
    for chunk in chunks:
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(source)
        run_log_daily_available(spark, source, table, checkpoint, schema)
    got = {r.day: r.entries for r in spark.read.parquet(table).collect()}
    assert got == {dt.date(2024, 1, 10): 2, dt.date(2024, 1, 11): 2, dt.date(2024, 1, 2): 1, dt.date(2024, 1, 1): 1}
    every = spark.createDataFrame([row for chunk in chunks for row in chunk], schema)
    assert {r.day: r.entries for r in daily_entries(every).collect()} == got


def test_rocksdb_state_store(spark, scratch):
    from leaselake.streaming import use_rocksdb_state_store

    schema = spark.createDataFrame([], RAW_SCHEMAS["rent_log"]).schema
    rows = [(1, "a", "x", dt.datetime(2024, 1, 1, 1)), (1, "a", "x", dt.datetime(2024, 1, 1, 1))]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/in")
    try:
        use_rocksdb_state_store(spark)
        run_log_daily_available(spark, f"{scratch}/in", f"{scratch}/daily", f"{scratch}/cp", schema)
    finally:
        spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/daily").collect()] == [(dt.date(2024, 1, 1), 1)]


def test_bronze_stream_serves_any_table(spark, scratch):
    from leaselake.contracts import PERSON
    from leaselake.streaming.lease_bronze import start_bronze_stream

    # A made-up person, delivered twice.
    rows = [(1, " Ana ", "111.111.111-11", "1990-01-01", "Rua A", "1", "F")] * 2
    frame(spark, "rent_person", rows).write.parquet(f"{scratch}/in")
    query = start_bronze_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp", spec=PERSON, available_now=True)
    query.awaitTermination()
    got = spark.read.parquet(f"{scratch}/out").collect()
    assert [(r.person_id, r.person_name, r.birth_date, r.source_file) for r in got] == [(1, "Ana", dt.date(1990, 1, 1), "rent_person")]


def test_log_stream_keeps_running_until_stopped(spark, scratch):
    from leaselake.streaming.log_daily import start_log_daily_stream

    schema = spark.createDataFrame([], RAW_SCHEMAS["rent_log"]).schema
    spark.createDataFrame([(1, "a", "x", dt.datetime(2024, 1, 5, 9))], schema).write.parquet(f"{scratch}/in")
    query = start_log_daily_stream(spark, f"{scratch}/in", f"{scratch}/daily", f"{scratch}/cp", schema, processing_time="1 second")
    try:
        query.processAllAvailable()
        spark.createDataFrame([(2, "b", "y", dt.datetime(2024, 1, 5, 8))], schema).write.mode("append").parquet(f"{scratch}/in")
        query.processAllAvailable()
    finally:
        query.stop()
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/daily").collect()] == [(dt.date(2024, 1, 5), 2)]
