"""Layer jobs, the lake, CSV and JDBC on small tables the tests build.
Values below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from rental_rows import frame, worked_example

from leaselake import entrypoints
from leaselake.context import RunContext
from leaselake.contracts import ALL_TABLES, LOG, SOURCE_TABLES
from leaselake.plans import jobs
from leaselake.sources.lake import BRONZE, GOLD, LANDING, SILVER, Lake

CTX = RunContext(dt.datetime(2024, 2, 29, 12, 0, 0))


def test_layers_end_to_end_and_rerun(spark, scratch):
    lake = Lake(spark, scratch)
    sources = worked_example(spark)
    status = jobs.bronze_layer(lake, CTX, tables=ALL_TABLES, sources=sources)
    assert {r.status for r in status.collect()} == {"ok"}
    assert {r.batch_id for r in lake.read(BRONZE, "rent_lease").collect()} == {"20240229_120000"}
    silver = {r.table_name: r for r in jobs.silver_layer(lake, CTX).collect()}
    assert len(silver) == 8 and all(r.status == "ok" for r in silver.values())
    assert silver["rent_lease"].rows_out == 7
    gold = {r.table_name: r.rows_out for r in jobs.gold_layer(lake, CTX).collect()}
    assert gold["fact_lease"] == 6 and gold["broker_ranking"] == 3 and len(gold) == 11
    again = {r.table_name: r.rows_out for r in jobs.gold_layer(lake, CTX).collect()}
    assert again == gold
    assert lake.read(GOLD, "fact_lease").count() == 6


def test_failed_table_does_not_stop_others(spark, scratch):
    lake = Lake(spark, scratch)
    sources = dict(worked_example(spark))
    sources["rent_city"] = sources["rent_city"].drop("city_name")
    with pytest.raises(jobs.LayerJobError) as err:
        jobs.bronze_layer(lake, CTX, sources=sources)
    outcomes = {o.table_name: o.status for o in err.value.outcomes}
    assert outcomes["rent_city"] == "failed" and outcomes["rent_lease"] == "ok"
    status = jobs.bronze_layer(lake, CTX, sources=sources, raise_on_failure=False)
    failed = [r for r in status.collect() if r.status == "failed"]
    assert [r.table_name for r in failed] == ["rent_city"] and failed[0].rows_out is None and failed[0].error


def test_silver_skips_missing_log(spark, scratch):
    lake = Lake(spark, scratch)
    jobs.bronze_layer(lake, CTX, tables=SOURCE_TABLES, sources=worked_example(spark))
    status = {r.table_name: r.status for r in jobs.silver_layer(lake, CTX).collect()}
    assert status[LOG.name] == "skipped" and status["rent_person"] == "ok"
    assert not lake.exists(SILVER, LOG.name)


def test_audit_appends_and_quality_ratio(spark, scratch):
    lake = Lake(spark, scratch)
    sources = worked_example(spark)
    later = RunContext(CTX.run_ts + dt.timedelta(hours=1))
    jobs.bronze_layer(lake, CTX, sources=sources)
    jobs.bronze_layer(lake, later, sources=sources)
    audit = jobs.load_audit(lake).collect()
    assert len(audit) == 14 and {r.batch_id for r in audit} == {CTX.batch_id, later.batch_id}
    ratio = {r.table_name: r for r in jobs.quality_ratio(lake, CTX.batch_id).collect()}
    assert ratio["rent_person"].rows_in == 4 and ratio["rent_person"].rows_out == 4
    assert ratio["rent_location"].quality_pct == 100.0
    assert all(r.rows_out <= r.rows_in for r in ratio.values())


def test_overwrite_replaces_data_and_schema(spark, scratch):
    lake = Lake(spark, scratch)
    props = frame(spark, "rent_property", [(1, 1, 1, 10, 1, 5), (1, 1, 1, 10, 1, 5)])
    lake.overwrite(props.drop("area_m2"), LANDING, "rent_property")
    assert lake.overwrite(props, LANDING, "rent_property") == 2
    back = lake.read(LANDING, "rent_property")
    assert back.columns == props.columns and back.count() == 2


def test_command_line_runs_the_layers(spark, scratch, capsys):
    from leaselake.__main__ import main

    lake = Lake(spark, scratch)
    for name, df in worked_example(spark).items():
        lake.overwrite(df, LANDING, name)
    assert main(["bronze", "--lake", scratch, "--run-ts", "2024-02-29T12:00:00"], spark) == 0
    assert main(["silver", "--lake", scratch, "--run-ts", "2024-02-29T12:00:00"], spark) == 0
    assert main(["gold", "--lake", scratch, "--run-ts", "2024-02-29T12:00:00"], spark) == 0
    printed = capsys.readouterr().out
    assert "fact_lease\tok\t6" in printed and "rent_log\tskipped" in printed
    lake.overwrite(worked_example(spark)["rent_city"].drop("city_name"), LANDING, "rent_city")
    assert main(["bronze", "--lake", scratch], spark) == 1
    assert main(["bronze", "--lake", scratch, "--keep-going"], spark) == 0


def test_gold_reports_missing_silver_per_table(spark, scratch):
    lake = Lake(spark, scratch)
    jobs.bronze_layer(lake, CTX, sources=worked_example(spark))
    jobs.silver_layer(lake, CTX, tables=["rent_person", "rent_state", "rent_city", "rent_location"])
    status = {r.table_name: r.status for r in jobs.gold_layer(lake, CTX, raise_on_failure=False).collect()}
    assert status["dim_location"] == "ok" and status["dim_person"] == "ok"
    assert status["fact_lease"] == "failed" and status["avg_rent_by_region"] == "failed"


def test_overwrite_counts_with_rebalance_and_partitions(spark, scratch):
    lake = Lake(spark, scratch)
    props = frame(spark, "rent_property", [(i, i % 3, 1, 10, 1, 5) for i in range(30)])
    assert lake.overwrite(props, SILVER, "rent_property", partition_by=["location_id"], rebalance=True) == 30
    back = lake.read(SILVER, "rent_property")
    assert back.count() == 30 and back.where("location_id = 2").count() == 10


def test_rerun_gives_identical_tables(spark, scratch):
    from compare import rows_differ

    lake = Lake(spark, scratch)
    sources = worked_example(spark)
    snapshots = []
    for _ in range(2):
        jobs.bronze_layer(lake, CTX, tables=ALL_TABLES, sources=sources)
        jobs.silver_layer(lake, CTX)
        jobs.gold_layer(lake, CTX)
        snapshots.append({t: lake.read(GOLD, t).collect() for t in jobs.GOLD_TABLES})
        snapshots[-1]["silver_lease"] = lake.read(SILVER, "rent_lease").collect()
    for table in snapshots[0]:
        assert rows_differ(snapshots[0][table], snapshots[1][table]) is None, table


def test_gold_run_stopped_midway_and_retried_has_the_same_rows(spark, scratch, monkeypatch):
    from compare import rows_differ

    lakes = [Lake(spark, f"{scratch}/{k}") for k in range(2)]
    for lake in lakes:
        jobs.bronze_layer(lake, CTX, sources=worked_example(spark))
        jobs.silver_layer(lake, CTX)
    jobs.gold_layer(lakes[0], CTX)
    with monkeypatch.context() as stopped:
        report_frame = jobs.report_frame
        fails = lambda lake, name, ctx: report_frame(lake, name, ctx).select(F.raise_error(F.lit("lost")).alias("x"))
        stopped.setattr(jobs, "report_frame", fails)
        with pytest.raises(jobs.LayerJobError):
            jobs.gold_layer(lakes[1], CTX)
    jobs.gold_layer(lakes[1], CTX)
    for table in jobs.GOLD_TABLES:
        a, b = (lake.read(GOLD, table).collect() for lake in lakes)
        assert rows_differ(a, b) is None, table


def test_gold_writes_every_report_equal_to_the_lazy_one(spark, scratch):
    from compare import rows_differ

    from leaselake.plans import reports as R
    from leaselake.plans.layers import Layers

    lake = Lake(spark, scratch)
    raw = worked_example(spark)
    jobs.bronze_layer(lake, CTX, tables=ALL_TABLES, sources=raw)
    jobs.silver_layer(lake, CTX)
    status = {r.table_name: r.status for r in jobs.gold_layer(lake, CTX, extra_reports=jobs.ALL_REPORTS).collect()}
    assert len(status) == 3 + len(jobs.ALL_REPORTS) and set(status.values()) == {"ok"}
    layers = Layers(raw, CTX)
    lazy = {
        "vacancy_by_city": R.vacancy_by_city(layers.fact_lease, layers.silver_property_rows, layers.dim_location),
        "rent_per_m2_by_state": R.rent_per_m2_by_state(layers.fact_lease, layers.dim_location, layers.silver_property_rows),
        "tenant_history": R.tenant_history(layers.fact_lease, layers.dim_person),
        "expiring_leases": R.expiring_leases(layers.fact_lease, CTX.as_of),
        "broker_top_k": R.broker_top_k(layers.fact_lease, layers.dim_person),
    }
    for name, df in lazy.items():
        assert rows_differ(lake.read(GOLD, name).collect(), df.collect()) is None, name


def test_command_line_writes_named_reports(spark, scratch, capsys):
    from leaselake.__main__ import main

    lake = Lake(spark, scratch)
    for name, df in worked_example(spark).items():
        lake.overwrite(df, LANDING, name)
    for stage in ("bronze", "silver", "gold"):
        assert main([stage, "--lake", scratch], spark) == 0
    assert main(["report", "--lake", scratch, "--name", "vacancy_by_city", "--name", "price_to_rent"], spark) == 0
    printed = capsys.readouterr().out
    assert "vacancy_by_city\tok\t3" in printed and "price_to_rent\tok\t1" in printed


def test_fact_files_are_sorted_by_term_date(spark, scratch):
    from pyspark.sql import functions as F

    lake = Lake(spark, scratch)
    jobs.bronze_layer(lake, CTX, tables=ALL_TABLES, sources=worked_example(spark))
    jobs.silver_layer(lake, CTX)
    jobs.gold_layer(lake, CTX)
    fact = lake.read(GOLD, "fact_lease").withColumn("_file", F.input_file_name())
    for f in {r._file for r in fact.select("_file").distinct().collect()}:
        dates = [r.term_date for r in fact.where(F.col("_file") == f).collect()]
        present = [d for d in dates if d is not None]
        assert present == sorted(present)
    plan = lake.read(GOLD, "fact_lease").where(F.col("term_date") >= F.lit(CTX.as_of))._jdf.queryExecution()
    assert "GreaterThanOrEqual(term_date" in plan.executedPlan().toString()


def test_bronze_counts_when_no_row_survives(spark, scratch):
    lake = Lake(spark, scratch)
    sources = dict(worked_example(spark))
    sources["rent_category"] = sources["rent_category"].limit(0)
    people = sources["rent_person"]
    sources["rent_person"] = people.select(*[F.lit(None).cast(t).alias(c) for c, t in people.dtypes])
    jobs.bronze_layer(lake, CTX, sources=sources)
    ratio = {r.table_name: tuple(r)[1:] for r in jobs.quality_ratio(lake, CTX.batch_id).collect()}
    assert ratio["rent_category"] == (0, 0, None)
    assert ratio["rent_person"] == (people.count(), 0, 0.0)


def test_whole_error_is_kept():
    text = "line one\n" + "x" * 3000

    def fail():
        raise ValueError(text)

    assert jobs._try_one("t", fail).error == f"ValueError: {text}"


def test_jobs_run_without_the_log(spark, scratch):
    for name, df in worked_example(spark).items():
        if name != LOG.name:
            df.write.parquet(f"{scratch}/{name}.parquet")
    assert {r.table_name: r.status for r in entrypoints.silver_layer(spark, scratch).collect()}[LOG.name] == "skipped"
    assert entrypoints.silver_city(spark, scratch).count() > 0
    assert {r.status for r in entrypoints.gold_layer(spark, scratch).collect()} == {"ok"}


def test_term_reports_take_a_date(spark, scratch):
    for name, df in worked_example(spark).items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    every = entrypoints.expiring_leases(spark, scratch, dt.date(1900, 1, 1)).first()[0]
    assert every > entrypoints.expiring_leases(spark, scratch, dt.date(1900, 1, 1), horizon_days=1).first()[0] == 0
    months = [entrypoints.term_months_overall(spark, scratch, dt.date(y, 1, 1)).first()[0] for y in (2020, 2021)]
    assert months[0] - months[1] == pytest.approx(12)
