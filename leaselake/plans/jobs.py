"""Layer jobs: load, extract, bronze, silver and gold, each writing a layer.

A job tries every table, records ``(table_name, status, rows_out, error)``
for each and, after the last one, raises ``LayerJobError`` if any failed
(unless told not to), so one bad table neither stops the others nor passes
unnoticed. One ``RunContext`` serves the whole run: every table gets the
same timestamp and batch id.

Rows written are counted in the new files, from their footers, so a table is
computed once per write.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from leaselake.context import RunContext
from leaselake.contracts import LOG, SOURCE_TABLES, TableSpec
from leaselake.plans import reports, star
from leaselake.plans import silver as silver_plans
from leaselake.plans.bronze import bronze_table
from leaselake.sources.csv import read_csv
from leaselake.sources.jdbc import JdbcTarget, read_table as read_jdbc_table, write_table as write_jdbc_table
from leaselake.sources.lake import AUDIT, BRONZE, GOLD, LANDING, SILVER, Lake

STATUS_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("status", StringType()),
        StructField("rows_out", LongType()),
        StructField("error", StringType()),
    ]
)
AUDIT_SCHEMA = StructType(
    [
        StructField("batch_id", StringType()),
        StructField("layer", StringType()),
        StructField("table_name", StringType()),
        StructField("rows_in", LongType()),
        StructField("rows_out", LongType()),
    ]
)
LOAD_AUDIT_TABLE = "load_audit"

STAR_TABLES = ("dim_location", "dim_person", "fact_lease")
#: Columns each star table's files are sorted by, so date-filtered reads of
#: the fact skip row groups through their min/max statistics.
STAR_SORT = {"fact_lease": ("term_date",)}
GOLD_REPORTS = (
    "avg_rent_by_region",
    "broker_ranking",
    "revenue_by_month",
    "leases_by_city",
    "occupancy_by_city",
    "term_months_by_month",
    "rent_per_m2_by_city",
    "monthly_change_by_city",
)
GOLD_TABLES = STAR_TABLES + GOLD_REPORTS
SILVER_ORDER = (
    "rent_person",
    "rent_log",
    "rent_state",
    "rent_city",
    "rent_category",
    "rent_location",
    "rent_property",
    "rent_lease",
)


@dataclass(frozen=True)
class Outcome:
    table_name: str
    status: str
    rows_out: int | None = None
    error: str | None = None


class LayerJobError(RuntimeError):
    """Raised after a job tried every table and at least one failed."""

    def __init__(self, job: str, outcomes: Sequence[Outcome]):
        self.outcomes = list(outcomes)
        failed = [o.table_name for o in outcomes if o.status == "failed"]
        super().__init__(f"{job}: {len(failed)} table(s) failed: {', '.join(failed)}")


def _error_text(exc: BaseException) -> str:
    return f"{type(exc).__name__}: {exc}"


#: Tables of one layer written at the same time (independent Spark jobs
#: submitted from a thread pool; the scheduler fills idle cores with them).
DEFAULT_PARALLELISM = 8


def _try_one(name: str, step: Callable[[], int | None]) -> Outcome:
    try:
        rows = step()
    except Exception as exc:
        return Outcome(name, "failed", None, _error_text(exc))
    return Outcome(name, "skipped") if rows is None else Outcome(name, "ok", rows)


def _try_tables(
    steps: Sequence[tuple[str, Callable[[], int | None]]], parallelism: int = DEFAULT_PARALLELISM
) -> list[Outcome]:
    """Run each ``(table_name, step)``, up to ``parallelism`` at a time; a
    step returns rows written, or ``None`` to mark the table skipped.
    Failures are recorded, not raised; outcomes keep the order of ``steps``."""
    if parallelism <= 1 or len(steps) <= 1:
        return [_try_one(name, step) for name, step in steps]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(steps))) as pool:
        return list(pool.map(lambda item: _try_one(*item), steps))


def _status(spark: SparkSession, job: str, outcomes: Sequence[Outcome], raise_on_failure: bool) -> DataFrame:
    if raise_on_failure and any(o.status == "failed" for o in outcomes):
        raise LayerJobError(job, outcomes)
    return spark.createDataFrame([(o.table_name, o.status, o.rows_out, o.error) for o in outcomes], STATUS_SCHEMA)


def _run_tables(
    spark: SparkSession,
    job: str,
    steps: Sequence[tuple[str, Callable[[], int | None]]],
    raise_on_failure: bool,
    parallelism: int = DEFAULT_PARALLELISM,
) -> DataFrame:
    return _status(spark, job, _try_tables(steps, parallelism), raise_on_failure)


# -- audit --------------------------------------------------------------------


@dataclass(frozen=True)
class LoadCount:
    batch_id: str
    layer: str
    table_name: str
    rows_in: int
    rows_out: int


def record_loads(lake: Lake, counts: Sequence[LoadCount]) -> None:
    """Append audit records, one per table written, in a single write (one
    small file per run); the audit table is never overwritten."""
    if counts:
        rows = [(c.batch_id, c.layer, c.table_name, c.rows_in, c.rows_out) for c in counts]
        lake.append(lake.spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1), AUDIT, LOAD_AUDIT_TABLE)


def load_audit(lake: Lake) -> DataFrame:
    """Every audit record of every run."""
    return lake.read(AUDIT, LOAD_AUDIT_TABLE)


def quality_ratio(lake: Lake, batch_id: str, layer: str = BRONZE) -> DataFrame:
    """Rows read, rows kept and kept percentage per table of one run
    (NULL percentage for an empty input)."""
    audit = load_audit(lake).where((F.col("batch_id") == batch_id) & (F.col("layer") == layer))
    pct = F.try_divide(F.col("rows_out").cast("double"), F.col("rows_in").cast("double")) * 100
    return audit.select("table_name", "rows_in", "rows_out", pct.alias("quality_pct"))


# -- bronze -------------------------------------------------------------------


def bronze_one(
    lake: Lake,
    spec: TableSpec,
    ctx: RunContext,
    raw: DataFrame | None = None,
    ascii_only: bool = False,
) -> LoadCount:
    """Write one bronze table from its landing table (or ``raw``) and return
    rows read and written. The input is counted on its own: a count taken
    during the write is missing when no row survives, and too high when a
    task runs twice."""
    raw = lake.read(LANDING, spec.name) if raw is None else raw
    rows_out = lake.overwrite(bronze_table(raw, spec, ctx, ascii_only), BRONZE, spec.name)
    return LoadCount(ctx.batch_id, BRONZE, spec.name, raw.count(), rows_out)


def bronze_layer(
    lake: Lake,
    ctx: RunContext | None = None,
    tables: Sequence[TableSpec] = SOURCE_TABLES,
    sources: Mapping[str, DataFrame] | None = None,
    ascii_only: bool = False,
    raise_on_failure: bool = True,
    parallelism: int = DEFAULT_PARALLELISM,
) -> DataFrame:
    """Landing to bronze for ``tables``, then one audit record per table
    written. ``sources`` replaces landing reads (table name -> frame) when
    the raw tables live elsewhere."""
    ctx = ctx or RunContext()
    counts: dict[str, LoadCount] = {}

    def step(spec: TableSpec) -> int:
        count = bronze_one(lake, spec, ctx, None if sources is None else sources[spec.name], ascii_only)
        counts[spec.name] = count
        return count.rows_out

    outcomes = _try_tables([(spec.name, lambda spec=spec: step(spec)) for spec in tables], parallelism)
    record_loads(lake, [counts[o.table_name] for o in outcomes if o.table_name in counts])
    return _status(lake.spark, "bronze_layer", outcomes, raise_on_failure)


# -- silver -------------------------------------------------------------------


def silver_frame(lake: Lake, table_name: str, ctx: RunContext) -> DataFrame:
    """The silver plan of one table, reading its bronze inputs from the lake."""

    def b(name: str) -> DataFrame:
        return lake.read(BRONZE, name)

    if table_name == "rent_person":
        return silver_plans.silver_person(b("rent_person"), ctx)
    if table_name == "rent_location":
        return silver_plans.silver_location(b("rent_location"), b("rent_city"), ctx)
    if table_name == "rent_property":
        return silver_plans.silver_property(b("rent_property"), b("rent_location"), ctx)
    if table_name == "rent_lease":
        return silver_plans.silver_lease(b("rent_lease"), b("rent_property"), b("rent_person"), ctx)
    return silver_plans.silver_passthrough(b(table_name), ctx)


def silver_layer(
    lake: Lake,
    ctx: RunContext | None = None,
    tables: Sequence[str] = SILVER_ORDER,
    raise_on_failure: bool = True,
    parallelism: int = DEFAULT_PARALLELISM,
) -> DataFrame:
    """Bronze to silver for ``tables``; the optional log is skipped when
    its bronze table does not exist."""
    ctx = ctx or RunContext()

    def step(name: str) -> int | None:
        if name == LOG.name and not lake.exists(BRONZE, name):
            return None
        return lake.overwrite(silver_frame(lake, name, ctx), SILVER, name)

    steps = [(n, lambda n=n: step(n)) for n in tables]
    return _run_tables(lake.spark, "silver_layer", steps, raise_on_failure, parallelism)


# -- gold ---------------------------------------------------------------------


def star_frame(lake: Lake, name: str) -> DataFrame:
    """One star table, planned from the silver layer."""

    def s(table: str) -> DataFrame:
        return lake.read(SILVER, table)

    if name == "dim_location":
        return star.dim_location(s("rent_location"), s("rent_city"), s("rent_state"))
    if name == "dim_person":
        return star.dim_person(s("rent_person"))
    if name == "fact_lease":
        return star.fact_lease(s("rent_lease"), s("rent_property"))
    raise KeyError(f"no star table {name!r}")


def star_frames(lake: Lake) -> dict[str, DataFrame]:
    """The three star tables, planned from the silver layer."""
    return {name: star_frame(lake, name) for name in STAR_TABLES}


def _report_builders(lake: Lake, ctx: RunContext) -> dict[str, Callable[[], DataFrame]]:
    def g(table: str) -> DataFrame:
        return lake.read(GOLD, table)

    def props() -> DataFrame:
        return lake.read(SILVER, "rent_property")

    return {
        "avg_rent_by_region": lambda: reports.avg_rent_by_region(g("fact_lease"), g("dim_location")),
        "broker_ranking": lambda: reports.broker_ranking(g("fact_lease"), g("dim_person"), materialize=True),
        "revenue_by_month": lambda: reports.revenue_by_month(g("fact_lease")),
        "leases_by_city": lambda: reports.leases_by_city(g("fact_lease"), g("dim_location")),
        "occupancy_by_city": lambda: reports.occupancy_by_city(g("fact_lease"), g("dim_location"), props()),
        "term_months_by_month": lambda: reports.term_months_by_month(g("fact_lease"), ctx.as_of),
        "rent_per_m2_by_city": lambda: reports.rent_per_m2_by_city(g("fact_lease"), g("dim_location"), props()),
        "monthly_change_by_city": lambda: reports.monthly_change_by_city(g("fact_lease"), g("dim_location")),
        "broker_top_k": lambda: reports.broker_top_k(g("fact_lease"), g("dim_person")),
        "leases_by_city_label": lambda: reports.leases_by_city_label(g("fact_lease"), g("dim_location")),
        "rent_per_m2_by_state": lambda: reports.rent_per_m2_by_state(g("fact_lease"), g("dim_location"), props()),
        "monthly_change_by_city_state": lambda: reports.monthly_change_by_city_state(
            g("fact_lease"), g("dim_location")
        ),
        "monthly_change_overall": lambda: reports.monthly_change_overall(g("fact_lease")),
        "avg_monthly_rent_by_city": lambda: reports.avg_monthly_rent_by_city(g("fact_lease"), g("dim_location")),
        "total_revenue": lambda: reports.total_revenue(g("fact_lease")),
        "term_months_overall": lambda: reports.term_months_overall(g("fact_lease"), ctx.as_of),
        "expiring_leases": lambda: reports.expiring_leases(g("fact_lease"), ctx.as_of),
        "occupancy_overall": lambda: reports.occupancy_overall(g("fact_lease"), props()),
        "price_to_rent": lambda: reports.price_to_rent(props()),
        "approx_distinct_tenants_by_city": lambda: reports.approx_distinct_tenants_by_city(
            g("fact_lease"), g("dim_location")
        ),
        "approx_median_amount_by_city": lambda: reports.approx_median_amount_by_city(
            g("fact_lease"), g("dim_location")
        ),
        "owner_portfolio": lambda: reports.owner_portfolio(g("fact_lease"), props(), g("dim_person")),
        "broker_monthly_revenue": lambda: reports.broker_monthly_revenue(g("fact_lease"), g("dim_person")),
        "rent_gap_by_city": lambda: reports.rent_gap_by_city(g("fact_lease"), g("dim_location")),
        "vacancy_by_city": lambda: reports.vacancy_by_city(g("fact_lease"), props(), g("dim_location")),
        "tenant_history": lambda: reports.tenant_history(g("fact_lease"), g("dim_person")),
    }


#: Every report the gold layer can write from the star tables.
ALL_REPORTS = GOLD_REPORTS + (
    "broker_top_k",
    "leases_by_city_label",
    "rent_per_m2_by_state",
    "monthly_change_by_city_state",
    "monthly_change_overall",
    "avg_monthly_rent_by_city",
    "total_revenue",
    "term_months_overall",
    "expiring_leases",
    "occupancy_overall",
    "price_to_rent",
    "approx_distinct_tenants_by_city",
    "approx_median_amount_by_city",
    "owner_portfolio",
    "broker_monthly_revenue",
    "rent_gap_by_city",
    "vacancy_by_city",
    "tenant_history",
)


def report_frame(lake: Lake, name: str, ctx: RunContext) -> DataFrame:
    """One gold report, planned from the *written* star tables (and the
    silver properties where a report needs them)."""
    builders = _report_builders(lake, ctx)
    if name not in builders:
        raise KeyError(f"no report {name!r}")
    return builders[name]()


def report_frames(lake: Lake, ctx: RunContext) -> dict[str, DataFrame]:
    """The eight gold reports, planned from the *written* star tables."""
    return {name: report_frame(lake, name, ctx) for name in GOLD_REPORTS}


def gold_layer(
    lake: Lake,
    ctx: RunContext | None = None,
    raise_on_failure: bool = True,
    parallelism: int = DEFAULT_PARALLELISM,
    extra_reports: Sequence[str] = (),
) -> DataFrame:
    """Write the star schema, then every report from the written star
    tables (never from the plans that wrote them, so no plan reads and
    writes one path). ``extra_reports`` (names from ``ALL_REPORTS``) are
    written too. Every table is overwritten, so a rerun -- after a failure
    or not -- replaces all of them. Each table is planned inside its own
    step, so a missing input fails that table only."""
    ctx = ctx or RunContext()
    names = list(GOLD_REPORTS) + [n for n in extra_reports if n not in GOLD_REPORTS]
    steps = [
        (n, lambda n=n: lake.overwrite(star_frame(lake, n), GOLD, n, sort_within=STAR_SORT.get(n, ())))
        for n in STAR_TABLES
    ]
    outcomes = _try_tables(steps, parallelism)
    if any(o.status == "failed" for o in outcomes):
        outcomes += [Outcome(n, "failed", None, "star schema not written") for n in names]
    else:
        outcomes += _try_tables(_report_steps(lake, names, ctx), parallelism)
    return _status(lake.spark, "gold_layer", outcomes, raise_on_failure)


def _report_steps(lake: Lake, names: Sequence[str], ctx: RunContext) -> list[tuple[str, Callable[[], int | None]]]:
    return [(n, lambda n=n: lake.overwrite(report_frame(lake, n, ctx), GOLD, n)) for n in names]


def write_reports(
    lake: Lake,
    names: Sequence[str],
    ctx: RunContext | None = None,
    raise_on_failure: bool = True,
    parallelism: int = DEFAULT_PARALLELISM,
) -> DataFrame:
    """Write the named reports from the star tables already in the lake."""
    ctx = ctx or RunContext()
    return _run_tables(lake.spark, "write_reports", _report_steps(lake, names, ctx), raise_on_failure, parallelism)


def table_counts(lake: Lake, layer: str, names: Sequence[str]) -> DataFrame:
    """``(table_name, row_count)`` of each named table of a layer."""
    frames = [
        lake.read(layer, n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


# -- source system ------------------------------------------------------------


def load_csv_to_database(
    spark: SparkSession,
    csv_paths: Mapping[str, str],
    target: JdbcTarget,
    tables: Sequence[TableSpec] = SOURCE_TABLES,
    null_value: str | None = None,
    multi_line: bool = True,
    raise_on_failure: bool = True,
    write_partitions: int | None = None,
) -> DataFrame:
    """Read each table's CSV (header, every column as text) and replace the
    database table of the same name.

    A CSV file with values across lines cannot be split, so one large file
    is read by one task; ``write_partitions`` spreads its rows round-robin
    over that many tasks (and database connections) before the insert."""

    def step(spec: TableSpec) -> int:
        obs = Observation(f"loaded_{spec.name}_{uuid.uuid4().hex[:8]}")
        df = read_csv(spark, csv_paths[spec.name], spec.string_schema, multi_line, null_value)
        df = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        if write_partitions:
            df = df.repartition(write_partitions)
        write_jdbc_table(df, target, spec.name, mode="overwrite", num_partitions=write_partitions)
        return int(obs.get.get("rows", 0))  # an empty table has no count

    return _run_tables(spark, "load_csv_to_database", [(s.name, lambda s=s: step(s)) for s in tables], raise_on_failure)


def extract_to_landing(
    spark: SparkSession,
    target: JdbcTarget,
    lake: Lake,
    tables: Sequence[TableSpec] = SOURCE_TABLES,
    num_partitions: int | None = None,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Copy each database table whole to ``landing/<table>``, replacing data
    and schema. Tables are read in parallel parts of their key, numeric or
    text; by default their number follows from the table's size."""

    def step(spec: TableSpec) -> int:
        df = read_jdbc_table(spark, target, spec.name, spec.key, num_partitions)
        return lake.overwrite(df, LANDING, spec.name)

    return _run_tables(spark, "extract_to_landing", [(s.name, lambda s=s: step(s)) for s in tables], raise_on_failure)


def end_to_end_refresh(
    spark: SparkSession,
    csv_paths: Mapping[str, str],
    target: JdbcTarget,
    lake: Lake,
    ctx: RunContext | None = None,
    null_value: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """CSV -> database -> landing -> bronze -> silver -> gold, in order; a
    stage starts only after the previous one succeeded (each raises on
    failure). Returns ``(table_name, row_count)`` per gold table. Without
    values across lines (``multi_line=False``), large CSV files are read by
    several tasks."""
    ctx = ctx or RunContext()
    load_csv_to_database(spark, csv_paths, target, null_value=null_value, multi_line=multi_line)
    extract_to_landing(spark, target, lake)
    bronze_layer(lake, ctx)
    silver_layer(lake, ctx)
    gold_layer(lake, ctx)
    return table_counts(lake, GOLD, GOLD_TABLES)
