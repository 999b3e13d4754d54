"""Ready-made jobs over a folder of rental source tables.

Each function takes a ``SparkSession`` and a folder holding one Parquet
table per source (``rent_state.parquet`` ... ``rent_log.parquet``) and
returns the DataFrame its name describes. Reports are lazy plans from the raw
tables all the way to the result, so Catalyst optimises across layers. Jobs
whose definition includes writing a layer (bronze, silver and gold tables,
the layer runs, the audit) write under a fresh folder in the session's
checkpoint folder (``session.work_folder``) and return what they wrote, read
back from storage.

Dates "as of today" use the run date (UTC) of a ``RunContext`` created when
the function is called.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from leaselake.context import RunContext
from leaselake.contracts import ALL_TABLES, CONTRACTS, LOG, SOURCE_TABLES
from leaselake.functions.dates import validate_date_text
from leaselake.functions.lineage import add_bronze_lineage, add_silver_lineage
from leaselake.functions.text import digits_only, normalize_name
from leaselake.operators import cleaning, quality
from leaselake.operators.estimate import estimate_rent
from leaselake.operators.identity import identity_clusters
from leaselake.operators.joins import enrich
from leaselake.plans import dashboard, jobs, lease_quality, leasing, market, people, quarantine, reports
from leaselake.plans import silver as silver_plans
from leaselake.plans.layers import Layers
from leaselake.session import work_folder
from leaselake.sources.lake import BRONZE, GOLD, SILVER, Lake
from leaselake.sources.tables import read_table, read_tables


def _layers(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> Layers:
    return Layers(read_tables(spark, tables_dir), ctx)


def _has_log(spark: SparkSession, tables_dir: str) -> bool:
    """Whether the optional operations log is among the tables."""
    try:
        read_table(spark, tables_dir, LOG.name)
    except AnalysisException:
        return False
    return True


def _lake(spark: SparkSession, purpose: str) -> Lake:
    return Lake(spark, work_folder(spark, purpose))


# -- column functions on raw tables -----------------------------------------------


def clean_text_ascii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text column of the people table, trimmed, keeping only ASCII
    letters, digits, underscore, white space and hyphen."""
    return cleaning.clean_text_columns(read_table(spark, tables_dir, "rent_person"), ascii_only=True)


def clean_text_unicode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text column of the people table, trimmed, keeping Unicode
    letters, marks and numbers, underscore, white space and hyphen."""
    return cleaning.clean_text_columns(read_table(spark, tables_dir, "rent_person"), ascii_only=False)


def clean_tax_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's tax id reduced to its digits."""
    people = read_table(spark, tables_dir, "rent_person")
    return people.select("person_id", digits_only("tax_id").alias("tax_id"))


def clean_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's phone reduced to its digits, country prefix included."""
    people = read_table(spark, tables_dir, "rent_person")
    return people.select("person_id", digits_only("phone").alias("phone"))


def normalize_name_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's name upper-cased and trimmed."""
    people = read_table(spark, tables_dir, "rent_person")
    return people.select("person_id", normalize_name("person_name").alias("person_name"))


def validate_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lease's term date text when it is a valid date, else NULL."""
    leases = read_table(spark, tables_dir, "rent_lease")
    return leases.select("lease_id", validate_date_text("term_date").alias("term_date"))


def lineage_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state table with the four bronze lineage columns."""
    return add_bronze_lineage(read_table(spark, tables_dir, "rent_state"), "rent_state", RunContext())


def lineage_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze states with the two silver lineage columns."""
    layers = _layers(spark, tables_dir)
    return add_silver_lineage(layers.bronze("rent_state"), layers.ctx)


# -- row operators on raw tables --------------------------------------------------


def apply_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw leases cast to their contract types; bad values become NULL."""
    return cleaning.apply_contract(read_table(spark, tables_dir, "rent_lease"), CONTRACTS["rent_lease"])


def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw leases without exact repeats."""
    return cleaning.dedup_rows(read_table(spark, tables_dir, "rent_lease"))


def dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw person per tax id text: the lowest person id."""
    return cleaning.dedup_by_key(read_table(spark, tables_dir, "rent_person"), ["tax_id"], ["person_id"])


def drop_null_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw properties without a NULL in any (integer) column."""
    return cleaning.drop_null_typed(read_table(spark, tables_dir, "rent_property"))


def require_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw people with every required field present."""
    return cleaning.require_fields(read_table(spark, tables_dir, "rent_person"), CONTRACTS["rent_person"].required)


def filter_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw properties with positive rent and purchase price."""
    return cleaning.filter_positive(read_table(spark, tables_dir, "rent_property"), ["monthly_rent", "purchase_price"])


def filter_postal_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw locations whose postal code has exactly eight digits, digits only."""
    return cleaning.filter_postal_code(read_table(spark, tables_dir, "rent_location"))


# -- audits ----------------------------------------------------------------------------


def audit_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL or repeated keys of the seven source tables."""
    return quality.audit_primary_key(read_tables(spark, tables_dir, [t.name for t in SOURCE_TABLES]), SOURCE_TABLES)


def audit_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows whose foreign key names no parent, for the seven relations."""
    return quality.audit_foreign_key(read_tables(spark, tables_dir, [t.name for t in SOURCE_TABLES]), SOURCE_TABLES)


def audit_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over-length and NULL counts per column of the seven source tables."""
    return quality.audit_columns(read_tables(spark, tables_dir, [t.name for t in SOURCE_TABLES]), SOURCE_TABLES)


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns and types of the eight raw tables against their contracts."""
    return quality.schema_drift(read_tables(spark, tables_dir), ALL_TABLES)


# -- bronze -----------------------------------------------------------------------------


def _bronze(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    lake = _lake(spark, f"bronze-{name}")
    count = jobs.bronze_one(lake, CONTRACTS[name], RunContext(), raw=read_table(spark, tables_dir, name))
    jobs.record_loads(lake, [count])
    return lake.read(BRONZE, name)


def bronze_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze states, written to a bronze folder and read back."""
    return _bronze(spark, tables_dir, "rent_state")


def bronze_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze cities, written to a bronze folder and read back."""
    return _bronze(spark, tables_dir, "rent_city")


def bronze_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze location categories, written to a bronze folder and read back."""
    return _bronze(spark, tables_dir, "rent_category")


def bronze_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze people, written to a bronze folder and read back."""
    return _bronze(spark, tables_dir, "rent_person")


def bronze_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze locations, written to a bronze folder and read back."""
    return _bronze(spark, tables_dir, "rent_location")


def bronze_property(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze properties, written to a bronze folder and read back."""
    return _bronze(spark, tables_dir, "rent_property")


def bronze_lease(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze leases, written to a bronze folder and read back."""
    return _bronze(spark, tables_dir, "rent_lease")


def bronze_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze operations log, written to a bronze folder and read back."""
    return _bronze(spark, tables_dir, "rent_log")


def lake_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze leases written twice to one folder, read back: one copy."""
    lake = _lake(spark, "lake-overwrite")
    raw = read_table(spark, tables_dir, "rent_lease")
    ctx = RunContext()
    jobs.record_loads(lake, [jobs.bronze_one(lake, CONTRACTS["rent_lease"], ctx, raw=raw)])
    jobs.record_loads(lake, [jobs.bronze_one(lake, CONTRACTS["rent_lease"], ctx, raw=raw)])
    return lake.read(BRONZE, "rent_lease")


def bronze_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of a bronze run over the seven source tables."""
    lake = _lake(spark, "bronze-layer")
    return jobs.bronze_layer(lake, RunContext(), sources=read_tables(spark, tables_dir))


def quality_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, kept and kept percentage per table of one bronze run."""
    lake = _lake(spark, "quality-ratio")
    ctx = RunContext()
    jobs.bronze_layer(lake, ctx, sources=read_tables(spark, tables_dir))
    return jobs.quality_ratio(lake, ctx.batch_id)


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load audit after two bronze runs one second apart."""
    lake = _lake(spark, "load-audit")
    sources = read_tables(spark, tables_dir)
    first = RunContext()
    second = RunContext(first.run_ts + dt.timedelta(seconds=1))
    jobs.bronze_layer(lake, first, sources=sources)
    jobs.bronze_layer(lake, second, sources=sources)
    return jobs.load_audit(lake)


# -- silver -----------------------------------------------------------------------------


def _written(lake: Lake, df: DataFrame, layer: str, name: str) -> DataFrame:
    lake.overwrite(df, layer, name)
    return lake.read(layer, name)


def silver_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver people, written and read back."""
    layers = _layers(spark, tables_dir)
    return _written(_lake(spark, "silver-person"), layers.silver_person, SILVER, "rent_person")


def silver_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver locations, written and read back."""
    layers = _layers(spark, tables_dir)
    return _written(_lake(spark, "silver-location"), layers.silver_location, SILVER, "rent_location")


def silver_property(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver properties, written and read back."""
    layers = _layers(spark, tables_dir)
    return _written(_lake(spark, "silver-property"), layers.silver_property, SILVER, "rent_property")


def silver_lease(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver leases, written and read back."""
    layers = _layers(spark, tables_dir)
    return _written(_lake(spark, "silver-lease"), layers.silver_lease, SILVER, "rent_lease")


def silver_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver reference tables (state, city, category, log) written by the
    pass-through rule, the log if there is one; the cities are returned."""
    layers = _layers(spark, tables_dir)
    lake = _lake(spark, "silver-reference")
    lake.overwrite(layers.silver_state, SILVER, "rent_state")
    lake.overwrite(layers.silver_category, SILVER, "rent_category")
    if _has_log(spark, tables_dir):
        lake.overwrite(layers.silver_log, SILVER, "rent_log")
    return _written(lake, layers.silver_city, SILVER, "rent_city")


def silver_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of a silver run, after a bronze run of the seven source tables
    and, if there is one, the log."""
    lake = _lake(spark, "silver-layer")
    ctx = RunContext()
    tables = ALL_TABLES if _has_log(spark, tables_dir) else SOURCE_TABLES
    jobs.bronze_layer(lake, ctx, tables=tables, sources=read_tables(spark, tables_dir))
    return jobs.silver_layer(lake, ctx)


# -- gold -------------------------------------------------------------------------------


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold location dimension, written and read back."""
    layers = _layers(spark, tables_dir)
    return _written(_lake(spark, "dim-location"), layers.dim_location, GOLD, "dim_location")


def dim_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold person dimension, written and read back."""
    layers = _layers(spark, tables_dir)
    return _written(_lake(spark, "dim-person"), layers.dim_person, GOLD, "dim_person")


def fact_lease(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold lease fact, written and read back."""
    layers = _layers(spark, tables_dir)
    return _written(_lake(spark, "fact-lease"), layers.fact_lease, GOLD, "fact_lease")


def gold_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of a gold run, after bronze and silver runs of the seven source tables."""
    lake = _lake(spark, "gold-layer")
    ctx = RunContext()
    jobs.bronze_layer(lake, ctx, tables=SOURCE_TABLES, sources=read_tables(spark, tables_dir))
    jobs.silver_layer(lake, ctx)
    return jobs.gold_layer(lake, ctx)


# -- reports ----------------------------------------------------------------------------


def avg_rent_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean lease amount and lease count per city and state."""
    L = _layers(spark, tables_dir)
    return reports.avg_rent_by_region(L.fact_lease, L.dim_location)


def broker_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broker ranked by lease count, with total amount."""
    L = _layers(spark, tables_dir)
    return reports.broker_ranking(L.fact_lease, L.dim_person)


def broker_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Brokers with dense rank at most ``k``."""
    L = _layers(spark, tables_dir)
    return reports.broker_top_k(L.fact_lease, L.dim_person, k)


def leases_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lease count and revenue per city and state."""
    L = _layers(spark, tables_dir)
    return reports.leases_by_city(L.fact_lease, L.dim_location)


def leases_by_city_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lease count per city labelled 'City (ST)'."""
    L = _layers(spark, tables_dir)
    return reports.leases_by_city_label(L.fact_lease, L.dim_location)


def occupancy_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A city name's leases as a percentage of all silver properties."""
    L = _layers(spark, tables_dir)
    return reports.occupancy_by_city(L.fact_lease, L.dim_location, L.silver_property_rows)


def occupancy_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of silver properties with at least one lease."""
    L = _layers(spark, tables_dir)
    return reports.occupancy_overall(L.fact_lease, L.silver_property_rows)


def rent_per_m2_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean amount per square metre (ratio of means) per city and state."""
    L = _layers(spark, tables_dir)
    return reports.rent_per_m2_by_city(L.fact_lease, L.dim_location, L.silver_property_rows)


def rent_per_m2_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean amount per square metre (ratio of means) per state code."""
    L = _layers(spark, tables_dir)
    return reports.rent_per_m2_by_state(L.fact_lease, L.dim_location, L.silver_property_rows)


def monthly_change_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean amount per city name with change from the previous month."""
    L = _layers(spark, tables_dir)
    return reports.monthly_change_by_city(L.fact_lease, L.dim_location)


def monthly_change_by_city_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean amount per city and state code with change."""
    L = _layers(spark, tables_dir)
    return reports.monthly_change_by_city_state(L.fact_lease, L.dim_location)


def monthly_change_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean amount over all leases with change."""
    return reports.monthly_change_overall(_layers(spark, tables_dir).fact_lease)


def avg_monthly_rent_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of a city's monthly mean amounts."""
    L = _layers(spark, tables_dir)
    return reports.avg_monthly_rent_by_city(L.fact_lease, L.dim_location)


def revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and lease count per month of the term date."""
    return reports.revenue_by_month(_layers(spark, tables_dir).fact_lease)


def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and lease count over the whole fact."""
    return reports.total_revenue(_layers(spark, tables_dir).fact_lease)


def term_months_by_month(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Mean months from ``as_of`` (default: today) to the term date, per month of that date."""
    L = _layers(spark, tables_dir, RunContext(as_of=as_of))
    return reports.term_months_by_month(L.fact_lease, L.ctx.as_of)


def term_months_overall(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Mean months from ``as_of`` (default: today) to the term date over all dated leases."""
    L = _layers(spark, tables_dir, RunContext(as_of=as_of))
    return reports.term_months_overall(L.fact_lease, L.ctx.as_of)


def expiring_leases(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, horizon_days: int | None = None
) -> DataFrame:
    """Leases whose term date is ``as_of`` (default: today) or later, and at
    most ``horizon_days`` after it if given."""
    L = _layers(spark, tables_dir, RunContext(as_of=as_of))
    return reports.expiring_leases(L.fact_lease, L.ctx.as_of, horizon_days)


def price_to_rent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total purchase price over total monthly rent of silver properties."""
    return reports.price_to_rent(_layers(spark, tables_dir).silver_property_rows)


def approx_distinct_tenants_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct tenants per city and state."""
    L = _layers(spark, tables_dir)
    return reports.approx_distinct_tenants_by_city(L.fact_lease, L.dim_location)


def approx_median_amount_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median amount and exact lease count per city and state."""
    L = _layers(spark, tables_dir)
    return reports.approx_median_amount_by_city(L.fact_lease, L.dim_location)


def owner_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Properties, purchase price, listed rent and leases per owner."""
    L = _layers(spark, tables_dir)
    return reports.owner_portfolio(L.fact_lease, L.silver_property_rows, L.dim_person)


def rent_gap_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed monthly rent against lease amount per city and state."""
    L = _layers(spark, tables_dir)
    return reports.rent_gap_by_city(L.fact_lease, L.dim_location)


def vacancy_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Properties without a lease per city and state of their location."""
    L = _layers(spark, tables_dir)
    return reports.vacancy_by_city(L.fact_lease, L.silver_property_rows, L.dim_location)


def tenant_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leases, first and last term date and total amount per tenant."""
    L = _layers(spark, tables_dir)
    return reports.tenant_history(L.fact_lease, L.dim_person)


def broker_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and lease count per broker and month of the term date."""
    L = _layers(spark, tables_dir)
    return reports.broker_monthly_revenue(L.fact_lease, L.dim_person)


def lease_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lease ids with more than one distinct bronze version."""
    return lease_quality.lease_corrections(_layers(spark, tables_dir).bronze("rent_lease"))


def orphan_leases_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver leases counted by why they leave the fact or geographic reports."""
    L = _layers(spark, tables_dir)
    return lease_quality.orphan_leases_by_reason(
        silver_plans.silver_lease_rows(L.bronze("rent_lease")),
        L.bronze("rent_property"),
        L.silver_property_rows,
        L.dim_location,
    )


# -- corrections at the source ---------------------------------------------------------------


def quarantine_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source record that the cleaning rules keep out of silver and the
    rules it breaks; the rows themselves are set aside in a lake."""
    sources = read_tables(spark, tables_dir, [t.name for t in SOURCE_TABLES])
    return quarantine.quarantine_rejected(_lake(spark, "quarantine"), sources)


def merge_reregistered_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lease fact with tenants and brokers named by their one surviving record."""
    L = _layers(spark, tables_dir)
    renamed = people.surviving_ids(read_table(spark, tables_dir, "rent_person"), L.silver_person)
    return people.merge_people(L.fact_lease, renamed, ["tenant_id", "broker_id"])


# -- market and dashboard ------------------------------------------------------------------


def comparable_rents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each property's listed rent against similar-sized properties in its city."""
    return market.comparable_rents(_layers(spark, tables_dir).silver_property, read_table(spark, tables_dir, "rent_city"))


def market_trends_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-term monthly change of demand and price per city."""
    L = _layers(spark, tables_dir)
    return market.market_trends_by_city(L.fact_lease, L.dim_location)


def dashboard_lease_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lease totals for every place and period of the dashboard's filters."""
    L = _layers(spark, tables_dir)
    return dashboard.lease_cube(L.fact_lease, L.dim_location)


#: The day that the source tables are looked at: the end of their last closed half-year.
CLOSING_DAY = dt.date(2025, 6, 30)


def upcoming_vacancies(spark: SparkSession, tables_dir: str, as_of: dt.date = CLOSING_DAY) -> DataFrame:
    """Properties whose last contract ends on ``as_of`` or later, and whom to call."""
    L = _layers(spark, tables_dir)
    return leasing.upcoming_vacancies(L.fact_lease, L.silver_property_rows, read_table(spark, tables_dir, "rent_person"), as_of)


def suspect_lease_amounts(spark: SparkSession, tables_dir: str, factor: float = 10) -> DataFrame:
    """Lease amounts far from their city's median, and the city's mean without them."""
    L = _layers(spark, tables_dir)
    return leasing.suspect_lease_amounts(L.fact_lease, L.dim_location, factor)


def same_property_rent_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rent level, each property compared only with itself."""
    return leasing.same_property_rent_index(_layers(spark, tables_dir).fact_lease)


def dashboard_refresh(spark: SparkSession, tables_dir: str, as_of: dt.date = CLOSING_DAY) -> DataFrame:
    """All figures of the dashboard, written as one table from one state of the gold data."""
    L = _layers(spark, tables_dir)
    lake = _lake(spark, "dashboard")
    lake.overwrite(L.fact_lease, GOLD, "fact_lease")
    lake.overwrite(L.dim_location, GOLD, "dim_location")
    lake.overwrite(L.silver_property_rows, SILVER, "rent_property")
    return dashboard.refresh_dashboard(lake, as_of)


# -- entity resolution and estimation ------------------------------------------------------


def person_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People linked by a shared tax id or phone, transitively."""
    return identity_clusters(read_table(spark, tables_dir, "rent_person"))


def rent_estimate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rent estimates for properties without a plausible rent, from a model
    learnt on silver properties."""
    L = _layers(spark, tables_dir)
    with_city = enrich(L.bronze("rent_property"), L.bronze("rent_location"), "location_id", "location_id", ["city_id"])
    return estimate_rent(L.silver_property, with_city)
