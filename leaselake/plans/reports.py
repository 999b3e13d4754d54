"""Gold reports over the star schema.

Inputs are the lease fact, the location and person dimensions and the silver
property table. "Geo" reports keep only leases whose location is in the
location dimension (inner join), so they leave out leases with no valid
location; the revenue and term reports count every fact row.

Scale notes. The fact is the big table and a single location, property or
broker may hold a large share of it. Geo reports therefore aggregate the
fact per location (and per month or property where needed) *before* the
join: the partial aggregate collapses a hot location map-side, the join sees
at most one row per location and key, and the final aggregate per city is
tiny. Means are carried as sums and counts, which add up exactly across
the two steps; distinct counts and quantiles are carried as mergeable HLL
and KLL sketches.
Windows are partitioned by city or run over one row per month, never over
raw leases, and the broker ranking ranks distinct counts, not brokers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaselake.functions.dates import months_to
from leaselake.operators.ranking import dense_rank_desc
from leaselake.session import checkpoint_dir

GEO_COLUMNS = ["location_id", "city_name", "state_name", "state_code"]

#: lgConfigK of the HLL sketches behind approximate distinct counts
#: (relative standard error about 1.04 / sqrt(2**14) = 0.8 %).
HLL_LG_CONFIG_K = 14
#: k of the KLL quantile sketches behind the approximate median: normalized
#: rank error about 0.3 %, within the 1 % bound of the median report, with a
#: sketch of bounded size per group (a few thousand retained items at most).
KLL_K = 1_000


def _year_month(date_col: str = "term_date") -> list[Column]:
    return [F.year(date_col).alias("year"), F.month(date_col).alias("month")]


def _mean(total: str, count: str) -> Column:
    return F.try_divide(F.col(total).cast("double"), F.col(count).cast("double"))


def _geo_rollup(
    fact: DataFrame,
    dim_location: DataFrame,
    keys: Sequence[str],
    pre_keys: Sequence[Column] = (),
    pre_aggs: Sequence[Column] = (),
    final_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate the fact per location (plus ``pre_keys``) with
    ``pre_aggs``, join the location dimension, and aggregate per ``keys``
    (dimension columns plus the names of ``pre_keys``) with ``final_aggs``."""
    pre = fact.groupBy(F.col("location_id"), *pre_keys).agg(*pre_aggs)
    geo = pre.join(dim_location.select(*GEO_COLUMNS), "location_id", "inner")
    return geo.groupBy(*keys).agg(*final_aggs)


def _pre_sum_count() -> list[Column]:
    return [
        F.sum("amount").alias("_amount_sum"),
        F.count("amount").alias("_amount_n"),
        F.count(F.lit(1)).alias("_rows"),
    ]


def _final_sum_count() -> list[Column]:
    return [
        F.sum("_amount_sum").alias("_amount_sum"),
        F.sum("_amount_n").alias("_amount_n"),
        F.sum("_rows").alias("lease_count"),
    ]


def avg_rent_by_region(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Mean lease amount and lease count per (city_name, state_name)."""
    agg = _geo_rollup(fact, dim_location, ["city_name", "state_name"], (), _pre_sum_count(), _final_sum_count())
    return agg.select("city_name", "state_name", _mean("_amount_sum", "_amount_n").alias("avg_amount"), "lease_count")


def leases_by_city(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Lease count (not distinct properties) and revenue per (city_name, state_name)."""
    agg = _geo_rollup(fact, dim_location, ["city_name", "state_name"], (), _pre_sum_count(), _final_sum_count())
    return agg.select("city_name", "state_name", "lease_count", F.col("_amount_sum").alias("revenue"))


def leases_by_city_label(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Lease count per city, labelled ``'City (ST)'``."""
    agg = _geo_rollup(
        fact,
        dim_location,
        ["city_name", "state_code"],
        (),
        [F.count(F.lit(1)).alias("_rows")],
        [F.sum("_rows").alias("lease_count")],
    )
    label = F.concat(F.col("city_name"), F.lit(" ("), F.col("state_code"), F.lit(")"))
    return agg.select(label.alias("city_label"), "lease_count")


def rent_gap_by_city(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Per (city_name, state_name) of geo leases: mean listed monthly rent of
    the leased properties (one value per lease), mean lease amount, and the
    amount as a multiple of the listed rent (NULL when the mean rent is 0)."""
    pre = [
        F.sum("monthly_rent").alias("_rent_sum"),
        F.count("monthly_rent").alias("_rent_n"),
        F.sum("amount").alias("_amount_sum"),
        F.count("amount").alias("_amount_n"),
    ]
    final = [F.sum(c).alias(c) for c in ("_rent_sum", "_rent_n", "_amount_sum", "_amount_n")]
    agg = _geo_rollup(fact, dim_location, ["city_name", "state_name"], (), pre, final)
    rent, amount = _mean("_rent_sum", "_rent_n"), _mean("_amount_sum", "_amount_n")
    return agg.select(
        "city_name",
        "state_name",
        rent.alias("avg_listed_rent"),
        amount.alias("avg_amount"),
        F.try_divide(amount, rent).alias("amount_to_rent"),
    )


def property_count(silver_property: DataFrame) -> Column:
    """The number of silver property rows, as a scalar subquery column."""
    return silver_property.select(F.count(F.lit(1))).scalar()


def occupancy_by_city(fact: DataFrame, dim_location: DataFrame, silver_property: DataFrame) -> DataFrame:
    """A city name's geo leases as a percentage of all silver property rows
    (same-named cities merge; the figure may exceed 100; NULL with no
    properties). The denominator is an uncorrelated scalar subquery."""
    agg = _geo_rollup(
        fact,
        dim_location,
        ["city_name"],
        (),
        [F.count(F.lit(1)).alias("_rows")],
        [F.sum("_rows").alias("lease_count")],
    )
    pct = F.try_divide(F.col("lease_count").cast("double"), property_count(silver_property).cast("double")) * 100
    return agg.select("city_name", pct.alias("occupancy_pct"), "lease_count")


def _with_area(fact: DataFrame, silver_property: DataFrame) -> DataFrame:
    """Fact aggregated per (location, property) with that property's area:
    sums and counts of amounts over all leases and over leases with an area,
    and the area summed over those leases."""
    per_property = fact.groupBy("location_id", "property_id").agg(
        F.sum("amount").alias("_amount_sum"),
        F.count("amount").alias("_amount_n"),
        F.count(F.lit(1)).alias("_rows"),
    )
    areas = silver_property.select(F.col("property_id").alias("_pid"), "area_m2")
    joined = per_property.join(areas, per_property["property_id"] == areas["_pid"], "left")
    has_area = F.col("area_m2").isNotNull()
    return joined.select(
        "location_id",
        "_amount_sum",
        "_amount_n",
        F.when(has_area, F.col("_amount_sum")).alias("_area_amount_sum"),
        F.when(has_area, F.col("_amount_n")).alias("_area_amount_n"),
        F.when(has_area, F.col("_rows")).alias("_area_rows"),
        F.when(has_area, F.col("area_m2") * F.col("_rows")).alias("_area_sum"),
    )


_AREA_PARTS = ("_amount_sum", "_amount_n", "_area_amount_sum", "_area_amount_n", "_area_rows", "_area_sum")


def rent_per_m2_by(
    fact: DataFrame, dim_location: DataFrame, silver_property: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Mean amount over mean area of geo leases with a known area (NULL when
    none), and the mean amount over all geo leases, per dimension ``keys``."""
    pre = _with_area(fact, silver_property).groupBy("location_id").agg(
        *[F.sum(c).alias(c) for c in _AREA_PARTS]
    )
    geo = pre.join(dim_location.select(*GEO_COLUMNS), "location_id", "inner")
    agg = geo.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in _AREA_PARTS]
    )
    per_m2 = F.try_divide(_mean("_area_amount_sum", "_area_amount_n"), _mean("_area_sum", "_area_rows"))
    return agg.select(*keys, per_m2.alias("amount_per_m2"), _mean("_amount_sum", "_amount_n").alias("avg_amount"))


def rent_per_m2_by_city(fact: DataFrame, dim_location: DataFrame, silver_property: DataFrame) -> DataFrame:
    """Mean amount / mean area over a city's geo leases with a known area
    (NULL when none), and the mean amount over all its geo leases."""
    return rent_per_m2_by(fact, dim_location, silver_property, ["city_name", "state_name"])


def rent_per_m2_by_state(fact: DataFrame, dim_location: DataFrame, silver_property: DataFrame) -> DataFrame:
    """``rent_per_m2_by_city`` per state code."""
    return rent_per_m2_by(fact, dim_location, silver_property, ["state_code"])


def _change_pct(value: str, window: Window) -> Column:
    prev = F.lag(value, 1).over(window)
    return F.try_divide(F.col(value) - prev, prev) * 100


def monthly_means_by(fact: DataFrame, dim_location: DataFrame, by: Sequence[str]) -> DataFrame:
    """Mean geo lease amount per ``by`` columns and (year, month) of the
    term date; NULL dates form one group with NULL year and month."""
    agg = _geo_rollup(
        fact,
        dim_location,
        [*by, "year", "month"],
        _year_month(),
        _pre_sum_count()[:2],
        _final_sum_count()[:2],
    )
    return agg.select(*by, "year", "month", _mean("_amount_sum", "_amount_n").alias("avg_amount"))


def monthly_change_by(fact: DataFrame, dim_location: DataFrame, by: Sequence[str]) -> DataFrame:
    """``monthly_means_by`` with the percentage change from the previous
    observed month of the same group (months ordered with NULL first;
    missing months are skipped; NULL on the first row or after a zero mean)."""
    means = monthly_means_by(fact, dim_location, by)
    w = Window.partitionBy(*by).orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    return means.select(*by, "year", "month", "avg_amount", _change_pct("avg_amount", w).alias("change_pct"))


def monthly_change_by_city(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Monthly mean and change per city name (same-named cities merge)."""
    return monthly_change_by(fact, dim_location, ["city_name"])


def monthly_change_by_city_state(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Monthly mean and change per (city_name, state_code)."""
    return monthly_change_by(fact, dim_location, ["city_name", "state_code"])


def avg_monthly_rent_by_city(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Unweighted mean of a city name's monthly mean amounts, the NULL-date
    month included."""
    means = monthly_means_by(fact, dim_location, ["city_name"])
    return means.groupBy("city_name").agg(F.avg("avg_amount").alias("avg_monthly_amount"))


def monthly_change_overall(fact: DataFrame) -> DataFrame:
    """Mean amount per month over every fact row, with the change from the
    previous observed month. The window has no partition (Spark logs a
    warning) but sees one row per month, never lease rows."""
    means = fact.groupBy(*_year_month()).agg(F.avg("amount").alias("avg_amount"))
    w = Window.orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    return means.select("year", "month", "avg_amount", _change_pct("avg_amount", w).alias("change_pct"))


def revenue_by_month(fact: DataFrame) -> DataFrame:
    """Revenue and lease count per (year, month) of the term date."""
    return fact.groupBy(*_year_month()).agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("lease_count")
    )


def total_revenue(fact: DataFrame) -> DataFrame:
    """Sum of all amounts and number of fact rows, as one row."""
    return fact.agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("lease_count"))


def term_months_by_month(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Mean signed months from ``as_of`` to the term date, per month of
    that date (NULL dates: one row with NULL mean)."""
    return fact.groupBy(*_year_month()).agg(F.avg(months_to("term_date", as_of)).alias("avg_months"))


def term_months_overall(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Mean signed months from ``as_of`` to the term date over dated leases."""
    return fact.agg(F.avg(months_to("term_date", as_of)).alias("avg_months"))


def expiring_leases(fact: DataFrame, as_of: dt.date, horizon_days: int | None = None) -> DataFrame:
    """Number of fact rows dated on or after ``as_of`` (and on or before
    ``as_of + horizon_days`` when given); always one row."""
    if horizon_days is not None and horizon_days < 0:
        raise ValueError("horizon_days must be non-negative")
    cond = F.col("term_date") >= F.lit(as_of)
    if horizon_days is not None:
        cond = cond & (F.col("term_date") <= F.lit(as_of + dt.timedelta(days=horizon_days)))
    return fact.agg(F.count_if(cond).alias("lease_count"))


def occupancy_overall(fact: DataFrame, silver_property: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct silver properties with at least one fact lease, distinct
    silver properties, and the first as a percentage of the second; one row,
    or one row per value of the silver property columns ``by``."""
    registered = silver_property.select("property_id", *by).distinct()
    leased = fact.select(F.col("property_id").alias("_leased_id")).distinct()
    marked = registered.join(leased, registered["property_id"] == leased["_leased_id"], "left")
    counts = marked.groupBy(*by).agg(
        F.count("_leased_id").alias("leased"),
        F.count(F.lit(1)).alias("registered"),
    )
    pct = F.try_divide(F.col("leased").cast("double"), F.col("registered").cast("double")) * 100
    return counts.select(*by, "leased", "registered", pct.alias("occupancy_pct"))


def vacancy_by_city(fact: DataFrame, silver_property: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Per (city_name, state_name) of the property's own location: distinct
    silver properties, how many have no lease in the fact, and that share
    in percent. Properties whose location is not in the dimension are left
    out. Leased ids are made distinct before the join, so a much-leased
    property costs one row."""
    props = silver_property.select("property_id", "location_id").distinct()
    located = props.join(dim_location.select("location_id", "city_name", "state_name"), "location_id", "inner")
    leased = fact.select(F.col("property_id").alias("_leased_id")).distinct()
    marked = located.join(leased, located["property_id"] == leased["_leased_id"], "left")
    counts = marked.groupBy("city_name", "state_name").agg(
        F.count(F.lit(1)).alias("properties"),
        F.count_if(F.col("_leased_id").isNull()).alias("vacant"),
    )
    pct = F.try_divide(F.col("vacant").cast("double"), F.col("properties").cast("double")) * 100
    return counts.select("city_name", "state_name", "properties", "vacant", pct.alias("vacancy_pct"))


def price_to_rent(silver_property: DataFrame) -> DataFrame:
    """Total purchase price over total monthly rent, as one row."""
    agg = silver_property.agg(
        F.sum("purchase_price").alias("_price"), F.sum("monthly_rent").alias("_rent")
    )
    return agg.select(F.try_divide(F.col("_price").cast("double"), F.col("_rent").cast("double")).alias("price_to_rent"))


def owner_portfolio(fact: DataFrame, silver_property: DataFrame, dim_person: DataFrame) -> DataFrame:
    """Per owner who is a known person: silver properties owned, their
    total purchase price and listed monthly rent, and the fact leases on
    them. Leases are counted per property first, so the join to properties
    sees one row per leased property."""
    leases = fact.groupBy("property_id").agg(F.count(F.lit(1)).alias("_leases"))
    props = silver_property.select("property_id", "owner_id", "purchase_price", "monthly_rent")
    per_property = props.join(leases, "property_id", "left")
    per_owner = per_property.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("properties"),
        F.sum("purchase_price").alias("total_purchase_price"),
        F.sum("monthly_rent").alias("total_monthly_rent"),
        F.coalesce(F.sum("_leases"), F.lit(0)).alias("leases"),
    )
    names = dim_person.select(F.col("person_id").alias("_pid"), "person_name")
    named = per_owner.join(names, per_owner["owner_id"] == names["_pid"], "inner")
    return named.select(
        "owner_id", "person_name", "properties", "total_purchase_price", "total_monthly_rent", "leases"
    )


def broker_ranking(fact: DataFrame, dim_person: DataFrame, materialize: bool = False) -> DataFrame:
    """Every broker that is a known person, with lease count, total amount
    and the dense rank by descending lease count.

    Leases are aggregated per broker before the names are joined, so the
    join sees one row per broker however many leases a broker holds. The
    rank reads the per-broker table twice (its distinct counts, then the
    rows); with ``materialize`` that table -- one row per broker -- is
    checkpointed to the session's checkpoint folder first, so the fact is
    scanned once instead of twice (used by the gold job, which runs the plan
    right away anyway)."""
    per_broker = fact.groupBy("broker_id").agg(
        F.count(F.lit(1)).alias("lease_count"), F.sum("amount").alias("total_amount")
    )
    names = dim_person.select(F.col("person_id").alias("_pid"), "person_name")
    named = per_broker.join(names, per_broker["broker_id"] == names["_pid"], "inner").select(
        "broker_id", "person_name", "lease_count", "total_amount"
    )
    if materialize:
        checkpoint_dir(named.sparkSession)
        named = named.checkpoint(eager=True)
    ranked = dense_rank_desc(named, "lease_count")
    return ranked.select("broker_id", "person_name", "lease_count", "total_amount", F.col("ranking").cast("int"))


def broker_monthly_revenue(fact: DataFrame, dim_person: DataFrame) -> DataFrame:
    """Revenue and lease count per broker (a known person) and month of the
    term date; NULL dates form one month with NULL year and month. Leases
    are aggregated per broker and month before the names are joined."""
    per_month = fact.groupBy("broker_id", *_year_month()).agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("lease_count")
    )
    names = dim_person.select(F.col("person_id").alias("_pid"), "person_name")
    named = per_month.join(names, per_month["broker_id"] == names["_pid"], "inner")
    return named.select("broker_id", "person_name", "year", "month", "revenue", "lease_count")


def tenant_history(fact: DataFrame, dim_person: DataFrame) -> DataFrame:
    """Per tenant who is a known person: fact leases, first and last term
    date (NULL dates ignored) and total amount. Leases are aggregated per
    tenant before the names are joined."""
    per_tenant = fact.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("leases"),
        F.min("term_date").alias("first_term_date"),
        F.max("term_date").alias("last_term_date"),
        F.sum("amount").alias("total_amount"),
    )
    names = dim_person.select(F.col("person_id").alias("_pid"), "person_name")
    named = per_tenant.join(names, per_tenant["tenant_id"] == names["_pid"], "inner")
    return named.select("tenant_id", "person_name", "leases", "first_term_date", "last_term_date", "total_amount")


def broker_top_k(fact: DataFrame, dim_person: DataFrame, k: int = 10) -> DataFrame:
    """Brokers whose dense rank is at most ``k``; ties at rank k all stay."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    return broker_ranking(fact, dim_person).where(F.col("ranking") <= k)


def approx_distinct_tenants_by_city(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Approximate distinct tenants per (city_name, state_name): an HLL
    sketch per location, unioned per city after the join."""
    agg = _geo_rollup(
        fact,
        dim_location,
        ["city_name", "state_name"],
        (),
        [F.hll_sketch_agg("tenant_id", HLL_LG_CONFIG_K).alias("_sketch")],
        [F.hll_union_agg("_sketch", True).alias("_sketch")],
    )
    return agg.select("city_name", "state_name", F.hll_sketch_estimate("_sketch").alias("tenants"))


def approx_median_amount_by_city(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Approximate median amount (an amount of one of the group's leases)
    and exact lease count per (city_name, state_name). A KLL quantile
    sketch is built per location, joined to the geography and merged per
    city, so the join sees one row per location, not one per lease."""
    agg = _geo_rollup(
        fact,
        dim_location,
        ["city_name", "state_name"],
        (),
        [F.kll_sketch_agg_bigint("amount", KLL_K).alias("_sketch"), F.count(F.lit(1)).alias("_rows")],
        [F.kll_merge_agg_bigint("_sketch", KLL_K).alias("_sketch"), F.sum("_rows").alias("lease_count")],
    )
    median = F.kll_sketch_get_quantile_bigint("_sketch", F.lit(0.5))
    return agg.select("city_name", "state_name", median.alias("median_amount"), "lease_count")
