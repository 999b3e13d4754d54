"""What the dashboard reads: a cube of lease totals and a table of all its figures."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaselake.functions.dates import months_to
from leaselake.plans import reports
from leaselake.sources.lake import GOLD, SILVER, Lake

PLACES = {"all": [], "state": ["state_name"], "city": ["state_name", "city_name"]}
PERIODS = {"all": [], "year": ["year"], "month": ["year", "month"]}
KEYS = {"state_name": "string", "city_name": "string", "year": "int", "month": "int"}


def lease_cube(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Geo leases per place (everywhere, state, city) and period (ever, year,
    month), at all nine pairs of levels: ``lease_count``, ``revenue`` and the
    exact numbers of distinct ``tenants`` and ``properties``. Keys that a level
    does not use are NULL; leases without a date are a year and a month of their own.

    The fact is read once. Each lease counts for its tenant and for its
    property; leases are summed up per person or property, city and month, and
    those sums are dealt by person or property, so a hot tenant is reduced to a
    row per city and month before. There each row is marked at the levels where
    it is the first of its person or property. The marks add up to the distinct
    numbers, so all nine levels follow from one table of sums per city and month.
    """
    ids = F.array(
        F.struct(F.lit("tenant").alias("kind"), F.col("tenant_id").alias("id"), F.lit(1).alias("leases"), F.col("amount").alias("amount")),
        F.struct(F.lit("property").alias("kind"), F.col("property_id").alias("id"), F.lit(0).alias("leases"), F.lit(None).cast("long").alias("amount")),
    )
    leases = fact.select("location_id", F.year("term_date").alias("year"), F.month("term_date").alias("month"), "tenant_id", "property_id", "amount")
    geo = leases.join(dim_location.select("location_id", "state_name", "city_name"), "location_id")
    each = geo.select(*KEYS, F.inline(ids)).groupBy("kind", "id", *KEYS).agg(F.sum("leases").alias("leases"), F.sum("amount").alias("amount"))
    marked = _mark_first(each.repartition("kind", "id"))
    levels = [(place, period) for place in PLACES for period in PERIODS]
    counts = [
        F.count_if(F.col(f"{place}_{period}") & (F.col("kind") == kind) & F.col("id").isNotNull()).alias(f"{kind}_{place}_{period}")
        for place, period in levels for kind in ("tenant", "property")
    ]
    cells = marked.groupBy(*KEYS).agg(F.sum("leases").alias("leases"), F.sum("amount").alias("amount"), *counts)

    def at_level(place: str, period: str) -> Column:
        keys = [*PLACES[place], *PERIODS[period]]
        named = [(F.col(k) if k in keys else F.lit(None).cast(kind)).alias(k) for k, kind in KEYS.items()]
        return F.struct(
            F.lit(place).alias("place_level"), F.lit(period).alias("period_level"), *named, F.col("leases"), F.col("amount"),
            F.col(f"tenant_{place}_{period}").alias("tenants"), F.col(f"property_{place}_{period}").alias("properties"),
        )

    return cells.select(F.inline(F.array(*[at_level(*level) for level in levels]))).groupBy("place_level", "period_level", *KEYS).agg(
        F.sum("leases").alias("lease_count"), F.sum("amount").alias("revenue"),
        F.sum("tenants").alias("tenants"), F.sum("properties").alias("properties"),
    )


def _mark_first(each: DataFrame) -> DataFrame:
    """``each`` with a column per pair of levels: whether the row is the first
    of its person or property there. Rows of one group lie together in one of
    three orders, where a row is compared with the one before it."""
    orders = (
        (["state_name", "city_name", "year", "month"], [("all", "all"), ("state", "all"), ("city", "all"), ("city", "year"), ("city", "month")]),
        (["state_name", "year", "month", "city_name"], [("state", "year"), ("state", "month")]),
        (["year", "month", "state_name", "city_name"], [("all", "year"), ("all", "month")]),
    )
    for order, levels in orders:
        before = F.lag(F.struct(*KEYS)).over(Window.partitionBy("kind", "id").orderBy(*order))
        each = each.withColumn("before", before)
        same = lambda keys: reduce(Column.__and__, [F.col(f"before.{k}").eqNullSafe(F.col(k)) for k in keys], F.lit(True))
        marks = {f"{a}_{b}": F.col("before").isNull() | ~same([*PLACES[a], *PERIODS[b]]) for a, b in levels}
        each = each.withColumns(marks).drop("before")
    return each


#: Sums that every figure of the dashboard follows from.
SUMS = ("leases", "amount", "amounts", "expiring", "months_left", "dated", "area", "area_leases", "area_amount", "area_amounts")


def dashboard_cells(fact: DataFrame, dim_location: DataFrame, silver_property: DataFrame, as_of: dt.date) -> DataFrame:
    """All sums of the dashboard per city, state and month of the term date,
    from one pass over the fact; leases outside the location dimension have a NULL city."""
    has_area = F.col("area_m2").isNotNull()
    per_property = fact.groupBy("location_id", "property_id", F.year("term_date").alias("year"), F.month("term_date").alias("month")).agg(
        F.count(F.lit(1)).alias("leases"), F.sum("amount").alias("amount"), F.count("amount").alias("amounts"),
        F.count_if(F.col("term_date") >= F.lit(as_of)).alias("expiring"),
        F.sum(months_to("term_date", as_of)).alias("months_left"), F.count("term_date").alias("dated"),
    )
    areas = silver_property.select("property_id", "area_m2")
    located = per_property.join(areas, "property_id", "left").withColumns({
        "area": F.col("area_m2") * F.col("leases"),
        "area_leases": F.when(has_area, F.col("leases")),
        "area_amount": F.when(has_area, F.col("amount")),
        "area_amounts": F.when(has_area, F.col("amounts")),
    })
    at = located.groupBy("location_id", "year", "month").agg(*[F.sum(c).alias(c) for c in SUMS])
    placed = at.join(dim_location.select("location_id", "city_name", "state_code"), "location_id", "left")
    return placed.groupBy("city_name", "state_code", "year", "month").agg(*[F.sum(c).alias(c) for c in SUMS])


def _mean(total: str, number: str) -> Column:
    return F.try_divide(F.sum(total).cast("double"), F.sum(number).cast("double"))


def dashboard_figures(cells: DataFrame, fact: DataFrame, silver_property: DataFrame) -> DataFrame:
    """``panel``, ``label`` and ``value`` of every figure on the dashboard."""
    geo = cells.where("city_name IS NOT NULL")
    none = F.lit(None).cast("string")

    def panel(name: str, df: DataFrame, value: Column | str, label: Column = none) -> DataFrame:
        value = F.col(value) if isinstance(value, str) else value
        return df.select(F.lit(name).alias("panel"), label.alias("label"), value.cast("double").alias("value"))

    per_m2 = geo.groupBy("state_code").agg(F.try_divide(_mean("area_amount", "area_amounts"), _mean("area", "area_leases")).alias("value"))
    city_months = geo.groupBy("city_name", "year", "month").agg(_mean("amount", "amounts").alias("mean"))
    months = cells.groupBy("year", "month").agg(_mean("amount", "amounts").alias("mean"))
    in_order = Window.orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())  # a row for each month
    before = F.lag("mean").over(in_order)
    label = F.concat(F.col("city_name"), F.lit(" ("), F.col("state_code"), F.lit(")"))
    figures = [
        panel("total_revenue", cells.agg(F.sum("amount").alias("value")), "value"),
        panel("expiring_leases", cells.agg(F.coalesce(F.sum("expiring"), F.lit(0)).alias("value")), "value"),
        panel("term_months_overall", cells.agg(_mean("months_left", "dated").alias("value")), "value"),
        panel("occupancy_overall", reports.occupancy_overall(fact, silver_property), "occupancy_pct"),
        panel("price_to_rent", reports.price_to_rent(silver_property), "price_to_rent"),
        panel("leases_by_city_label", geo.groupBy("city_name", "state_code").agg(F.sum("leases").alias("value")), "value", label),
        panel("rent_per_m2_by_state", per_m2, "value", F.col("state_code")),
        panel("avg_monthly_rent_by_city", city_months.groupBy("city_name").agg(F.avg("mean").alias("value")), "value", F.col("city_name")),
        panel(
            "monthly_change_overall",
            months.select("year", "month", (F.try_divide(F.col("mean") - before, before) * 100).alias("value")),
            "value", F.when(F.col("year").isNotNull(), F.format_string("%04d-%02d", "year", "month")),
        ),
    ]
    return reduce(DataFrame.unionByName, figures)


def refresh_dashboard(lake: Lake, as_of: dt.date) -> DataFrame:
    """Write ``gold/dashboard`` from the star tables and properties of the lake, and return it.

    The fact's version is looked up once, so a gold run that replaces it in
    between does not mix two states. The sums go to ``gold/dashboard_cells``."""
    fact, places, properties = lake.read(GOLD, "fact_lease"), lake.read(GOLD, "dim_location"), lake.read(SILVER, "rent_property")
    lake.overwrite(dashboard_cells(fact, places, properties, as_of), GOLD, "dashboard_cells")
    lake.overwrite(dashboard_figures(lake.read(GOLD, "dashboard_cells"), fact, properties), GOLD, "dashboard")
    return lake.read(GOLD, "dashboard")
