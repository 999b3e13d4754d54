"""Market analyses that need exact medians: comparable rents and long-term trends."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselake.operators.order_statistics import range_kth

#: Comparable floor areas differ by at most so many percent of a property's own.
AREA_PERCENT = 10
#: Ratio of the largest to the smallest floor area that one task compares.
AREA_STEP = 2.0


def _comparables(block: pa.Table) -> pa.Table:
    """Comparables and their median rent for each own (area, rent) of a block,
    whose rows are distinct pairs with the number of properties that have them."""
    area, rent, count, own = (block[c].to_numpy(zero_copy_only=False) for c in ("area_m2", "monthly_rent", "properties", "own"))
    order = np.argsort(area, kind="stable")
    area, rent, count, own = area[order], rent[order], count[order], own[order]
    mine, my_rent = area[own], rent[own]
    low, high = -((-(100 - AREA_PERCENT) * mine) // 100), (100 + AREA_PERCENT) * mine // 100
    starts, ends = np.searchsorted(area, low), np.searchsorted(area, high, "right")
    before = np.concatenate([[0], np.cumsum(count)])
    others = np.where(ends > starts, before[ends] - before[np.minimum(starts, ends)] - 1, 0)
    some = others > 0
    starts, ends, left, rents = starts[some], ends[some], others[some], my_rent[some]

    def without_own(place: np.ndarray) -> np.ndarray:
        """The value at a place of the sorted range when one ``rents`` is taken out."""
        value, after = (range_kth(rent, count, starts, ends, p) for p in (place, np.minimum(place + 1, left)))
        return np.where(value < rents, value, after)

    median = np.full(len(others), np.nan)
    if some.any():
        median[some] = (without_own((left - 1) // 2) + without_own(left // 2)) / 2
    return pa.table({
        "city_id": pa.array(np.full(len(mine), block["city_id"][0].as_py(), np.int64)),
        "area_m2": mine, "monthly_rent": my_rent, "comparables": others,
        "comparable_rent": pa.array(median, mask=~some),
    })


def comparable_rents(silver_property: DataFrame, cities: DataFrame) -> DataFrame:
    """Each silver property's listed rent against the exact median rent of all
    other properties in its city whose floor area differs by at most a tenth of
    its own: ``comparables`` is their number, ``gap_pct`` how far the rent
    lies above their median in percent. Properties without a floor area or a
    known city have none and are none.

    Properties are first counted by city, area and rent. A city is then
    split into ranges of floor area that overlap by what their properties may
    be compared with, so a hot city is spread over tasks and no pairs are listed.
    """
    rows = silver_property.select("property_id", "city_id", "area_m2", "monthly_rent")
    known = rows.where("area_m2 > 0").join(cities.select("city_id").distinct(), "city_id", "left_semi")
    counted = known.groupBy("city_id", "area_m2", "monthly_rent").agg(F.count(F.lit(1)).alias("properties"))
    step = lambda area: F.floor(F.log(area) / F.log(F.lit(AREA_STEP))).cast("int")
    # Whoever may be compared with this area lies between these two, with some room for rounding.
    smallest, largest = F.col("area_m2") / (1.001 + AREA_PERCENT / 100), F.col("area_m2") / (0.999 - AREA_PERCENT / 100)
    dealt = counted.select("*", step(F.col("area_m2")).alias("home"), F.explode(F.sequence(step(smallest), step(largest))).alias("range"))
    dealt = dealt.withColumn("own", F.col("home") == F.col("range")).drop("home")
    schema = "city_id long, area_m2 long, monthly_rent long, comparables long, comparable_rent double"
    found = dealt.groupBy("city_id", "range").applyInArrow(_comparables, schema)
    joined = rows.join(found, ["city_id", "area_m2", "monthly_rent"], "left")
    gap = (F.col("monthly_rent") - F.col("comparable_rent")) / F.col("comparable_rent") * 100
    return joined.select(
        "property_id", "monthly_rent", F.coalesce("comparables", F.lit(0)).alias("comparables"), "comparable_rent", gap.alias("gap_pct")
    )


def median_slope(months: np.ndarray, values: np.ndarray) -> float | None:
    """The median slope over all pairs of different months; None for fewer than two."""
    if len(months) < 2:
        return None
    a, b = np.triu_indices(len(months), 1)
    return float(np.median((values[b] - values[a]) / (months[b] - months[a])))


def market_trends_by_city(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Per (city_name, state_name), how much demand (leases a month) and price
    (the month's median amount) change a month in the long run.

    A trend is the median slope over all pairs of months, so single absurd
    amounts do not move it. Demand counts every calendar month between the
    first and the last dated lease anywhere, quiet ones as 0; price skips
    months without leases. Leases are reduced to a row per city and month, with
    medians from counts of equal amounts that are combined before the shuffle;
    only those few rows of a city meet in one task.
    """
    month = (F.year("term_date") * 12 + F.month("term_date")).alias("month")
    dated = fact.where("term_date IS NOT NULL").select("location_id", "amount", month)
    geo = dated.join(dim_location.select("location_id", "city_name", "state_name"), "location_id")
    monthly = geo.groupBy("city_name", "state_name", "month").agg(
        F.count(F.lit(1)).cast("double").alias("demand"), F.median("amount").alias("price")
    )

    def trends(city: pa.Table) -> pa.Table:
        months, demand, price = (city[c].to_numpy(zero_copy_only=False) for c in ("month", "demand", "price"))
        first, last = city["first"][0].as_py(), city["last"][0].as_py()
        every = np.zeros(last - first + 1)
        every[months - first] = demand
        priced = np.flatnonzero(~np.isnan(price))
        order = priced[np.argsort(months[priced])]
        found = [median_slope(np.arange(len(every)), every), median_slope(months[order], price[order])]
        return pa.table({
            "city_name": city["city_name"][:1], "state_name": city["state_name"][:1],
            "demand_trend": pa.array(found[:1], pa.float64()), "price_trend": pa.array(found[1:], pa.float64()),
        })

    with_span = monthly.withColumns({
        "first": monthly.select(F.min("month")).scalar(), "last": monthly.select(F.max("month")).scalar(),
    })
    schema = "city_name string, state_name string, demand_trend double, price_trend double"
    return with_span.groupBy("city_name", "state_name").applyInArrow(trends, schema)
