"""Jobs for the people who let properties: vacancies to come, odd amounts, a rent index."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselake.operators.joins import enrich


def upcoming_vacancies(fact: DataFrame, silver_property: DataFrame, people: DataFrame, as_of: dt.date) -> DataFrame:
    """Last contracts of the properties whose latest term date is ``as_of`` or
    later, with name and phone of tenant, broker and owner as the source table
    ``people`` holds them. Contracts that differ in nothing listed are one row."""
    last = fact.groupBy("property_id").agg(F.max("term_date").alias("term_date")).where(F.col("term_date") >= F.lit(as_of))
    contracts = fact.select("property_id", "term_date", "lease_id", "tenant_id", "broker_id").join(last, ["property_id", "term_date"], "left_semi")
    found = enrich(contracts.distinct(), silver_property, "property_id", "property_id", ["owner_id"])
    known = people.groupBy("person_id").agg(F.min(F.struct("person_name", "phone")).alias("person")).select("person_id", "person.*")
    roles = ("tenant", "broker", "owner")
    for role in roles:
        found = enrich(found, known, f"{role}_id", "person_id", {"person_name": f"{role}_name", "phone": f"{role}_phone"})
    return found.select("property_id", "term_date", "lease_id", *[f"{r}_{c}" for r in roles for c in ("name", "phone")]).distinct()


def suspect_lease_amounts(fact: DataFrame, dim_location: DataFrame, factor: float = 10) -> DataFrame:
    """Leases whose amount is more than ``factor`` times their city's exact
    median amount or less than that part of it, with the city's mean amount and
    its mean without such leases. Leases without a known location are one group.

    A city's figures come from its distinct amounts and how often each occurs,
    so no group of leases is gathered and the leases are joined only once.
    """
    if factor < 1:
        raise ValueError("factor must be at least 1")
    rows = enrich(fact.select("lease_id", "property_id", "amount", "location_id"), dim_location, "location_id", "location_id", ["city_name", "state_name"])
    place = ["city_name", "state_name"]
    amounts = rows.groupBy(*place, "amount").agg(F.count(F.lit(1)).alias("n"))
    medians = amounts.groupBy(*place).agg(F.percentile("amount", 0.5, F.col("n")).alias("median_amount"))
    same = lambda left, right: left["city_name"].eqNullSafe(right["_city"]) & left["state_name"].eqNullSafe(right["_state"])
    renamed = lambda df: df.withColumnsRenamed({"city_name": "_city", "state_name": "_state"})
    odd = (F.col("amount") > F.col("median_amount") * factor) | (F.col("amount") < F.col("median_amount") / factor)
    keyed = renamed(medians)
    weighed = amounts.join(keyed, same(amounts, keyed)).drop("_city", "_state").withColumn("odd", odd)
    mean = lambda condition: F.try_divide(
        F.sum(F.when(condition, F.col("amount") * F.col("n"))).cast("double"), F.sum(F.when(condition, F.col("n"))).cast("double")
    )
    figures = weighed.groupBy(*place, "median_amount").agg(
        mean(F.lit(True)).alias("avg_amount"), mean(~F.col("odd")).alias("avg_without"), F.max("odd").alias("any_odd")
    )
    figures = renamed(figures.where("any_odd"))
    return rows.join(figures, same(rows, figures)).where(odd).select(
        "lease_id", "property_id", "amount", *place, "median_amount", "avg_amount", "avg_without"
    )


def month_equations(monthly: DataFrame, months: int) -> np.ndarray:
    """The least-squares equations of the month effects once each property's
    own effect is taken out: a row of ``months`` coefficients and one result
    for each month. ``monthly`` has a row for each property and month (``at``,
    from 0) with its number of rows ``n`` and their ``total``.

    Each task adds up the equations of its properties; what leaves it does not
    grow with them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        equations, held, wanted = np.zeros((months, months + 1)), [], None

        def add(rows: list[tuple]) -> None:
            at, n, total = (np.array(c) for c in zip(*rows))
            equations[at, at] += n
            equations[np.ix_(at, at)] -= np.outer(n, n) / n.sum()
            equations[at, months] += total - n * total.sum() / n.sum()

        for batch in batches:
            for property_id, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and property_id != wanted:
                    add(held)
                    held = []
                wanted = property_id
                held.append(tuple(row))
        if held:
            add(held)
        place = np.flatnonzero(equations)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(equations.ravel()[place])], names=["place", "value"])

    dealt = monthly.select("property_id", "at", "n", "total").repartition("property_id").sortWithinPartitions("property_id")
    added = dealt.mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    found = np.zeros(months * (months + 1))
    found[added["place"].to_numpy()] = added["value"].to_numpy()
    return found.reshape(months, months + 1)


def same_property_rent_index(fact: DataFrame) -> DataFrame:
    """Per month of the term date, the rent level against the month with the
    most leases (100), from the least-squares fit of each amount's logarithm by
    an effect of its property and one of its month. A property so counts only
    against itself. Months that no chain of properties links to that month
    have a NULL index; undated leases are left out.

    The fit is reduced to one equation for each month, which the driver solves.
    """
    month = F.year("term_date") * 12 + F.month("term_date") - 1
    dated = fact.where("term_date IS NOT NULL").select("property_id", month.alias("month"), F.log(F.col("amount").cast("double")).alias("value"))
    monthly = dated.groupBy("property_id", "month").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))
    counts = monthly.groupBy("month").agg(F.sum("n").alias("n")).orderBy("month").toArrow()  # a row for each month
    months, rows = counts["month"].to_numpy(), counts["n"].to_numpy()
    schema = "year int, month int, lease_count long, rent_index double"
    if not len(months):
        return fact.sparkSession.createDataFrame([], schema)
    first = int(months[0])
    equations = month_equations(monthly.withColumn("at", F.col("month") - first), int(months[-1]) - first + 1)
    at = months - first
    matrix, result = equations[np.ix_(at, at)], equations[at, -1]
    base = int(np.argmax(rows))
    linked = np.zeros(len(at), bool)
    linked[base] = True
    reach = np.abs(matrix) > 1e-9
    while (wider := reach[linked].any(axis=0) | linked).sum() > linked.sum():
        linked = wider
    effect = np.full(len(at), np.nan)
    effect[linked] = np.linalg.lstsq(matrix[np.ix_(linked, linked)], result[linked], rcond=None)[0]
    index = 100 * np.exp(effect - effect[base])
    found = [(int(m) // 12, int(m) % 12 + 1, int(n), None if np.isnan(i) else float(i)) for m, n, i in zip(months, rows, index)]
    return fact.sparkSession.createDataFrame(found, schema)
