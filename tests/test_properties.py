"""Properties that must hold whatever the data: text and date rules agree
with plain-Python versions on generated strings, results do not depend on
partitioning, and reports reconcile with each other."""

from __future__ import annotations

import datetime as dt
import re

import regex
from compare import rows_differ
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from leaselake import entrypoints as q
from leaselake.functions.dates import parse_date_text
from leaselake.functions.text import clean_text, digits_only
from leaselake.plans import reports
from leaselake.plans.layers import Layers
from leaselake.sources.tables import read_tables

ALPHABET = st.sampled_from(
    list("aZ09_- \t\n\x0b\f\r.,;:!?()/+'\"@#") + ["ã", "é", "Ç", "ß", "̃", "́", "٣", "²", "中", "€", " "]
)
KEEP_UNICODE = regex.compile(r"[^\p{L}\p{M}\p{N}_ \t\n\x0B\f\r-]")
KEEP_ASCII = re.compile(r"[^A-Za-z0-9_ \t\n\x0B\f\r-]")
DATE_TEXT = re.compile(r"\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?")


def python_date(text: str | None) -> dt.date | None:
    if text is None:
        return None
    t = text.strip(" ")
    if not DATE_TEXT.fullmatch(t):
        return None
    try:
        return dt.datetime.strptime(t[:10], "%Y-%m-%d").date()
    except ValueError:
        return None


@settings(max_examples=20, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=30))
def test_text_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(clean_text("v"), clean_text("v", ascii_only=True), digits_only("v")).collect()
    for v, (uni, asc, digits) in zip(values, got):
        assert uni == KEEP_UNICODE.sub("", v.strip(" "))
        assert asc == KEEP_ASCII.sub("", v.strip(" "))
        assert digits == re.sub(r"[^0-9]", "", v)


DATE_PIECES = st.one_of(
    st.builds(
        lambda y, m, d, tail, pad: pad + f"{y:04d}-{m:02d}-{d:02d}" + tail + pad,
        st.integers(1, 2100),
        st.integers(0, 13),
        st.integers(0, 32),
        st.sampled_from(["", " 00:00:00", " 23:59", " 24:00:00", " 12:30:45.5", "T10:00", " 1:00:00"]),
        st.sampled_from(["", " ", "  "]),
    ),
    st.builds(lambda d, m, y: f"{d:02d}/{m:02d}/{y:04d}", st.integers(1, 28), st.integers(1, 12), st.integers(1900, 2030)),
    st.sampled_from(["", " ", "2023-2-8", "20230208", None]),
)


@settings(max_examples=20, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(DATE_PIECES, min_size=1, max_size=30))
def test_date_rule_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_date_text("v")).collect()]
    assert got == [python_date(v) for v in values]


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    raw = read_tables(spark, sf_small)
    one = {name: df.coalesce(1) for name, df in raw.items()}
    many = {name: df.repartition(7) for name, df in raw.items()}
    for make in (reports.avg_rent_by_region, reports.monthly_change_by_city):
        a = make(Layers(one).fact_lease, Layers(one).dim_location).collect()
        b = make(Layers(many).fact_lease, Layers(many).dim_location).collect()
        assert rows_differ(a, b) is None


def test_reports_reconcile(spark, sf_small):
    layers = Layers(read_tables(spark, sf_small))
    total = reports.total_revenue(layers.fact_lease).first()
    months = reports.revenue_by_month(layers.fact_lease).collect()
    assert sum(r.revenue for r in months) == total.revenue
    assert sum(r.lease_count for r in months) == total.lease_count
    by_city = reports.leases_by_city(layers.fact_lease, layers.dim_location).collect()
    labels = reports.leases_by_city_label(layers.fact_lease, layers.dim_location).collect()
    assert sum(r.lease_count for r in by_city) == sum(r.lease_count for r in labels) <= total.lease_count
    occupancy = q.occupancy_overall(spark, sf_small).first()
    assert 0 <= occupancy.occupancy_pct <= 100 and occupancy.leased <= occupancy.registered
    reasons = {r.reason: r.lease_count for r in q.orphan_leases_by_reason(spark, sf_small).collect()}
    assert reasons["geo"] == sum(r.lease_count for r in by_city)
    assert reasons["geo"] + reasons.get("location_missing", 0) + reasons.get("location_outside_dimension", 0) == total.lease_count


ROWS = st.lists(
    st.tuples(
        st.integers(1, 6),
        st.sampled_from([None, "A", "B", "b", ""]),
        st.sampled_from([None, "t1", "t2", "t3"]),
        st.sampled_from([None, "x", "y"]),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS)
def test_dedup_by_key_matches_python(spark, rows):
    from leaselake.operators.cleaning import dedup_by_key

    df = spark.createDataFrame(rows, "person_id long, person_name string, tax_id string, phone string")
    got = sorted((tuple(r) for r in dedup_by_key(df, ["tax_id"], ["person_id"]).collect()), key=lambda r: r[2])

    def order(row):
        person_id, name, _tax, phone = row
        return (person_id, name is not None, name or "", phone is not None, phone or "")

    best = {}
    for row in rows:
        if row[2] is not None and (row[2] not in best or order(row) < order(best[row[2]])):
            best[row[2]] = row
    assert got == sorted(best.values(), key=lambda r: r[2])


@settings(max_examples=15, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.one_of(st.none(), st.integers(-3, 6)), min_size=1, max_size=40),
    st.dictionaries(st.integers(-3, 6), st.text("ab", min_size=1, max_size=3), max_size=8),
)
def test_left_lookup_matches_dict(spark, keys, table):
    from leaselake.operators.joins import enrich

    left = spark.createDataFrame(list(enumerate(keys)), "row long, k long")
    right = spark.createDataFrame(sorted(table.items()) or [(99, "z")], "key long, value string")
    if not table:
        right = right.where("key < 0 AND key > 0")
    got = {r.row: r.value for r in enrich(left, right, "k", "key", ["value"]).collect()}
    assert got == {i: (None if k is None else table.get(k)) for i, k in enumerate(keys)}
