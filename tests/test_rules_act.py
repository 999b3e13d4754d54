"""Every cleaning rule changes or drops at least one row of the dirty source
tables, so a rule that silently did nothing could not pass the other tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from leaselake import entrypoints as q
from leaselake.plans.layers import Layers
from leaselake.sources.tables import read_table, read_tables


def count(df) -> int:
    return df.count()


def test_row_rules_drop_rows(spark, sf_small):
    people = read_table(spark, sf_small, "rent_person")
    props = read_table(spark, sf_small, "rent_property")
    leases = read_table(spark, sf_small, "rent_lease")
    locations = read_table(spark, sf_small, "rent_location")
    assert count(q.require_fields(spark, sf_small)) < count(people)
    assert count(q.filter_positive(spark, sf_small)) < count(props)
    assert count(q.drop_null_typed(spark, sf_small)) < count(props)
    assert count(q.filter_postal_code(spark, sf_small)) < count(locations)
    assert count(q.dedup_rows(spark, sf_small)) < count(leases)
    assert count(q.dedup_by_key(spark, sf_small)) < count(people.where(F.col("tax_id").isNotNull()))


def test_value_rules_change_values(spark, sf_small):
    people = read_table(spark, sf_small, "rent_person").withColumnRenamed("person_name", "raw_name")
    for fn, column in [
        (q.clean_text_unicode, "person_name"),
        (q.clean_text_ascii, "person_name"),
        (q.normalize_name_query, "person_name"),
    ]:
        changed = fn(spark, sf_small).select("person_id", F.col(column).alias("clean")).join(
            people.select("person_id", "raw_name"), "person_id"
        )
        assert changed.where(~F.col("clean").eqNullSafe(F.col("raw_name"))).limit(1).count() == 1
    raw = read_table(spark, sf_small, "rent_person")
    assert q.clean_tax_id(spark, sf_small).join(raw.select("person_id", F.col("tax_id").alias("t")), "person_id").where(
        F.col("tax_id") != F.col("t")
    ).limit(1).count() == 1
    dates = q.validate_date(spark, sf_small)
    raw_dates = read_table(spark, sf_small, "rent_lease").where(F.col("term_date").isNotNull()).count()
    assert dates.where(F.col("term_date").isNotNull()).count() < raw_dates


def test_silver_merges_formatting_variants_of_one_tax_id(spark, sf_small):
    layers = Layers(read_tables(spark, sf_small))
    bronze = layers.bronze("rent_person")
    distinct_raw_tax_ids = bronze.select("tax_id").distinct().count()
    assert layers.silver_person.count() < distinct_raw_tax_ids
    assert layers.silver_person.where(F.col("tax_id").rlike("[^0-9]")).count() == 0


def test_geo_reports_leave_out_unlocated_leases(spark, sf_small):
    layers = Layers(read_tables(spark, sf_small))
    fact_rows = layers.fact_lease.count()
    geo_rows = layers.fact_lease.join(layers.dim_location, "location_id").count()
    assert 0 < geo_rows < fact_rows
