"""Column functions and row operators on small rows, odd ones included.
Names, tax ids and phones below are made up for the tests."""

from __future__ import annotations

import datetime as dt

from rental_rows import frame

from leaselake.contracts import LEASE, PERSON, PROPERTY
from leaselake.functions.dates import months_to, parse_date_text, validate_date_text
from leaselake.functions.text import clean_text, digits_only, normalize_name
from leaselake.operators import cleaning


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(df["v"])).collect()]


def test_clean_text_ascii_and_unicode(spark):
    values = ["João", " Ana ã!", "12.345-678", "S/N", "a\tb\nc", "O'Neil", "Jósé", None, "  "]
    assert one_col(spark, values, lambda c: clean_text(c, ascii_only=True)) == [
        "Joo",
        "Ana ",
        "12345-678",
        "SN",
        "a\tb\nc",
        "ONeil",
        "Jose",
        None,
        "",
    ]
    assert one_col(spark, values, lambda c: clean_text(c)) == [
        "João",
        "Ana ã",
        "12345-678",
        "SN",
        "a\tb\nc",
        "ONeil",
        "Jósé",
        None,
        "",
    ]


def test_digits_and_names(spark):
    assert one_col(spark, ["+55 (01) 94903-7043", "000.123.456-78", "abc", None], digits_only) == [
        "5501949037043",
        "00012345678",
        "",
        None,
    ]
    names = ["  maria da silva ", "JOÃO", "josé", None]
    once = one_col(spark, names, normalize_name)
    assert once == ["MARIA DA SILVA", "JOÃO", "JOSÉ", None]
    assert one_col(spark, once, normalize_name) == once


def test_date_text_rules(spark):
    values = [
        "2023-02-28",
        " 2023-02-28 ",
        "2023-02-28 00:00:00",
        "2023-02-28 13:45",
        "2024-02-29",
        "2023-02-30",
        "28/02/2023",
        "",
        "2023-2-8",
        "2023-02-28 25:00:00",
        "2023-02-28T10:00:00",
        None,
    ]
    day = dt.date(2023, 2, 28)
    assert one_col(spark, values, parse_date_text) == [day, day, day, day, dt.date(2024, 2, 29)] + [None] * 7
    kept = one_col(spark, values, validate_date_text)
    assert kept[:5] == values[:5] and kept[5:] == [None] * 7


def test_months_to(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 31),), (dt.date(2024, 1, 15),), (dt.date(2024, 3, 31),), (dt.date(2024, 2, 29),)], "d date"
    )
    got = [round(r[0], 4) for r in df.select(months_to("d", dt.date(2024, 2, 29))).collect()]
    assert got == [-1.0, round(-1 - 14 / 31, 4), 1.0, 0.0]


def test_required_fields_keep_empty_text(spark):
    rows = [
        (1, "A", "1", "", "x", "1", "M"),
        (2, None, "2", "2000-01-01", "x", "1", "M"),
        (3, "C", "3", None, "x", "1", "F"),
        (4, "D", "4", "2000-01-01", "", "", ""),
    ]
    kept = cleaning.require_fields(frame(spark, "rent_person", rows), PERSON.required)
    assert sorted(r.person_id for r in kept.collect()) == [1, 4]


def test_filter_positive_and_null_typed(spark):
    rows = [(1, 1, 1, 100, 10, 5), (2, 1, 1, 0, 10, 5), (3, 1, 1, 100, None, 5), (4, 1, None, 100, -1, None)]
    props = frame(spark, "rent_property", rows)
    assert [r.property_id for r in cleaning.filter_positive(props, ["monthly_rent", "purchase_price"]).collect()] == [1]
    assert sorted(r.property_id for r in cleaning.drop_null_typed(props).collect()) == [1, 2]


def test_postal_code_filter_keeps_leading_zeros(spark):
    rows = [
        (1, "01310-100", "1", None, None, 1, 1),
        (2, "1234", "1", None, None, 1, 1),
        (3, " 12.345-678 ", "1", None, None, 1, 1),
        (4, "123456789", "1", None, None, 1, 1),
        (5, None, "1", None, None, 1, 1),
        (6, "12345_678", "1", None, None, 1, 1),
    ]
    got = cleaning.filter_postal_code(frame(spark, "rent_location", rows)).collect()
    assert {(r.location_id, r.postal_code) for r in got} == {(1, "01310100"), (3, "12345678"), (6, "12345678")}


def test_dedup_by_key_lowest_id_then_columns(spark):
    rows = [
        (7, "B", "x", None, None, None, None),
        (5, "Z", "x", None, None, None, None),
        (5, "A", "x", None, None, None, None),
        (5, None, "x", None, None, None, None),
        (9, "C", "y", None, None, None, None),
        (1, "N", None, None, None, None, None),
    ]
    got = cleaning.dedup_by_key(frame(spark, "rent_person", rows), ["tax_id"], ["person_id"]).collect()
    assert {(r.tax_id, r.person_id, r.person_name) for r in got} == {("x", 5, None), ("y", 9, "C")}


def test_dedup_rows_keeps_corrections(spark):
    rows = [(1, 1, 100, "2024-01-01", 1, 1, 1), (1, 1, 100, "2024-01-01", 1, 1, 1), (1, 1, 150, "2024-01-01", 1, 1, 1)]
    rows += [(2, None, None, None, None, None, None)] * 2
    got = cleaning.dedup_rows(frame(spark, "rent_lease", rows)).collect()
    assert sorted((r.lease_id, r.amount) for r in got if r.lease_id == 1) == [(1, 100), (1, 150)]
    assert len(got) == 3


def test_apply_contract_casts_and_keeps_rows(spark):
    text = spark.createDataFrame(
        [("1", " 2 ", "abc", "2023-02-30", "4", "5", "6"), ("2", "3", "1000", "2024-01-01 00:00:00", None, "", "7")],
        "lease_id string, tenant_id string, amount string, term_date string, location_id string, "
        "broker_id string, property_id string",
    )
    got = cleaning.apply_contract(text, LEASE).collect()
    assert [tuple(r) for r in got] == [
        (1, 2, None, None, 4, 5, 6),
        (2, 3, 1000, dt.date(2024, 1, 1), None, None, 7),
    ]
    no_area = frame(spark, "rent_property", [(1, 1, 1, 1, 1, 1)]).drop("area_m2")
    assert cleaning.apply_contract(no_area, PROPERTY).columns[-1] == "area_m2"


def test_source_schema_names_load_unchanged(spark):
    from leaselake.contracts import contract_for_source_table
    from leaselake.plans.bronze import bronze_rows

    exported = spark.createDataFrame(
        [("7", "8", "1200", "2024-05-01", "9", "10", "11")],
        "idlocacao string, inquilino string, valor_contrato string, vigencia string, localizacao string, "
        "corretor string, imovel string",
    )
    spec = contract_for_source_table("locacao")
    assert spec is LEASE
    got = bronze_rows(exported, spec).collect()
    assert [tuple(r) for r in got] == [(7, 8, 1200, dt.date(2024, 5, 1), 9, 10, 11)]


def test_zone_less_timestamps_read_as_utc(spark):
    from leaselake.contracts import CATEGORY

    wall = dt.datetime(2024, 3, 10, 23, 30, 15, 250000)
    raw = frame(spark, "rent_category", [(1, "alugado", "x", wall, None)])
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        typed = cleaning.apply_contract(raw, CATEGORY)
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert typed.select("created_at").first()[0] == wall
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_timestamp_text_read_as_utc_unless_zoned(spark):
    from leaselake.contracts import LOG

    text = spark.createDataFrame(
        [("1", "t", "d", "2024-01-01 10:00:00.5"), ("2", "t", "d", "2024-01-01T10:00:00+03:00"), ("3", "t", "d", "x")],
        "log_id string, title string, description string, logged_at string",
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        typed = cleaning.apply_contract(text, LOG)
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        got = [r.logged_at for r in typed.orderBy("log_id").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [dt.datetime(2024, 1, 1, 10, 0, 0, 500000), dt.datetime(2024, 1, 1, 7, 0), None]
