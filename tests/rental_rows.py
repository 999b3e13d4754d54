"""Small raw rental tables built in tests, in the source layout (dates as
text, timestamps without zone). All names, ids, tax ids and phones are made
up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMAS = {
    "rent_state": "state_id bigint, state_name string, state_code string",
    "rent_city": "city_id bigint, city_name string, state_id bigint",
    "rent_category": "category_id bigint, category_name string, description string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz",
    "rent_person": "person_id bigint, person_name string, tax_id string, birth_date string, "
    "address string, phone string, sex string",
    "rent_location": "location_id bigint, postal_code string, street_number string, unit_type string, "
    "landmark string, city_id bigint, category_id bigint",
    "rent_property": "property_id bigint, location_id bigint, owner_id bigint, purchase_price bigint, "
    "monthly_rent bigint, area_m2 bigint",
    "rent_lease": "lease_id bigint, tenant_id bigint, amount bigint, term_date string, location_id bigint, "
    "broker_id bigint, property_id bigint",
    "rent_log": "log_id bigint, title string, description string, logged_at timestamp_ntz",
}


def frame(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])


def worked_example(spark: SparkSession) -> dict[str, DataFrame]:
    """Two states, three cities (two share a name), four locations (one
    with a short postal code), six properties (one with price 0), four
    people (two share a tax id written differently) and eight leases (one
    with amount 0, one on the dropped property)."""
    t = dt.datetime(2024, 1, 1)
    person = [
        (1, " ana ", "111.111.111-11", "1990-01-01", "Rua A, 1", "+55 (11) 90000-0001", "F"),
        (2, "Bia", "222.222.222-22", "1991-02-02", "Rua B, 2", "(11) 90000-0002", "F"),
        (3, "Ana B", "11111111111", "1992-03-03", "Rua C, 3", "11900000003", "F"),
        (4, "Caio", "333.333.333-33", "1993-04-04", "Rua D, 4", "11 90000 0004", "M"),
    ]
    return {
        "rent_state": frame(spark, "rent_state", [(1, "São Paulo", "SP"), (2, "Acre", "AC")]),
        "rent_city": frame(spark, "rent_city", [(10, "Santos", 1), (11, "Barros", 1), (12, "Barros", 2)]),
        "rent_category": frame(spark, "rent_category", [(1, "alugado", "Imóvel com contrato", t, t)]),
        "rent_location": frame(
            spark,
            "rent_location",
            [
                (100, "11010-000", "10", "Casa", None, 10, 1),
                (101, "01310100", "20", "Apto", None, 11, 1),
                (102, "69900-000", "30", "Casa", None, 12, 1),
                (103, "1234", "40", "Casa", None, 10, 1),
            ],
        ),
        "rent_property": frame(
            spark,
            "rent_property",
            [
                (1, 100, 2, 200000, 1000, 50),
                (2, 101, 2, 300000, 2000, 100),
                (3, 102, 2, 100000, 1000, 25),
                (4, 103, 2, 150000, 1000, 50),
                (5, 100, 2, 0, 900, 40),
                (6, 101, 2, 250000, 3000, 80),
            ],
        ),
        "rent_person": frame(spark, "rent_person", person),
        "rent_lease": frame(
            spark,
            "rent_lease",
            [
                (1, 4, 1000, "2024-01-31", 100, 1, 1),
                (2, 4, 3000, "2024-01-15", 100, 2, 1),
                (3, 4, 2500, "2024-03-31", 100, 1, 1),
                (4, 4, 2000, "2024-02-29", 101, 2, 2),
                (5, 1, 1000, "2024-02-10", 102, 3, 3),
                (6, 1, 1500, "2024-03-10", 103, 4, 4),
                (7, 1, 900, "2024-03-01", 100, 1, 5),
                (8, 1, 0, "2024-03-01", 100, 1, 1),
            ],
        ),
        "rent_log": frame(spark, "rent_log", [(1, "carga", "ok", t)]),
    }
