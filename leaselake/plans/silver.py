"""Bronze to silver: per-entity cleaning and lookups.

Each silver table reads bronze inputs only, so the four entity jobs are
independent of each other and can run in any order or in parallel. Lookups
bring named columns over a primary key (``operators.joins.enrich``), so a
silver table never holds two columns of one name, and the left table's
lineage is the one kept.

Scale notes:

* person: one row per tax id is an aggregate (``min`` of a struct) with a
  map-side partial step, so a tax id shared by many rows does not gather
  its rows in one task;
* location: the city lookup is a reference table of fixed size; the planner
  broadcasts it from its size estimate, so the big side is not shuffled;
* property and lease: lookups on entity tables that grow with the data are
  shuffle joins, turned into broadcasts by adaptive execution only when the
  real size allows, with skewed partitions (a hot property, or the NULL
  key) split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselake.context import RunContext
from leaselake.functions.lineage import add_silver_lineage
from leaselake.functions.text import digits_only, normalize_name
from leaselake.operators import cleaning
from leaselake.operators.joins import enrich

PROPERTY_LOOKUP = {
    "location_id": "property_location_id",
    "owner_id": "owner_id",
    "purchase_price": "purchase_price",
    "monthly_rent": "monthly_rent",
    "area_m2": "area_m2",
}
TENANT_LOOKUP = {
    "person_name": "tenant_name",
    "tax_id": "tenant_tax_id",
    "birth_date": "tenant_birth_date",
    "address": "tenant_address",
    "phone": "tenant_phone",
    "sex": "tenant_sex",
}
LOCATION_LOOKUP = ["postal_code", "street_number", "unit_type", "landmark", "city_id", "category_id"]


def silver_person(bronze_person: DataFrame, ctx: RunContext) -> DataFrame:
    """Digits-only tax id and phone, upper-cased trimmed name; rows without
    a tax id dropped; one row per cleaned tax id (lowest person_id, ties
    broken on the other columns, NULLs first)."""
    cleaned = bronze_person.withColumns(
        {
            "tax_id": digits_only("tax_id"),
            "phone": digits_only("phone"),
            "person_name": normalize_name("person_name"),
        }
    ).where(F.col("tax_id").isNotNull())
    one_per_tax_id = cleaning.dedup_by_key(cleaned, ["tax_id"], ["person_id"])
    return add_silver_lineage(one_per_tax_id, ctx)


def silver_location(bronze_location: DataFrame, bronze_city: DataFrame, ctx: RunContext) -> DataFrame:
    """Locations with an 8-digit postal code (digits only), plus the city's
    name and state id; locations with no such city keep NULLs."""
    valid = cleaning.filter_postal_code(bronze_location)
    with_city = enrich(valid, bronze_city, "city_id", "city_id", ["city_name", "state_id"])
    return add_silver_lineage(with_city, ctx)


def silver_property_rows(bronze_property: DataFrame) -> DataFrame:
    """Properties with positive rent and purchase price (NULL fails)."""
    return cleaning.filter_positive(bronze_property, ["monthly_rent", "purchase_price"])


def silver_property(bronze_property: DataFrame, bronze_location: DataFrame, ctx: RunContext) -> DataFrame:
    """``silver_property_rows`` plus the bronze location's address fields."""
    rows = silver_property_rows(bronze_property)
    with_location = enrich(rows, bronze_location, "location_id", "location_id", LOCATION_LOOKUP)
    return add_silver_lineage(with_location, ctx)


def silver_lease_rows(bronze_lease: DataFrame) -> DataFrame:
    """Leases with a positive amount (NULL fails); invalid dates are
    already NULL from bronze."""
    return cleaning.filter_positive(bronze_lease, ["amount"])


def silver_lease(
    bronze_lease: DataFrame,
    bronze_property: DataFrame,
    bronze_person: DataFrame,
    ctx: RunContext,
) -> DataFrame:
    """``silver_lease_rows`` plus property and tenant attributes. Leases
    whose property or tenant is unknown keep NULLs; a lease keeps its own
    location_id (the property's is ``property_location_id``)."""
    rows = silver_lease_rows(bronze_lease)
    with_property = enrich(rows, bronze_property, "property_id", "property_id", PROPERTY_LOOKUP)
    with_tenant = enrich(with_property, bronze_person, "tenant_id", "person_id", TENANT_LOOKUP)
    return add_silver_lineage(with_tenant, ctx)


def silver_passthrough(bronze: DataFrame, ctx: RunContext) -> DataFrame:
    """Reference tables and the log: exact repeats removed, lineage added."""
    return add_silver_lineage(cleaning.dedup_rows(bronze), ctx)
