"""Gold star schema: the location and person dimensions and the lease fact.

Keys are natural ids; no history is kept. The fact keeps the lease's own
location (not its property's), so reports that join geography use the
location named on the contract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from leaselake.operators.joins import lookup

DIM_LOCATION_COLUMNS = ["location_id", "postal_code", "city_name", "state_name", "state_code"]
DIM_PERSON_COLUMNS = ["person_id", "person_name", "tax_id", "birth_date"]
FACT_LEASE_COLUMNS = [
    "lease_id",
    "property_id",
    "tenant_id",
    "amount",
    "term_date",
    "broker_id",
    "location_id",
    "monthly_rent",
]


def dim_location(silver_location: DataFrame, silver_city: DataFrame, silver_state: DataFrame) -> DataFrame:
    """Each silver location whose city and that city's state exist in
    silver, flattened to ``(location_id, postal_code, city_name,
    state_name, state_code)``. City and state are fixed-size reference
    tables that the planner broadcasts from its size estimate."""
    locations = silver_location.select("location_id", "postal_code", "city_id")
    with_city = lookup(locations, silver_city, "city_id", "city_id", ["city_name", "state_id"])
    with_state = lookup(with_city, silver_state, "state_id", "state_id", ["state_name", "state_code"])
    return with_state.select(*DIM_LOCATION_COLUMNS)


def dim_person(silver_person: DataFrame) -> DataFrame:
    """``(person_id, person_name, tax_id, birth_date)`` of every silver person."""
    return silver_person.select(*DIM_PERSON_COLUMNS)


def fact_lease(silver_lease: DataFrame, silver_property: DataFrame) -> DataFrame:
    """Silver leases whose property passed silver cleaning, with that
    property's listed monthly rent. Repeated lease ids (corrections) stay.

    ``silver_lease`` may be the full silver table or just its rows
    (``silver.silver_lease_rows``): its lookups are one-to-one on primary
    keys, so they never change which leases exist.
    """
    leases = silver_lease.select(*[c for c in FACT_LEASE_COLUMNS if c != "monthly_rent"])
    return lookup(leases, silver_property, "property_id", "property_id", ["monthly_rent"]).select(
        *FACT_LEASE_COLUMNS
    )
