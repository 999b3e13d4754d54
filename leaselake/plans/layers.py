"""The whole chain, raw tables to star schema, as lazy DataFrames.

``Layers`` builds each layer from the one below on first use and keeps it,
so one report's plan contains exactly the scans, filters and joins it needs
and Catalyst optimises across layer boundaries (pruning columns no report
reads, pushing filters to the raw scans). Where a silver lookup is
one-to-one on a primary key and its columns are not needed (the fact, the
location dimension), the lean ``*_rows`` frames give the same rows with
fewer joins. The layer jobs in ``plans.jobs`` compute the same tables but
write each layer and read it back.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame

from leaselake.context import RunContext
from leaselake.contracts import CONTRACTS
from leaselake.operators import cleaning
from leaselake.plans import bronze as bronze_plans
from leaselake.plans import silver as silver_plans
from leaselake.plans import star


class Layers:
    """Lazy bronze, silver and gold frames over ``raw`` (table name -> frame)."""

    def __init__(self, raw: Mapping[str, DataFrame], ctx: RunContext | None = None, ascii_only: bool = False):
        self.raw = raw
        self.ctx = ctx or RunContext()
        self.ascii_only = ascii_only
        self._bronze: dict[str, DataFrame] = {}

    def bronze(self, name: str) -> DataFrame:
        if name not in self._bronze:
            self._bronze[name] = bronze_plans.bronze_table(
                self.raw[name], CONTRACTS[name], self.ctx, self.ascii_only
            )
        return self._bronze[name]

    @cached_property
    def silver_state(self) -> DataFrame:
        return silver_plans.silver_passthrough(self.bronze("rent_state"), self.ctx)

    @cached_property
    def silver_city(self) -> DataFrame:
        return silver_plans.silver_passthrough(self.bronze("rent_city"), self.ctx)

    @cached_property
    def silver_category(self) -> DataFrame:
        return silver_plans.silver_passthrough(self.bronze("rent_category"), self.ctx)

    @cached_property
    def silver_log(self) -> DataFrame:
        return silver_plans.silver_passthrough(self.bronze("rent_log"), self.ctx)

    @cached_property
    def silver_person(self) -> DataFrame:
        return silver_plans.silver_person(self.bronze("rent_person"), self.ctx)

    @cached_property
    def silver_location(self) -> DataFrame:
        return silver_plans.silver_location(self.bronze("rent_location"), self.bronze("rent_city"), self.ctx)

    @cached_property
    def silver_property(self) -> DataFrame:
        return silver_plans.silver_property(self.bronze("rent_property"), self.bronze("rent_location"), self.ctx)

    @cached_property
    def silver_property_rows(self) -> DataFrame:
        """Silver property rows without the address lookup (same rows)."""
        return silver_plans.silver_property_rows(self.bronze("rent_property"))

    @cached_property
    def silver_lease(self) -> DataFrame:
        return silver_plans.silver_lease(
            self.bronze("rent_lease"), self.bronze("rent_property"), self.bronze("rent_person"), self.ctx
        )

    @cached_property
    def silver_location_rows(self) -> DataFrame:
        """Silver location rows without the city lookup (same rows)."""
        return cleaning.filter_postal_code(self.bronze("rent_location"))

    @cached_property
    def dim_location(self) -> DataFrame:
        """The location dimension from lean inputs: silver locations without
        their city lookup (one-to-one, unused by the dimension) and bronze
        cities and states (silver reference tables are their distinct rows,
        and bronze rows are distinct already), so no extra join or distinct
        runs."""
        return star.dim_location(self.silver_location_rows, self.bronze("rent_city"), self.bronze("rent_state"))

    @cached_property
    def dim_person(self) -> DataFrame:
        return star.dim_person(self.silver_person)

    @cached_property
    def fact_lease(self) -> DataFrame:
        """The fact from the silver lease *rows*: the silver lookups are
        one-to-one on primary keys, so skipping them gives the same rows
        with two joins fewer."""
        return star.fact_lease(
            silver_plans.silver_lease_rows(self.bronze("rent_lease")), self.silver_property_rows
        )
