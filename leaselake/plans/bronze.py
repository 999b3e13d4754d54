"""Landing to bronze: one function per table, all following one rule.

Order of steps, per the table contract:

1. drop rows with a NULL in a required column (on the values as delivered,
   so a malformed date keeps its row and becomes NULL in step 2);
2. convert every column to its contract type;
3. clean every text value (trim spaces, delete punctuation; accents stay
   unless ``ascii_only``);
4. remove exact repeats, judged after conversion and cleaning;
5. stamp the four lineage columns.

Everything is one lazy plan: a scan, one filter, one projection, one
distinct aggregate (map-side combined) and one projection of literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from leaselake.context import RunContext
from leaselake.contracts import TableSpec, rename_source_columns
from leaselake.functions.lineage import add_bronze_lineage
from leaselake.operators import cleaning


def bronze_rows(
    raw: DataFrame,
    spec: TableSpec,
    ascii_only: bool = False,
    drop_null_typed: bool = False,
) -> DataFrame:
    """Steps 1-4: the bronze rows without lineage.

    ``drop_null_typed`` also drops rows with a NULL in any non-text column;
    it is off by default because the contracts allow those NULLs.
    """
    df = cleaning.require_fields(rename_source_columns(raw, spec), spec.required)
    df = cleaning.apply_contract(df, spec)
    if drop_null_typed:
        df = cleaning.drop_null_typed(df)
    df = cleaning.clean_text_columns(df, ascii_only)
    return cleaning.dedup_rows(df)


def bronze_table(
    raw: DataFrame,
    spec: TableSpec,
    ctx: RunContext,
    ascii_only: bool = False,
    drop_null_typed: bool = False,
) -> DataFrame:
    """The bronze table of one landing table, lineage included."""
    return add_bronze_lineage(bronze_rows(raw, spec, ascii_only, drop_null_typed), spec.name, ctx)
