"""Row-level cleaning operators: contract casts, filters and deduplication.

Each operator is a function ``DataFrame -> DataFrame`` built from one
``select`` or ``where`` (so Catalyst can push filters to the scan and
collapse projections) or one aggregation (so Spark combines map-side before
the shuffle, which keeps a hot key from landing whole in one task).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from leaselake.contracts import SOURCE_NAMES, TableSpec, rename_source_columns
from leaselake.functions.dates import parse_date_text, utc_timestamp
from leaselake.functions.text import clean_text, digits_only


def _all(conditions: Iterable[Column]) -> Column | None:
    conditions = list(conditions)
    return reduce(lambda a, b: a & b, conditions) if conditions else None


def require_fields(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any required column; empty strings pass.

    Columns the frame does not have are ignored, so a table without a
    contract passes unchanged.
    """
    cond = _all(F.col(c).isNotNull() for c in required if c in df.columns)
    return df if cond is None else df.where(cond)


def drop_null_typed(df: DataFrame) -> DataFrame:
    """Drop rows with a NULL in any non-string column."""
    typed = [f.name for f in df.schema.fields if not isinstance(f.dataType, StringType)]
    return df.dropna(how="any", subset=typed) if typed else df


def filter_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows whose columns are all ``> 0``; NULL fails (a NULL comparison
    is not true), and the plain comparison is pushed down to the scan."""
    cond = _all(F.col(c) > 0 for c in columns)
    return df if cond is None else df.where(cond)


def filter_postal_code(df: DataFrame, column: str = "postal_code", digits: int = 8) -> DataFrame:
    """Reduce the code to its digits and keep rows with exactly ``digits`` of them."""
    return df.withColumn(column, digits_only(column)).where(F.length(column) == digits)


def clean_text_columns(df: DataFrame, ascii_only: bool = False) -> DataFrame:
    """Apply ``clean_text`` to every string column in one projection."""
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select(
        *[clean_text(c, ascii_only).alias(c) if c in strings else F.col(c) for c in df.columns]
    )


def dedup_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row; NULLs compare equal (hash aggregate with a
    map-side partial step, so repeated copies collapse before the shuffle)."""
    return df.dropDuplicates()


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    drop_null_keys: bool = True,
) -> DataFrame:
    """Keep one row per key: the one that sorts first on ``order_by`` and
    then on the remaining columns, in column order, NULLs first.

    Implemented as ``min(struct(...))`` per key: an aggregate with a partial
    step on the map side, so a key that holds a third of the rows is reduced
    to one row per task before the shuffle instead of being sorted in one
    window partition.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    ordered = list(order_by) + rest
    src = df.where(_all(F.col(k).isNotNull() for k in keys)) if drop_null_keys else df
    best = src.groupBy(*keys).agg(F.min(F.struct(*ordered)).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])


def convert_column(c: Column, source_type, target_type) -> Column:
    """Convert a column from ``source_type`` to ``target_type``; values that
    do not convert become NULL (dates follow ``functions.dates``). Zone-less
    timestamps, typed or text, are read as UTC wall-clock time; text with an
    explicit zone keeps its instant."""
    if source_type == target_type:
        return c
    if isinstance(target_type, DateType):
        if isinstance(source_type, StringType):
            return parse_date_text(c)
        return c.cast("date")
    if isinstance(target_type, TimestampType):
        if isinstance(source_type, TimestampNTZType):
            return utc_timestamp(c)
        if isinstance(source_type, DateType):
            return c.cast("timestamp")
        text = F.trim(c.cast("string"))
        zoned = text.rlike(r"(Z|[+-]\d{2}:?\d{2})$")
        return F.when(zoned, text.try_cast("timestamp")).otherwise(utc_timestamp(text.try_cast("timestamp_ntz")))
    if isinstance(target_type, LongType):
        if isinstance(source_type, IntegralType):
            return c.cast("bigint")
        return F.trim(c.cast("string")).try_cast("bigint")
    if isinstance(target_type, StringType):
        return c.cast("string")
    return c.try_cast(target_type)


def apply_contract(df: DataFrame, spec: TableSpec, keep_extra: bool = False) -> DataFrame:
    """Cast each column to its contract type in one projection.

    Values that do not convert become NULL and their rows stay; integer
    columns already of the right type pass unchanged. Date text follows
    ``functions.dates``. A missing optional column is added as NULL; a
    missing required one raises ``ValueError``. Columns outside the contract
    are dropped unless ``keep_extra`` (``operators.quality.schema_drift``
    reports them). Columns named as in the Portuguese-language source schema
    are renamed first (``contracts.rename_source_columns``).
    """
    if spec.name in SOURCE_NAMES:
        df = rename_source_columns(df, spec)
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for spec_col in spec.columns:
        if spec_col.name in types:
            out.append(
                convert_column(F.col(spec_col.name), types[spec_col.name], spec_col.dtype).alias(spec_col.name)
            )
        elif spec_col.optional:
            out.append(F.lit(None).cast(spec_col.dtype).alias(spec_col.name))
        else:
            raise ValueError(f"{spec.name}: column {spec_col.name!r} is missing")
    if keep_extra:
        out += [F.col(c) for c in df.columns if c not in spec.column_names]
    return df.select(*out)
