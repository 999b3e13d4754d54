"""Data-quality audits re-expressed as Spark jobs.

The source database declares primary keys, foreign keys, column lengths and
NOT NULL columns. Here each constraint becomes a query that finds the rows
breaking it: an aggregate for keys and column statistics, an anti-join for
foreign keys. Each table is scanned once per audit and every aggregate has a
map-side partial step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from leaselake.contracts import TableSpec
from leaselake.operators.cleaning import convert_column


def _union(frames: Sequence[DataFrame], schema: StructType, spark: SparkSession) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), frames)


PRIMARY_KEY_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("key_value", LongType()),
        StructField("row_count", LongType()),
    ]
)


def audit_primary_key(tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]) -> DataFrame:
    """Key values that are NULL or occur on two or more rows, per table:
    ``(table_name, key_value, row_count)``. Exact repeats count each time."""
    frames = []
    for spec in specs:
        df = tables[spec.name]
        counts = df.groupBy(F.col(spec.key).cast("bigint").alias("key_value")).agg(
            F.count(F.lit(1)).alias("row_count")
        )
        frames.append(
            counts.where(F.col("key_value").isNull() | (F.col("row_count") > 1)).select(
                F.lit(spec.name).alias("table_name"), "key_value", "row_count"
            )
        )
    spark = next(iter(tables.values())).sparkSession
    return _union(frames, PRIMARY_KEY_SCHEMA, spark)


FOREIGN_KEY_SCHEMA = StructType(
    [
        StructField("relation", StringType()),
        StructField("child_key", LongType()),
        StructField("fk_value", LongType()),
    ]
)


def audit_foreign_key(tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]) -> DataFrame:
    """Child rows whose non-NULL foreign key names no parent row:
    one row per distinct ``(relation, child_key, fk_value)``, where relation
    is ``'child_table.column'``. A NULL foreign key is not a violation.

    Each relation is one anti-join that keeps only the parent's keys in
    memory: child rows stream past them without being sorted, so a task's
    memory follows the number of parent keys it holds, however many child
    rows there are and however often one of them names the same parent."""
    frames = []
    for spec in specs:
        child = tables[spec.name]
        for fk in spec.foreign_keys:
            parent = tables[fk.parent_table].select(F.col(fk.parent_column).cast("bigint").alias("__pk"))
            pairs = child.where(F.col(fk.column).isNotNull()).select(
                F.col(spec.key).cast("bigint").alias("child_key"),
                F.col(fk.column).cast("bigint").alias("fk_value"),
            )
            known = parent.hint("shuffle_hash")
            orphans = pairs.join(known, pairs["fk_value"] == known["__pk"], "left_anti").distinct()
            frames.append(
                orphans.select(F.lit(f"{spec.name}.{fk.column}").alias("relation"), "child_key", "fk_value")
            )
    spark = next(iter(tables.values())).sparkSession
    return _union(frames, FOREIGN_KEY_SCHEMA, spark)


COLUMN_AUDIT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("declared_length", IntegerType()),
        StructField("required", BooleanType()),
        StructField("over_length", LongType()),
        StructField("null_count", LongType()),
    ]
)


def audit_columns(tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]) -> DataFrame:
    """Per column of each table: declared length, whether it is required,
    how many values exceed the length (in characters) and how many are NULL.

    One aggregate per table computes every column's counts in a single scan;
    ``inline`` then turns the one-row result into one row per column.
    """
    frames = []
    for spec in specs:
        df = tables[spec.name]
        known = {c.name: c for c in spec.columns}
        aggs, rows = [], []
        for i, name in enumerate(df.columns):
            c = known.get(name)
            length = c.length if c else None
            required = bool(c.required) if c else False
            over = (
                F.count_if(F.length(F.col(name).cast("string")) > length)
                if length is not None
                else F.lit(0).cast("bigint")
            )
            aggs += [over.alias(f"o{i}"), F.count_if(F.col(name).isNull()).alias(f"n{i}")]
            rows.append(
                F.struct(
                    F.lit(spec.name).alias("table_name"),
                    F.lit(name).alias("column_name"),
                    F.lit(length).cast("int").alias("declared_length"),
                    F.lit(required).alias("required"),
                    F.col(f"o{i}").cast("bigint").alias("over_length"),
                    F.col(f"n{i}").cast("bigint").alias("null_count"),
                )
            )
        frames.append(df.agg(*aggs).select(F.inline(F.array(*rows))))
    spark = next(iter(tables.values())).sparkSession
    return _union(frames, COLUMN_AUDIT_SCHEMA, spark)


DRIFT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("issue", StringType()),
        StructField("found_type", StringType()),
        StructField("expected_type", StringType()),
        StructField("bad_values", LongType()),
    ]
)


def _same_type(found: DataType, expected: DataType) -> bool:
    """Types match; a zone-less timestamp counts as the contract's timestamp,
    since source timestamps carry no zone and are read as UTC."""
    if isinstance(found, TimestampNTZType) and isinstance(expected, TimestampType):
        return True
    return found == expected


def schema_drift(tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]) -> DataFrame:
    """Differences between each table and its contract.

    One row per difference: ``missing`` (a contract column, not optional,
    is absent), ``extra`` (a column outside the contract) or ``type`` (the
    types differ; a zone-less timestamp matches ``timestamp``). For ``type`` rows, ``bad_values`` counts non-NULL values
    that do not convert to the contract type, by the same rules as
    ``apply_contract``; all type rows of a table share one scan.
    """
    spark = next(iter(tables.values())).sparkSession
    static_rows, frames = [], []
    for spec in specs:
        df = tables[spec.name]
        found = {f.name: f.dataType for f in df.schema.fields}
        expected = {c.name: c for c in spec.columns}
        for name, c in expected.items():
            if name not in found and not c.optional:
                static_rows.append((spec.name, name, "missing", None, c.dtype.simpleString(), None))
        for name, t in found.items():
            if name not in expected:
                static_rows.append((spec.name, name, "extra", t.simpleString(), None, None))
        typed = [(n, found[n], expected[n].dtype) for n in expected if n in found and not _same_type(found[n], expected[n].dtype)]
        if typed:
            aggs, rows = [], []
            for i, (name, src, dst) in enumerate(typed):
                converted = convert_column(F.col(name), src, dst)
                aggs.append(F.count_if(F.col(name).isNotNull() & converted.isNull()).alias(f"b{i}"))
                rows.append(
                    F.struct(
                        F.lit(spec.name).alias("table_name"),
                        F.lit(name).alias("column_name"),
                        F.lit("type").alias("issue"),
                        F.lit(src.simpleString()).alias("found_type"),
                        F.lit(dst.simpleString()).alias("expected_type"),
                        F.col(f"b{i}").cast("bigint").alias("bad_values"),
                    )
                )
            frames.append(df.agg(*aggs).select(F.inline(F.array(*rows))))
    if static_rows:
        frames.append(spark.createDataFrame(static_rows, DRIFT_SCHEMA))
    return _union(frames, DRIFT_SCHEMA, spark)
