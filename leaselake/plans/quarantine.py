"""Source rows that the cleaning rules keep out of silver, with the rules they break.

Each table is judged in one scan. The rejected rows are kept whole, as the
source delivered them, in the lake's quarantine layer, so that they can be
corrected at the source and loaded again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaselake.contracts import BIGINT, SOURCE_TABLES, TableSpec, rename_source_columns
from leaselake.functions.text import digits_only
from leaselake.operators.cleaning import convert_column
from leaselake.sources.lake import Lake

QUARANTINE = "quarantine"
#: Columns that silver requires to be above zero, and whether a NULL is
#: 'invalid' there (where the contract requires the column, it is 'missing').
POSITIVE = {"rent_lease": {"amount": False}, "rent_property": {"monthly_rent": True, "purchase_price": True}}
BROKEN = "struct<column_name: string, rule: string>"


def _broken(column: str, rule: str, condition: Column) -> Column:
    return F.when(condition, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))


def broken_rules(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """``raw`` with an array ``broken`` of the rules that each row breaks on
    its own: 'missing' for a NULL in a required column, 'invalid' for an amount
    that is not positive or a postal code without exactly eight digits."""
    types = {f.name: f.dataType for f in raw.schema.fields}
    found = [_broken(c, "missing", F.col(c).isNull()) for c in spec.required]
    for column, with_null in POSITIVE.get(spec.name, {}).items():
        positive = F.coalesce(convert_column(F.col(column), types[column], BIGINT) > 0, F.lit(False))
        found.append(_broken(column, "invalid", ~positive if with_null else ~positive & F.col(column).isNotNull()))
    if spec.name == "rent_location":
        found.append(_broken("postal_code", "invalid", F.length(digits_only("postal_code")) != 8))
    return raw.withColumn("broken", F.array_compact(F.array(*found)) if found else F.array().cast(f"array<{BROKEN}>"))


def repeated_people(judged: DataFrame) -> DataFrame:
    """``judged`` people, where a record that reaches bronze also breaks
    'repeated' if an earlier record has its tax id, by the digits. The first
    record of each tax id is found by an aggregate that combines before its
    shuffle, so a tax id held by many records is no burden."""
    whole, digits = F.size("broken") == 0, digits_only("tax_id")
    first = judged.where(whole).groupBy(digits.alias("__digits")).agg(F.min("person_id").alias("__first"))
    keyed = judged.withColumn("__digits", F.when(whole, digits).otherwise(F.concat(F.lit("-"), F.col("person_id").cast("string"))))
    with_first = keyed.join(first, "__digits", "left")
    repeated = _broken("tax_id", "repeated", F.col("__first") < F.col("person_id"))
    return with_first.withColumn("broken", F.array_compact(F.concat("broken", F.array(repeated)))).select(*judged.columns)


def quarantine_rejected(
    lake: Lake, sources: Mapping[str, DataFrame], tables: Sequence[TableSpec] = SOURCE_TABLES
) -> DataFrame:
    """Write the rejected rows of each table to ``quarantine/<table>``,
    replacing those of the last run, and report ``table_name``, ``record_id``
    (the table's key), ``column_name``, ``rule`` and ``row_count``, the number
    of source rows of that record that break it, repeats included.

    The stored rows have the source's columns unchanged and the rules that
    each breaks in ``broken``. Every row that breaks none reaches silver.
    """
    reports = []
    for spec in tables:
        judged = broken_rules(rename_source_columns(sources[spec.name], spec), spec)
        judged = repeated_people(judged) if spec.name == "rent_person" else judged
        lake.overwrite(judged.where(F.size("broken") > 0), QUARANTINE, spec.name)
        each = lake.read(QUARANTINE, spec.name).select(F.col(spec.key).alias("record_id"), F.explode("broken").alias("broken"))
        counted = each.groupBy("record_id", "broken.column_name", "broken.rule").agg(F.count(F.lit(1)).alias("row_count"))
        reports.append(counted.select(F.lit(spec.name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)
