"""What changed between two states of a table without a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(before: DataFrame, now: DataFrame) -> DataFrame:
    """Rows that only one of two states has: ``change`` is 'added' or
    'removed', the other columns are those of ``now``.

    Nulls compare equal. Repeated rows count, so a row held three times
    before and once now is removed twice. Both states are summed up per row in
    one aggregate, with copies combined before the shuffle; a row that was
    neither added nor removed never leaves it.
    """
    columns = now.columns
    sign, each = "__sign", "__each"
    states = before.select(*columns).withColumn(sign, F.lit(-1)).unionByName(now.withColumn(sign, F.lit(1)))
    left = states.groupBy(*columns).agg(F.sum(sign).alias(sign)).where(F.col(sign) != 0)
    copies = F.explode(F.array_repeat(F.lit(0), F.abs(sign).cast("int"))).alias(each)
    change = F.when(F.col(sign) > 0, "added").otherwise("removed").alias("change")
    return left.select(change, *columns, copies).drop(each)
