"""Lookup joins that bring named columns from one table to another.

Both helpers join a foreign key to a primary key and bring over only the
columns asked for, renamed, so the result never holds two columns of one
name and the right-hand scan reads only what it needs.

NULL keys never match, but in a shuffle join they all hash to one
partition; if a third of the rows had a NULL key, one task would receive
them all. Left lookups therefore join on the key *or*, when it is NULL, a
hash of the row (spreading those rows over every partition), with
``key IS NOT NULL`` as part of the join condition so a salted row can never
match.

Nothing is broadcast by hand: Spark decides from its own size estimates, and adaptive execution revises the choice with the real
shuffle sizes and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(right: DataFrame, right_key: str, columns: Mapping[str, str] | Sequence[str]):
    mapping = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    tmp_key = f"__key_{right_key}"
    cols = [F.col(right_key).alias(tmp_key)] + [F.col(src).alias(dst) for src, dst in mapping.items()]
    return right.select(*cols), tmp_key


def enrich(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    columns: Mapping[str, str] | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``left.left_key == right.right_key`` and add ``columns`` of the
    right side (a list, or a mapping ``right name -> output name``).

    ``how="left"`` keeps every left row (NULLs when nothing matches);
    ``how="inner"`` keeps matched rows only. The right key should be unique,
    as a primary key is; each left row then appears at most once.
    """
    picked, tmp_key = _pick(right, right_key, columns)
    if how != "left":
        return left.join(picked, left[left_key] == picked[tmp_key], how).drop(tmp_key)
    salted = "__salted_" + left_key
    key_type = left.schema[left_key].dataType
    spread = F.coalesce(F.col(left_key), F.xxhash64(*[F.col(c) for c in left.columns]).cast(key_type))
    keyed = left.withColumn(salted, spread)
    cond = (keyed[salted] == picked[tmp_key]) & keyed[left_key].isNotNull()
    return keyed.join(picked, cond, "left").drop(tmp_key, salted)


def lookup(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    columns: Mapping[str, str] | Sequence[str],
) -> DataFrame:
    """Inner ``enrich``: rows without a match drop out."""
    return enrich(left, right, left_key, right_key, columns, "inner")
