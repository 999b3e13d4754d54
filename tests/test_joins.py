"""Lookup joins: NULL keys are spread, never matched; ranks without a
one-partition window over rows."""

from __future__ import annotations
from pyspark.sql import functions as F

from leaselake.operators.joins import enrich, lookup


def test_left_lookup_with_many_null_keys(spark):
    left = spark.range(2000).select(
        F.col("id"), F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.col("id") % 10 - 5).alias("k")
    )
    right = spark.createDataFrame([(k, f"v{k}") for k in range(-5, 5)], "key long, value string")
    out = enrich(left, right, "k", "key", {"value": "value"})
    rows = out.collect()
    assert len(rows) == 2000 and out.columns == ["id", "k", "value"]
    assert all((r.k is None) == (r.value is None) for r in rows)
    assert all(r.value == f"v{r.k}" for r in rows if r.k is not None)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64" in plan


def test_salted_hash_never_matches(spark):
    left = spark.createDataFrame([(1, None)], "id long, k long")
    salted = left.select(F.xxhash64("id", "k").alias("h")).first().h
    right = spark.createDataFrame([(salted, "collision")], "key long, value string")
    assert enrich(left, right, "k", "key", ["value"]).first().value is None


def test_inner_lookup(spark):
    left = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "id long, k long")
    right = spark.createDataFrame([(10, "a"), (20, "b")], "key long, value string")
    assert sorted(r.value for r in lookup(left, right, "k", "key", ["value"]).collect()) == ["a", "b"]
