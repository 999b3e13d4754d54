"""Mixing sources to target weights, as a proportionally fair schedule.

Each source's documents are cut into blocks. With weight ``w``, block ``k``
of a source is released at slot ``k / w`` and due by slot ``(k + 1) / w``;
each slot goes to the released block that is due first. So at every moment
each source has had its share of the slots to within one block.

With whole-number weights the schedule repeats after as many slots as the
weights add up to. One period is planned, and every document finds its slot
from its number within its source, whatever the size of the corpus. All of
it is DataFrame work.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Stands for a null source, which is a source of its own.
NO_SOURCE = "\0"


def source_shares(docs: DataFrame, source: Column, weights: Mapping[str, float] | None, evenness: float, slots: int) -> DataFrame:
    """A row for each source with its whole-number ``share`` of about
    ``slots`` slots, at least 1. Sources without a weight get the smallest;
    without any weights, a source weighs its number of documents to the
    power ``1 - evenness``."""
    sources = docs.groupBy(source.alias("key")).agg(F.count(F.lit(1)).alias("n"))
    if weights:
        given = F.create_map(*[F.lit(x) for name, w in weights.items() for x in (name, float(w))])
        weight = F.coalesce(F.try_element_at(given, F.col("key")), F.lit(0.0))
    else:
        weight = F.pow("n", 1 - evenness)
    every = Window.partitionBy(F.lit(0))  # a row for each source
    share = F.round(F.lit(slots) * weight / F.sum(weight).over(every)).cast("long")
    return sources.select("key", F.greatest(F.lit(1), share).alias("share"))


def plan_period(shares: DataFrame) -> DataFrame:
    """``key``, ``share``, ``period`` (the sum of all shares) and ``turns``:
    the slots of one period that earliest-deadline-first gives each source,
    in order."""
    one = shares.agg(F.array_sort(F.collect_list(F.struct("key", "share"))).alias("all"), F.sum("share").alias("period"))
    period, every = F.col("period"), F.col("all")

    def due_first(slot: Column, used: Column) -> Column:
        """The number of the source whose next block is released and due first."""
        def block(source: Column, i: Column) -> Column:
            done = F.get(used, i)
            release = F.floor(done * period / source.share)
            due = F.ceil((done + 1) * period / source.share)
            return F.when((done < source.share) & (release <= slot), F.struct(due.alias("due"), i.alias("i")))

        return F.array_min(F.transform(every, block)).i

    def step(state: Column, slot: Column) -> Column:
        def give(to: Column) -> Column:
            used = F.transform(state.used, lambda n, i: n + F.when(i == to, 1).otherwise(0))
            return F.struct(used.alias("used"), F.concat(state.plan, F.array(to)).alias("plan"))

        return F.get(F.transform(F.array(due_first(slot, state.used)), give), F.lit(0))

    start = F.struct(
        F.transform(every, lambda s: F.lit(0)).alias("used"), F.array().cast("array<int>").alias("plan")
    )
    planned = one.where("period > 0").withColumn("plan", F.aggregate(F.sequence(F.lit(0).cast("long"), period - 1), start, step, lambda s: s.plan))
    turns = F.filter(F.transform("plan", lambda to, at: F.when(to == F.col("i"), at)), lambda at: at.isNotNull())
    return planned.select("period", "plan", F.posexplode("all").alias("i", "source")).select(
        "source.key", "source.share", "period", turns.alias("turns")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    evenness: float = 0.5,
    block_docs: int = 64,
    slots: int = 1000,
    id_col: str = "doc_id",
    source_col: str = "source",
    into: Sequence[str] = ("slot", "place", "release", "due"),
) -> DataFrame:
    """``docs`` with its ``slot`` in the schedule, its ``place`` in that slot,
    and the slots from and before which its block was to come; sorting by
    slot and place gives the mix.

    No row is dropped or repeated: once a source has no more blocks, its
    slots stay empty and the others keep their proportions. Within a source,
    documents come in a random order fixed by their ids. Null sources are
    one source; null ids and repeated rows are rows like any other. Columns
    named as in ``into`` are replaced.
    """
    docs = docs.drop(*into)
    source = F.coalesce(F.col(source_col).cast("string"), F.lit(NO_SOURCE))
    plan = plan_period(source_shares(docs, source, weights, evenness, slots))
    # A source is numbered in parts, so that one that holds most rows is not one task's.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shuffled = F.xxhash64(F.col(id_col))
    row = F.struct(*[F.col(c) for c in docs.columns])
    keyed = docs.select(row.alias("row"), source.alias("key"), F.pmod(shuffled, F.lit(parts)).alias("part"), shuffled.alias("order"))
    sizes = keyed.groupBy("key", "part").agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("key", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("key", "part").orderBy("order", F.xxhash64("row"))
    numbered = keyed.withColumn("number", F.row_number().over(inside) - 1).join(starts, ["key", "part"])
    number = F.col("before") + F.col("number")
    blocks = numbered.withColumn("number", number).withColumn("block", F.floor(F.col("number") / block_docs))
    # The plan holds about ``slots`` numbers in all, whatever the corpus.
    placed = blocks.join(F.broadcast(plan), "key")
    turn = F.get("turns", F.pmod("block", "share").cast("int"))
    columns = (
        F.floor(F.col("block") / F.col("share")) * F.col("period") + turn,
        F.pmod("number", F.lit(block_docs)),
        F.floor(F.col("block") * F.col("period") / F.col("share")),
        F.ceil((F.col("block") + 1) * F.col("period") / F.col("share")),
    )
    return placed.select("row.*", *[c.cast("long").alias(n) for c, n in zip(columns, into)])


def in_mixed_order(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` sorted into the mix, with their own columns only."""
    names = []
    for name in ("slot", "place", "release", "due"):
        while name in docs.columns:
            name += "_"
        names.append(name)
    return mix_sources(docs, into=names, **settings).orderBy(*names[:2]).select(*docs.columns)
