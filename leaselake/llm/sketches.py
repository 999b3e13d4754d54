"""Near duplicates from SetSketch registers.

A document's set of three-word shingles is reduced to registers: each keeps
the minimum of one hash over all shingles, as the whole number of its step on
an exponential scale. Registers of parts of a set merge to those of the whole,
and registers of similar sets are mostly equal. From the numbers of registers
in which one set's is larger, smaller or equal, and the known sizes, follows
the most likely similarity of two sets.

Registers are banded: documents that agree on all registers of some band meet
in a bucket. Two documents as similar as wanted do so with a chance of over
1 - 1e-7. Only sets that seem similar enough are compared in full:

1. equal sets are one node;
2. in small buckets every two nodes are tried, in larger ones each node and the
   most central one, which most groups of copies have as their original;
3. large buckets that still hold several groups are searched in blocks of
   bounded size, without listing pairs, so that no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselake.llm.texts import SPACED, groups, hashed_words, map_arrow, mix, utf8, windows
from leaselake.operators.identity import connected_components

#: Words in a shingle.
SHINGLE = 3
#: Least similarity of linked documents, in percent.
SIMILARITY = 85
#: Bands, and registers in each; a register takes a byte.
BANDS, ROWS = 40, 7
REGISTERS = BANDS * ROWS
#: The base of the exponential scale and the rate of the hashes: registers
#: reach from empty sets to sets of 10^9 shingles.
BASE, RATE = 1.1, 20.0
#: Sets are compared in full from this most likely similarity on, five standard errors below the least.
LIKELY = 0.75
#: Buckets of up to so many nodes are small.
SMALL = 10
#: Size of one side of a block, in shingles, and what a set counts for besides its shingles.
BLOCK, PER_SET = 1 << 19, 100
#: Bits of the filter that spares the texts of other documents the shuffle.
FILTER_BITS = 1 << 26
#: Shingles hashed at once.
PIECE = 1 << 15

_multipliers = np.random.default_rng(0).integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, in ascending order. A text of fewer words
    has one shingle, the whole sequence; one without words has none."""
    for _, _, data, offsets in groups(*utf8(texts)):
        words, before = hashed_words(data, offsets, SPACED)
        runs = windows(words, SHINGLE)
        for first, last in zip(before[:-1], before[1:]):
            if last - first >= SHINGLE:
                yield np.unique(runs[first : last - SHINGLE + 1])
            else:
                yield mix(windows(words[first:last], last - first) + np.uint64(last - first)) if last > first else words[:0]


def least_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """For each set that isn't empty, the minimum of every register's hash."""
    sizes = np.array([len(s) for s in sets])
    shingles, starts = np.concatenate(sets), np.cumsum(sizes) - sizes
    found = np.empty((REGISTERS, len(sets)), np.uint64)
    hashes = np.empty_like(shingles)
    for k, by in enumerate(_multipliers):
        np.multiply(shingles, by, out=hashes)
        np.minimum.reduceat(hashes, starts, out=found[k])
    return found.T


def registers(least: np.ndarray) -> np.ndarray:
    """The steps of least hashes on the exponential scale, as bytes."""
    exponential = -np.log1p(-(least + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 255).astype(np.uint8)


def sketch(sets: list[np.ndarray]) -> list[bytes]:
    """The registers of each set; long sets are merged from pieces."""
    found, held, waiting = [], [], 0
    for at, shingles in enumerate(sets):
        if len(shingles) > PIECE:
            parts = [least_hashes([shingles[k : k + PIECE]]) for k in range(0, len(shingles), PIECE)]
            found.append((at, registers(np.min(parts, axis=0))[0].tobytes()))
            continue
        held.append(at)
        waiting += len(shingles)
        if waiting > PIECE:
            found += zip(held, map(bytes, registers(least_hashes([sets[k] for k in held]))))
            held, waiting = [], 0
    if held:
        found += zip(held, map(bytes, registers(least_hashes([sets[k] for k in held]))))
    return [r for _, r in sorted(found)]


def likely_similarity(larger: np.ndarray, smaller: np.ndarray, na: np.ndarray, nb: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of sets of ``na`` and ``nb`` shingles
    where the first's registers are ``larger`` and ``smaller`` that often.

    The slope of the log-likelihood falls with the similarity, so its zero is
    found by halving the range that the sizes allow."""
    u, v = na / (na + nb), nb / (na + nb)
    equal = REGISTERS - larger - smaller
    share = (BASE - 1) / BASE
    chance = lambda x: -np.log1p(-share * x) / np.log(BASE)
    slope = lambda x: share / (np.log(BASE) * (1 - share * x))
    low, high = np.zeros(len(u)), np.minimum(u, v) / np.maximum(u, v)
    for _ in range(14):
        j = (low + high) / 2
        x, y = np.maximum(u - v * j, 1e-12), np.maximum(v - u * j, 1e-12)
        rising = equal * (v * slope(x) + u * slope(y)) / (1 - chance(x) - chance(y)) > larger * v * slope(x) / chance(x) + smaller * u * slope(y) / chance(y)
        low, high = np.where(rising, j, low), np.where(rising, high, j)
    return high


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, REGISTERS)


def sketches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc``, the number ``n`` of its shingles, a hash ``key`` of the set and
    its ``registers``. Of equal sets in a task only the first has registers,
    and rows without shingles or id have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            sizes, keys, found, wanted, waiting = [], [], [], [], 0

            def finish() -> None:
                for (at, _), made in zip(wanted, sketch([s for _, s in wanted])):
                    found[at] = made
                wanted.clear()

            for named, shingles in zip(batch.column(0).is_valid().to_pylist(), shingle_sets(batch.column(1))):
                key = int(mix(shingles.sum(keepdims=True) ^ mix(np.bitwise_xor.reduce(mix(shingles), keepdims=True)))[0].view(np.int64)) if len(shingles) else 0
                if named and len(shingles) and key not in seen:
                    wanted.append((len(found), shingles))
                    waiting += len(shingles)
                    if len(seen) < 1_000_000:
                        seen.add(key)
                sizes.append(len(shingles))
                keys.append(key)
                found.append(None)
                if waiting > 8 * PIECE:
                    finish()
                    waiting = 0
            finish()
            columns = [pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc", "n", "key", "registers"])

    picked = docs.select(F.col(id_col).cast("long").alias("doc"), text_col)
    return map_arrow(picked, run, "doc long, n long, key long, registers binary")


def marked(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``node`` is not in ``nodes``: a
    filter of one bit for each of ``FILTER_BITS`` hashes goes to every task, so
    that texts nobody asks for are not shuffled. It has 8 MB at most."""
    slot = F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS))
    block, bit = F.shiftright(slot, 15).alias("block"), slot.bitwiseAND((1 << 15) - 1)
    bits = nodes.groupBy(block).agg(F.bitmap_construct_agg(bit).alias("bits"))
    found = rows.withColumn("block", block).join(F.broadcast(bits), "block")
    byte = F.conv(F.hex(F.expr("substring(bits, int(bit div 8) + 1, 1)")), 16, 10).cast("int")
    return found.withColumn("bit", bit).where(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1).select(*rows.columns)


def read_sets(docs: DataFrame, nodes: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``node`` and its ``shingles`` for the documents in ``nodes``."""
    texts = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).alias("text"))
    texts = marked(texts, nodes).join(nodes, "node", "left_semi")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = pa.array([s.view(np.int64) for s in shingle_sets(part.column(1))], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column(0), sets], names=["node", "shingles"])

    return map_arrow(texts, run, "node long, shingles array<long>")


def seemingly_similar(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose registers make a link likely."""
    sides = [nodes.select(F.col("node").alias(s), F.col("n").alias(f"n{s}"), F.col("registers").alias(f"r{s}")) for s in "ab"]
    known = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "na", "nb", "ra", "rb")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ra, rb = _matrix(batch.column(4)), _matrix(batch.column(5))
            na, nb = (batch.column(k).to_numpy().astype(float) for k in (2, 3))
            likely = likely_similarity((ra > rb).sum(1), (ra < rb).sum(1), na, nb) >= LIKELY if len(ra) else np.zeros(0, bool)
            yield batch.select(["a", "b"]).filter(pa.array(likely))

    return map_arrow(known, run, "a long, b long").distinct()


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` whose full sets are similar enough."""
    found = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    both = F.size(F.array_intersect("of_a", "of_b"))
    return found.where(both * 100 >= (F.size("of_a") + F.size("of_b") - both) * SIMILARITY).select("a", "b")


def in_blocks(members: DataFrame) -> DataFrame:
    """``members`` of buckets (``bucket``, ``node``, ``n``, ``home``), dealt to
    blocks in which every two of different homes meet. Most members of a bucket
    often share a home; among those nobody needs to meet, so their parts only
    meet the parts of the others. ``left`` and ``right`` say on which side of
    a block (``row``, ``column``) a member is."""
    weight = F.sum(F.col("n") + PER_SET).alias("weight")
    homes = members.groupBy("bucket", "home").agg(weight)
    most = homes.groupBy("bucket").agg(F.max(F.struct("weight", "home")).alias("most"), F.sum("weight").alias("all"))
    parts = lambda size: F.ceil(size / BLOCK).cast("long")
    most = most.select("bucket", F.col("most.home").alias("main"), parts(F.col("most.weight")).alias("inner"), parts(F.col("all") - F.col("most.weight")).alias("outer"))
    placed = members.join(most, "bucket").withColumn("is_main", F.col("home") == F.col("main"))
    own = F.pmod(F.xxhash64("node"), F.when(F.col("is_main"), F.col("inner")).otherwise(F.col("outer")))
    upto = lambda size: F.sequence(F.lit(0).cast("long"), size - 1)
    block = lambda row, column, left, right: F.struct(row.alias("row"), column.alias("column"), left.alias("left"), right.alias("right"))
    yes, no, part = F.lit(True), F.lit(False), F.col("part")
    of_main = F.transform(upto(F.col("outer")), lambda i: block(i, F.col("outer") + part, no, yes))
    among_others = F.transform(upto(F.col("outer")), lambda i: block(F.least(i, part), F.greatest(i, part), i >= part, i <= part))
    with_main = F.transform(upto(F.col("inner")), lambda i: block(part, F.col("outer") + i, yes, no))
    blocks = F.when(F.col("is_main"), of_main).otherwise(F.concat(among_others, with_main))
    return placed.withColumn("part", own).select("bucket", "band", "node", "n", "home", F.explode(blocks).alias("at")).select("bucket", "band", "node", "n", "home", "at.*")


def _candidates(block: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """For members on the left of a block, those on its right with another home
    that seem similar and share no earlier band: each pair is tried once."""
    known, sizes, homes = _matrix(block["registers"]), block["n"].to_numpy().astype(float), block["home"].to_numpy()
    right, band = block["right"].to_numpy(zero_copy_only=False), block["band"][0].as_py()
    for k in np.flatnonzero(block["left"].to_numpy(zero_copy_only=False)):
        others = np.flatnonzero(right & (homes != homes[k]) & (100 * np.minimum(sizes, sizes[k]) >= SIMILARITY * np.maximum(sizes, sizes[k])))
        same = known[others] == known[k]
        near = same.sum(1) >= 0.9 * LIKELY * REGISTERS
        others, same = others[near], same[near]
        if len(others):
            first = same.reshape(-1, BANDS, ROWS).all(2).argmax(1) == band
            others = others[first]
        if len(others):
            larger, smaller = (known[k] > known[others]).sum(1), (known[k] < known[others]).sum(1)
            others = others[likely_similarity(larger, smaller, np.full(len(others), sizes[k]), sizes[others]) >= LIKELY]
        if len(others):
            yield int(k), others


def members_to_compare(dealt: DataFrame) -> DataFrame:
    """Members of blocks that seem similar to some member with another home."""

    def run(block: pa.Table) -> pa.Table:
        block, wanted = block.combine_chunks(), np.zeros(len(block), bool)
        for k, others in _candidates(block):
            wanted[k] = True
            wanted[others] = True
        return block.filter(pa.array(wanted))

    return dealt.groupBy("bucket", "row", "column").applyInArrow(run, dealt.schema)


def links_in_blocks(dealt: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between members of different homes, as many as it
    takes to join those homes. ``dealt`` has the members' ``shingles``."""

    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        nodes, homes = block["node"].to_numpy(), block["home"].to_numpy().copy()
        sets = [s.values.to_numpy() for s in block["shingles"]]
        links = []
        for k, others in _candidates(block):
            others = others[homes[others] != homes[k]]
            if not len(others):
                continue
            sizes = np.array([len(sets[o]) for o in others])
            theirs = np.concatenate([sets[o] for o in others])
            at = np.minimum(np.searchsorted(sets[k], theirs), len(sets[k]) - 1)
            both = np.add.reduceat(sets[k][at] == theirs, np.cumsum(sizes) - sizes, dtype=np.int64)
            for o in others[both * 100 >= (sizes + len(sets[k]) - both) * SIMILARITY]:
                if homes[o] != homes[k]:
                    links.append((nodes[k], nodes[o]))
                    homes[homes == homes[o]] = homes[k]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return dealt.groupBy("bucket", "row", "column").applyInArrow(run, "a long, b long")


def find_near_copies(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id that links lead to, the document's own
    included; ``kept`` marks the document with that id. Null, empty and blank
    texts have no shingles and link with nothing. Rows with equal ids count as
    one document, which has the links of all. A row without an id has no group
    and is kept. Other columns are ignored. Intermediate tables stay in ``folder``.
    """
    spark = docs.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = written(sketches(docs, id_col, text_col), "sketches")
    named = rows.where("doc IS NOT NULL AND n > 0")
    nodes = written(named.groupBy("key").agg(F.min("doc").alias("node"), F.max("n").alias("n"), F.max("registers").alias("registers")), "nodes")

    bands = [F.struct(F.lit(k).alias("band"), F.xxhash64(F.lit(k), F.substring("registers", k * ROWS + 1, ROWS)).alias("bucket")) for k in range(BANDS)]
    banded = nodes.select("node", "n", F.explode(F.array(*bands)).alias("at")).select("at.*", "node", "n")
    sizes = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = written(banded.join(sizes, "bucket"), "members")

    # Copies of one original agree with it more often than with each other, so it has the fullest buckets.
    central = members.groupBy("node").agg(F.sum("size").alias("company"))
    large = members.where(F.col("size") > SMALL).join(central, "node")
    leaders = large.groupBy("bucket").agg(F.max(F.struct("company", "node"))["node"].alias("a"))
    led = large.join(leaders, "bucket").select("a", F.col("node").alias("b")).where("a != b")
    small = members.where(F.col("size") <= SMALL).select("bucket", "node", "n")
    every = small.toDF("bucket", "a", "na").join(small.toDF("bucket", "b", "nb"), "bucket").where("a < b")
    every = every.where(F.least("na", "nb") * 100 >= F.greatest("na", "nb") * SIMILARITY).select("a", "b")
    tried = written(seemingly_similar(every.unionByName(led).distinct(), nodes), "tried")
    in_pairs = written(tried.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "in_pairs")
    sets = written(read_sets(docs, in_pairs, id_col, text_col), "sets")
    links = written(linked(tried, sets).distinct(), "links")

    # Large buckets with several groups left.
    homes = components(links)
    placed = members.where(F.col("size") > SMALL).join(homes, "node", "left").withColumn("home", F.coalesce("home", "node"))
    several = placed.groupBy("bucket").agg(F.min("home").alias("low"), F.max("home").alias("high")).where("low < high")
    placed = placed.join(several.select("bucket"), "bucket", "left_semi").select("bucket", "band", "node", "n", "home")
    dealt = in_blocks(written(placed, "open")).join(nodes.select("node", "n", "registers"), ["node", "n"])
    near = written(members_to_compare(dealt), "near")
    more_sets = read_sets(docs, written(near.select("node").distinct(), "in_blocks"), id_col, text_col)
    more = written(links_in_blocks(near.join(more_sets, "node")), "more_links")

    # An id that several different texts have joins their groups.
    versions = named.groupBy("doc").agg(F.min("key").alias("one"), F.max("key").alias("other")).where("one != other")
    versions = named.join(versions, "doc").select("one", "key").distinct()
    node_of = nodes.select("key", "node")
    same_id = versions.join(node_of.toDF("key", "b"), "key").join(node_of.toDF("one", "a"), "one").where("a != b").select("a", "b")

    found = components(links.unionByName(more).unionByName(same_id))
    groups_of = node_of.join(found, "node", "left").select("key", F.coalesce("home", "node").alias("component"))
    result = rows.join(groups_of, F.when(rows["doc"].isNotNull() & (rows["n"] > 0), rows["key"]) == groups_of["key"], "left")
    component = F.coalesce("component", "doc")
    return result.select(
        F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("doc") == component, F.lit(True)).alias("kept"),
    )


def components(links: DataFrame) -> DataFrame:
    """``node`` and its ``home``, the smallest node that links lead to."""
    edges = links.select(F.explode(F.array("a", "b")).alias("person_id"), F.col("a").alias("identifier")).distinct()
    return connected_components(edges.select("person_id"), edges).toDF("node", "home")
