"""Near duplicates by an n-gram Jaccard join with adaptive prefixes.

Two documents link when their sets of five-word shingles are similar
enough. Such sets must share shingles among the rarest ones of each, its
prefix. A prefix that is ``m - 1`` shingles longer must hold ``m`` shared
ones, which rules out most documents that merely have a phrase in common;
each document picks the ``m`` that its own candidates make cheapest.

Only groups are asked for, so groups of copies are never expanded to pairs:

1. equal sets form a class, and only some documents of it go on;
2. each document is compared with the leader it shares most of its prefix
   with; where they link, it belongs to that leader;
3. leaders of groups that share enough prefix shingles are compared. Where they
   do not link, what they have in common bounds what their followers can; the
   followers that could still link are compared in blocks, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from leaselake.llm.sketches import marked
from leaselake.llm.storage import delete_table
from leaselake.llm.texts import SPACED, free_name, groups, hashed_words, map_arrow, mix, utf8, windows
from leaselake.operators.identity import connected_components

#: Words in a shingle.
SHINGLE = 5
#: Least similarity of linked documents, in percent.
SIMILARITY = 75
#: A shingle found in more than one of so many documents counts as common.
#: There are at most this many common shingles for each shingle of an average document.
COMMON_IN = 2000
#: How often a shingle that is not common is expected in another document.
RARE_MATCHES = 0.02
#: Shingles on either side of a block of sets that are compared together, and
#: what a set counts for besides its shingles.
BLOCK, PER_SET = 1 << 17, 100
#: Rare prefix shingles that are matched at once, and that a task packs at once,
#: which bounds memory.
MATCHED, PACKED = 1 << 18, 1 << 19


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Each document's distinct shingles, in ascending order. A document of
    fewer words has one shingle, the whole sequence; one without words none."""
    words, before = hashed_words(data, offsets, SPACED)
    runs, sets = windows(words, SHINGLE), []
    for first, last in zip(before[:-1], before[1:]):
        if last - first >= SHINGLE:
            sets.append(np.unique(runs[first : last - SHINGLE + 1]))
        else:
            sets.append(mix(windows(words[first:last], last - first) + np.uint64(last - first)) if last > first else words[:0])
    return sets


def found_often(values: np.ndarray, times: int) -> tuple[np.ndarray, np.ndarray]:
    """The values found more than so many ``times`` (at least one), in ascending
    order, and how often. ``values`` is sorted in place: it can be large, and
    most of it is found once."""
    values.sort()
    later = values[times:]
    found = np.unique(later[later == values[: len(later)]])
    return found, np.searchsorted(values, found, "right") - np.searchsorted(values, found)


def common_shingles(docs: DataFrame, text_col: str) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many documents hold, in ascending order, and how many at
    least. Every document is counted, batch by batch; a shingle that is
    common overall is so in some batch. The order of shingles need only be
    the same everywhere for the join to be exact, so counts may fall short."""
    total = docs.count()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.concatenate(shingle_sets(data, offsets)) for _, _, data, offsets in groups(*utf8(batch.column(0)))]
            shingles = np.concatenate(sets or [np.zeros(0, np.uint64)])
            del sets
            found, counts = found_often(shingles, max(1, batch.num_rows // COMMON_IN))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["shingle", "n"])

    counted = map_arrow(docs.select(text_col), run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counted.where(F.col("n") > max(2, total / COMMON_IN)).toArrow()
    shingles = rows.column("shingle").to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], rows.column("n").to_numpy()[order]


def choose_prefix(frequencies: np.ndarray, least: int) -> tuple[int, int]:
    """How many of a document's shingles, rarest first, to use as its prefix,
    and how many of them a similar document shares at least.

    Each further match halves the chance candidates; comparing one costs as
    much as reading the document's shingles.
    """
    n = len(frequencies)
    matches = np.arange(1, min(least, 16 + n // 16) + 1)
    sizes = n - least + matches
    costs = sizes + n * np.cumsum(frequencies)[sizes - 1] * np.exp2(1.0 - matches)
    best = int(np.argmin(costs))
    return int(sizes[best]), int(matches[best])


def signatures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc``, its number of shingles ``n``, two hashes of the whole set,
    and the prefix with its least number of ``matches``, split into ``rare``
    and ``common`` shingles; ``last`` is where it ends in the order of all
    shingles. Within a task only the first of several equal sets has a prefix,
    and rows without an id have none."""
    common, counts = common_shingles(docs, text_col)
    rank = np.empty(len(common), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(common))
    fields = [StructField(f, LongType()) for f in ("doc", "n", "key", "key2", "matches", "last")]
    schema = StructType(fields + [StructField(f, ArrayType(LongType())) for f in ("rare", "common")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            rows, rare, often = [], [], []
            sets = (s for _, _, data, offsets in groups(*utf8(batch.column(1))) for s in shingle_sets(data, offsets))
            for named, shingles in zip(batch.column(0).is_valid().to_pylist(), sets):
                n = len(shingles)
                key = (int(shingles.sum().view(np.int64)), int(np.bitwise_xor.reduce(mix(shingles)).view(np.int64))) if n else (0, 0)
                if not n or not named or key in seen:
                    rows.append((n, *key, 0, None))
                    rare.append(None)
                    often.append(None)
                    continue
                if len(seen) < 1_000_000:
                    seen.add(key)
                frequencies = np.full(n, RARE_MATCHES)
                if len(common):
                    at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
                    known = common[at] == shingles
                    frequencies[known] = counts[at[known]]
                order = np.argsort(frequencies, kind="stable")
                size, matches = choose_prefix(frequencies[order], -(-n * SIMILARITY // 100))
                chosen = order[:size]
                is_common = frequencies[chosen] > RARE_MATCHES
                end = shingles[chosen[-1]]
                # Rare shingles come before all common ones.
                last = rank[np.searchsorted(common, end)] if is_common[-1] else int(end >> np.uint64(1)) - (1 << 63)
                rows.append((n, *key, matches, int(last)))
                rare.append(shingles[chosen[~is_common]].view(np.int64))
                often.append(shingles[chosen[is_common]].view(np.int64))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5
            lists = [pa.array(c, pa.list_(pa.int64())) for c in (rare, often)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, *lists], names=schema.names)

    return map_arrow(docs.select(F.col(id_col).cast("long").alias("doc"), text_col), run, schema)


def pack(prefixes: DataFrame, parts: int) -> DataFrame:
    """The ``rare`` shingles of all prefixes, dealt to ``parts`` by hash.
    What a task sends to a part goes in few rows: the ``shingles``, and the
    documents that hold them, each for so many ``times``."""
    lists = {"shingles": pa.int64(), "doc": pa.int64(), "n": pa.int32(), "matches": pa.int32(), "times": pa.int32()}

    def packed(tables: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        docs, n, matches, sizes, shingles = (np.concatenate(c) for c in zip(*tables))
        shingles, owner = shingles.view(np.uint64), np.repeat(np.arange(len(docs)), sizes)
        part = ((shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        part, owner, shingles = part[order], owner[order], shingles[order].view(np.int64)
        starts = np.flatnonzero(np.append(True, np.diff(part) != 0)) if len(part) else np.zeros(0, np.int64)
        runs = np.flatnonzero(np.append(True, (np.diff(part) != 0) | (np.diff(owner) != 0))) if len(part) else starts
        ends = np.append(starts, len(part))
        of_run = np.searchsorted(runs, ends).astype(np.int32)
        held, times = owner[runs], np.diff(np.append(runs, len(part)))
        values = {"shingles": shingles, "doc": docs[held], "n": n[held], "matches": matches[held], "times": times}
        columns = [
            pa.ListArray.from_arrays(ends.astype(np.int32) if name == "shingles" else of_run, pa.array(values[name]).cast(kind))
            for name, kind in lists.items()
        ]
        return pa.RecordBatch.from_arrays([pa.array(part[starts]), *columns], names=["part", *lists])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0
        for batch in batches:
            rare = batch.column(3)
            sizes = np.diff(rare.offsets.to_numpy())
            held.append((*(batch.column(k).to_numpy() for k in range(3)), sizes, rare.flatten().to_numpy()))
            waiting += int(sizes.sum())
            if waiting > PACKED:
                yield packed(held)
                held, waiting = [], 0
        if held:
            yield packed(held)

    picked = prefixes.where("size(rare) > 0").select("doc", "n", "matches", "rare")
    return map_arrow(picked, run, "part int, shingles array<long>, doc array<long>, n array<int>, matches array<int>, times array<int>")


def shared_rare(prefixes: DataFrame, parts: int) -> DataFrame:
    """A row for each document and passage that some other document's prefix has
    too, with the passage's first holder, the leader. A ``passage`` stands for all
    ``rare`` prefix shingles that the same documents hold, so many ``times``: most
    belong to longer runs of shared text. A rare shingle has few holders, so no
    part is large."""
    holder = ["doc", "n", "matches"]

    def run(part: pa.Table) -> pa.Table:
        shingle = part["shingles"].combine_chunks().flatten().to_numpy()
        times = part["times"].combine_chunks().flatten().to_numpy()
        held = [np.repeat(part[c].combine_chunks().flatten().to_numpy(), times) for c in holder]
        order = np.lexsort([*held[::-1], shingle])
        shingle, (doc, n, matches) = shingle[order], (c[order] for c in held)
        first = np.flatnonzero(np.append(True, np.diff(shingle) != 0)) if len(shingle) else np.zeros(0, np.int64)
        ends = np.append(first, len(shingle))[1:]
        each = mix(mix(doc.view(np.uint64)) + (n.astype(np.uint64) << np.uint64(32)) + matches.astype(np.uint64))
        passage = mix(np.add.reduceat(each, first)) if len(first) else each
        several = np.flatnonzero(doc[first] < doc[ends - 1])
        passage, one, times = np.unique(passage[several], return_index=True, return_counts=True)
        first, sizes = first[several[one]], (ends - first)[several[one]]
        starts = np.append(0, np.cumsum(sizes))
        rows = np.arange(starts[-1]) + np.repeat(first - starts[:-1], sizes)
        lists = [pa.ListArray.from_arrays(starts.astype(np.int32), pa.array(c[rows])) for c in (doc, n, matches)]
        return pa.table([pa.array(passage.view(np.int64)), pa.array(times), *lists], names=["passage", "times", *holder])

    found = pack(prefixes, parts).groupBy("part").applyInArrow(run, "passage long, times long, doc array<long>, n array<int>, matches array<int>")
    found = found.groupBy("passage").agg(F.sum("times").alias("times"), *[F.first(c).alias(c) for c in holder])
    leader = F.struct(*[F.col(c)[0].cast("long").alias(c) for c in holder]).alias("leader")
    found = found.select("passage", "times", leader, F.inline(F.arrays_zip(*holder)))
    return found.select("passage", "times", *[F.col(c).cast("long") for c in holder], "leader")


def read_sets(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc`` and its ``shingles`` for the documents in ``ids`` and for the few
    others that the filter lets through, so that no text is shuffled."""
    texts = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).alias("text"))
    texts = marked(texts, ids.toDF("node"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for _, _, data, offsets in groups(*utf8(batch.column(1))) for s in shingle_sets(data, offsets)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["doc", "shingles"])

    return map_arrow(texts, run, "doc long, shingles array<long>")


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) with the sizes of their sets (``na``, ``nb``),
    the number of shingles in ``both``, and whether they are ``linked``."""
    found = pairs.select("a", "b").join(sets.toDF("b", "of_b"), "b").join(sets.toDF("a", "of_a"), "a")
    found = found.select("a", "b", F.size("of_a").alias("na"), F.size("of_b").alias("nb"), F.size(F.array_intersect("of_a", "of_b")).alias("both"))
    return found.withColumn("linked", enough(F.col("both"), F.col("na"), F.col("nb")))


def links_in_blocks(near: DataFrame, members: DataFrame, sets: DataFrame) -> DataFrame:
    """For documents ``near`` a group ``x``, a link (``a``, ``b``) to one of its
    ``members``, if there is any. Both sides are cut into parts of bounded
    size, and each two parts are compared in a block of their own, so a set is
    sent once for each part of the other side and pairs are never listed."""
    parts = lambda into: F.ceil(F.sum(F.col("n") + PER_SET) / BLOCK).alias(into)
    cuts = near.groupBy("x").agg(parts("columns")).join(members.groupBy("x").agg(parts("rows")), "x")
    part = lambda of: F.pmod(F.xxhash64("doc"), of)
    each = lambda of: F.explode(F.sequence(F.lit(0).cast("long"), F.col(of) - 1))
    ours = members.join(cuts, "x").select("x", part("rows").alias("i"), each("columns").alias("j"), "doc", F.lit(True).alias("ours"))
    theirs = near.join(cuts, "x").select("x", each("rows").alias("i"), part("columns").alias("j"), "doc", F.lit(False).alias("ours"))

    def run(block: pa.Table) -> pa.Table:
        docs, ours = block["doc"].to_numpy(), block["ours"].to_numpy()
        shingles = [s.values.to_numpy() for s in block["shingles"]]
        left, right = np.flatnonzero(ours), np.flatnonzero(~ours)
        partner, linked = np.zeros(len(right), np.int64), np.zeros(len(right), bool)
        if len(left) and len(right):
            sizes = np.array([len(shingles[k]) for k in right])
            known, codes = np.unique(np.concatenate([shingles[k] for k in right]), return_inverse=True)
            starts = np.cumsum(sizes) - sizes
            for k in left:
                at = np.minimum(np.searchsorted(known, shingles[k]), len(known) - 1)
                held = np.zeros(len(known), bool)
                held[at[known[at] == shingles[k]]] = True
                link = enough(np.add.reduceat(held[codes], starts, dtype=np.int64), len(shingles[k]), sizes)
                partner[link] = docs[k]
                linked |= link
        return pa.table({"a": partner[linked], "b": docs[right][linked]})

    return ours.unionByName(theirs).join(sets, "doc").groupBy("x", "i", "j").applyInArrow(run, "a long, b long")


def enough(both: Column | np.ndarray, na: Column | int, nb: Column | np.ndarray) -> Column | np.ndarray:
    """Whether sets of these sizes link with so many shingles in both."""
    return both * 100 >= (na + nb - both) * SIMILARITY


def fits_some(smallest: str, largest: str, other_smallest: str, other_largest: str) -> Column:
    """Whether sets of these ranges of sizes can be near enough in size to link."""
    near = lambda most, least: F.col(most) * 100 >= F.col(least) * SIMILARITY
    return near(largest, other_smallest) & near(other_largest, smallest)


def able_to_link(shared: DataFrame, signed: DataFrame) -> DataFrame:
    """Ids of documents that share as many prefix shingles as a link to some
    document of a fitting size takes at least."""
    size = F.floor(F.log("n") / F.log(F.lit(100 / SIMILARITY))).cast("int")
    least = signed.where("matches > 0").groupBy(size.alias("size")).agg(F.min("matches").alias("least"))
    near = F.explode(F.transform(F.sequence(F.lit(-2), F.lit(2)), lambda k: F.col("size") + k))
    least = least.select(near.alias("size"), "least").groupBy("size").agg(F.min("least").alias("least"))
    counted = shared.groupBy("doc", "n").agg(F.sum("times").alias("count")).withColumn("size", size)
    return counted.join(least, "size").where("count >= least").select("doc").distinct()


def with_reach(placed: DataFrame, signed: DataFrame) -> DataFrame:
    """``placed`` (a row for each passage that a document's prefix shares with
    other components) with the number of shingles ``beyond`` the document's
    prefix, where that ends (``last``), and the document's ``reach``.

    Of two documents, one has the prefix that ends first in the order of all
    shingles. What it has there in common with the other lies in both prefixes,
    so ``reach`` bounds the size of the sets that it can link with; it is 0
    where no set is so small. The other document's own reach can fall short,
    so a document stays where it reaches some set or some document whose prefix
    ends no later reaches it.
    """
    prefixes = signed.where("matches > 0").select("doc", "n", (F.col("n") - F.col("size")).alias("beyond"), "last")
    counted = placed.groupBy("doc", "n").agg(F.sum("times").alias("met")).join(prefixes, ["doc", "n"])
    counted = counted.groupBy("doc", "n", "beyond", "last").agg(F.max("met").alias("met"))
    reach = F.floor((F.col("beyond") + F.col("met")) * (100 + SIMILARITY) / SIMILARITY) - F.col("n")
    reach = F.when(reach * 100 >= F.col("n") * SIMILARITY, reach).otherwise(0)
    found = placed.join(counted.select("doc", "n", "beyond", "last", reach.alias("reach")), ["doc", "n"])
    reaching = found.where("reach > 0").groupBy("passage").agg(F.max("reach").alias("farthest"), F.min("last").alias("earliest"))
    return found.join(reaching, "passage").where("reach > 0 OR n <= farthest AND earliest <= last").drop("farthest", "earliest")


def near_duplicate_groups(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the document's
    own included. Texts that are null, empty or blank have no shingles and
    link with nothing. Rows with the same whole-number id count as one
    document, which has the links of all; a row without an id has no group,
    so its ``component_id`` is null. Other columns are ignored. Intermediate
    tables are kept in ``folder``; the large ones are deleted once they are used.
    """
    spark = docs.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def compared(pairs: DataFrame, name: str) -> DataFrame:
        """``compare`` for pairs whose texts are read for it."""
        ids = kept(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), f"{name}_ids")
        sets = kept(read_sets(docs, ids, id_col, text_col), f"{name}_sets")
        found = kept(compare(pairs, sets), name)
        delete_table(spark, f"{folder}/{name}_sets")
        return found

    prefixes = kept(signatures(docs, id_col, text_col), "prefixes")
    size = F.coalesce(F.size("rare") + F.size("common"), F.lit(0))
    rows = kept(prefixes.select("doc", "n", "key", "key2", "matches", "last", size.alias("size")), "signatures")
    named = rows.where("doc IS NOT NULL")

    # What the prefixes of two documents or more hold, each passage with its first holder, the leader.
    with_id = prefixes.where("doc IS NOT NULL")
    me = F.struct("doc", "n", "matches")
    common = with_id.select(F.explode("common").alias("shingle"), me.alias("me"))
    leaders = common.groupBy("shingle").agg(F.min("me").alias("leader"), F.max("me.doc").alias("last")).where("leader.doc < last")
    common = common.join(leaders, "shingle").select(F.col("shingle").alias("passage"), F.lit(1).cast("long").alias("times"), "me.*", "leader")
    parts = 1 + (named.agg(F.sum("size")).first()[0] or 0) // MATCHED
    shared = kept(shared_rare(with_id, parts).unionByName(common), "shared")
    delete_table(spark, f"{folder}/prefixes")
    shared = shared.join(kept(able_to_link(shared, named), "able"), "doc", "left_semi")

    fits = lambda a, b: F.least(a, b) * 100 >= F.greatest(a, b) * SIMILARITY
    led = shared.where((F.col("doc") > F.col("leader.doc")) & fits(F.col("n"), F.col("leader.n")))
    led = led.groupBy("doc", "leader", "matches").agg(F.sum("times").alias("count")).where(F.col("count") >= F.least("matches", "leader.matches"))
    best = led.groupBy("doc").agg(F.max_by("leader.doc", "count").alias("a")).select("a", F.col("doc").alias("b"))
    followers = compared(kept(best, "best"), "led").where("linked")

    classes = named.where("n > 0").select(F.col("doc").alias("person_id"), F.concat_ws(":", "key", "key2", "n").alias("identifier"))

    def components(links: DataFrame) -> DataFrame:
        linked = links.select(F.explode(F.array("a", "b")).alias("person_id"), F.col("a").cast("string").alias("identifier"))
        edges = classes.unionByName(linked).distinct()
        holders = edges.groupBy("identifier").count().where("count > 1").select("identifier")
        edges = edges.join(holders, "identifier")
        return connected_components(edges.select("person_id"), edges).toDF("doc", "component")

    # Leaders of different components are compared where their groups share enough.
    homes = followers.groupBy(F.col("b").alias("doc")).agg(F.max(F.struct("both", "a")).alias("home"))
    placed = shared.select("passage", "times", "doc", "n", "matches").join(homes, "doc", "left").join(components(followers), "doc", "left")
    placed = placed.select(
        "passage", "times", "doc", "n", "matches", F.coalesce("home.a", "doc").alias("home"),
        F.coalesce("home.both", "n").alias("in_home"), F.coalesce("component", "doc").alias("component"),
    )
    several = placed.groupBy("passage").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    placed = kept(placed.join(several.select("passage"), "passage", "left_semi"), "placed")
    placed = kept(with_reach(placed, named), "reaching")
    by_home = placed.groupBy("passage", "times", "home", "component").agg(
        F.min("matches").alias("matches"), F.min("n").alias("smallest"), F.max("n").alias("largest"),
        F.max("reach").alias("reach"), F.max("beyond").alias("beyond"), F.min(F.expr("IF(reach > 0, last, NULL)")).alias("earliest"), F.max("last").alias("latest"),
    )
    x, y = (by_home.toDF("passage", f"times{side}", *[f"{c}{side}" for c in ("", "c", "m", "n", "l", "r", "o", "e", "t")]) for side in "ab")
    # One group reaches the other; where both do, the pair is listed once.
    meeting = x.where("ra > 0").join(y.drop("timesb"), "passage").where("ca != cb AND nb <= ra AND ea <= tb AND (a < b OR na > rb OR eb > ta)").where(fits_some("na", "la", "nb", "lb"))
    meeting = meeting.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(
        F.sum("timesa").alias("met"), F.min(F.least("ma", "mb")).alias("least"),
        F.max(F.greatest("oa", "ob")).alias("beyond"), F.min(F.col("na") + F.col("nb")).alias("sizes"),
    )
    meeting = meeting.where("met >= least").where(enough(F.col("met") + F.col("beyond"), F.col("sizes"), 0))
    leaders_met = compared(kept(meeting, "meeting").select("a", "b"), "leaders_met")

    # Members of y that could link with some member of x, though the leaders do not.
    members = placed.select(F.col("home").alias("x"), "doc", "n", "in_home", "reach", "last").distinct()
    about = members.groupBy("x").agg(
        F.count_if(F.col("doc") != F.col("x")).alias("led"), F.min("n").alias("smallest"), F.max("n").alias("largest"),
        F.max("reach").alias("farthest"), F.min(F.expr("IF(reach > 0, last, NULL)")).alias("earliest"), F.max("last").alias("latest"),
        F.max(F.col("n") - F.col("in_home")).alias("outside"),
    )
    apart = leaders_met.where("NOT linked").select(F.col("a").alias("x"), F.col("b").alias("y"), "both")
    either = apart.unionByName(apart.toDF("y", "x", "both")).join(about, "x")
    either = either.join(about.select(F.col("x").alias("y"), F.col("led").alias("led_y")), "y").where("led > 0 AND (led_y = 0 OR x < y)")
    near = either.join(members.withColumnRenamed("x", "y"), "y").where("smallest <= reach AND last <= latest OR n <= farthest AND earliest <= last")
    near = near.where(fits_some("smallest", "largest", "n", "n"))
    most_in_x = F.least(F.col("n"), F.col("both") + F.col("n") - F.col("in_home"))
    near = kept(near.where(enough(most_in_x + F.col("outside"), F.col("smallest"), F.col("n"))).select("x", "doc", "n"), "near")

    members = members.join(near.select("x").distinct(), "x", "left_semi")
    sets = kept(read_sets(docs, near.select("doc").unionByName(members.select("doc")).distinct(), id_col, text_col), "sets")

    links = followers.select("a", "b").unionByName(leaders_met.where("linked").select("a", "b"))
    grouped = components(links.unionByName(kept(links_in_blocks(near, members, sets), "links")))
    found = rows.select("doc", F.col("n").alias("n_shingles")).join(grouped, "doc", "left")
    return found.select(F.col("doc").alias(id_col), "n_shingles", F.coalesce("component", "doc").alias("component_id"))


def keep_one_of_each(docs: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """The document with the smallest id of each group, with all its columns.
    Of repeated rows with that id and text one stays; different texts that
    share an id all stay, as do rows without an id."""
    found = near_duplicate_groups(docs, folder, id_col)
    others = found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    number = free_name(docs.columns, "number")
    row = F.xxhash64(*docs.columns)
    same = Window.partitionBy(id_col, F.when(F.col(id_col).isNull(), row).otherwise(F.xxhash64("text"))).orderBy(row)
    left = docs.join(others, id_col, "left_anti").withColumn(number, F.row_number().over(same))
    return left.where((F.col(number) == 1) | F.col(id_col).isNull()).select(*docs.columns)
