"""Language-model scores: Katz back-off with Good-Turing discounts.

A word that was seen after the word before it gets its discounted share of
that word's successors; any other word gets the share that the discounts
left over, spread by single-word frequency. The left-over weight of each
word is computed from its stored successors, so its probabilities add up to
exactly 1. Every pair of the training text is stored.

Counts and weights are tables. The log10 probability of a text splits into a
term for each word and one for each stored pair in it, so a text is scored by
summing what the tables hold for its words and pairs. Frequent words and pairs,
whose number is bounded, are looked up where the text is; all else by joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselake.llm.texts import SPACED, groups, hashed_words, map_arrow, utf8

#: A word or pair that makes up one in so many tokens is looked up locally; there are at most as many of each.
KNOWN_IN = 1_000_000
#: Counts above this are trusted and not discounted.
TRUSTED = 5

#: Set in the keys of words, not in those of pairs.
_SIGN = np.uint64(1 << 63)
#: Stands for the end of a text, and for what precedes its first word.
END = np.uint64(0xE0D0E0D0E0D0E0D1)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes, an ``END`` after each text, and the tokens before each text."""
    words, before = hashed_words(data, offsets, SPACED)
    return np.insert(words | _SIGN, before[1:], END), before + np.arange(len(before))


def previous(tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The token before each one. A text's first word follows its end."""
    found = np.roll(tokens, 1)
    found[before[:-1]] = tokens[before[1:] - 1]
    return found


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Keys of pairs of words; ``PAIR_KEY`` is the same in SQL."""
    return ((first << np.uint64(1)) ^ second) & ~_SIGN


PAIR_KEY = "(shiftleft(v, 1) ^ w) & 9223372036854775807"


def _read(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, _, data, offsets in groups(*utf8(batch.column(0))):
        yield first, *tokens(data, offsets)


def count_words(texts: DataFrame) -> DataFrame:
    """``key`` (a word) and ``n`` over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.concatenate([t for _, t, _ in _read(batch)] or [np.zeros(0, np.uint64)])
            found, n = np.unique(words, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["key", "n"])

    return map_arrow(texts, run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def count_pairs(texts: DataFrame) -> DataFrame:
    """``v``, the word ``w`` after it, and ``n`` over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [(previous(t, before), t) for _, t, before in _read(batch)]
            v, w = (np.concatenate(c) for c in zip(*both)) if both else (np.zeros(0, np.uint64),) * 2
            _, one, n = np.unique(pair_keys(v, w), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(v[one].view(np.int64)), pa.array(w[one].view(np.int64)), pa.array(n)], names=["v", "w", "n"])

    return map_arrow(texts, run, "v long, w long, n long").groupBy("v", "w").agg(F.sum("n").alias("n"))


def discounts(of_count: dict[int, int], trusted: int = TRUSTED) -> list[float]:
    """Good-Turing factors for counts 1 to ``trusted``, given how many pairs
    have each count. Where the counts are too few or uneven for a factor
    between 0 and 1, half an occurrence is taken off instead."""
    n = [0, *(of_count.get(r, 0) for r in range(1, trusted + 2))]
    factors = []
    for r in range(1, trusted + 1):
        factor = 0.0
        if n[1] and n[r] and (rest := (trusted + 1) * n[trusted + 1] / n[1]) < 1:
            factor = ((r + 1) * n[r + 1] / n[r] / r - rest) / (1 - rest)
        factors.append(factor if 0 < factor < 1 else 1 - 0.5 / r)
    return factors


def score_texts(docs: DataFrame, training: str, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores for each row of ``docs`` by a model of those where the SQL
    condition ``training`` holds: ``n_tokens`` (words and an end),
    ``n_known`` (of them seen in training), ``train_tokens``, ``base_score``
    (by single words) and ``score`` (by the Katz model).

    A null or empty text is an end alone. Repeated rows and null ids are rows
    like any other; other columns are ignored. With nothing to train on, all
    words are unknown. The model's tables are kept in ``folder``.
    """
    spark: SparkSession = docs.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.where(training).select(text_col)
    words = kept(count_words(texts), "words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("key")).first()
    pairs = kept(count_pairs(texts), "pairs")
    small = range(1, TRUSTED + 2)
    of_count = dict(zip(small, pairs.agg(*[F.count_if(F.col("n") == r) for r in small]).first()))
    factor = F.get(F.array(*map(F.lit, discounts(of_count))), (F.col("n") - 1).cast("int"))
    discounted = F.coalesce(factor, F.lit(1.0)) * F.col("n")
    whole = total + 0.5 * (distinct + 1)
    unknown = float(np.log10(0.5 / whole))
    single = lambda n: (F.col(n) + 0.5) / whole

    left = pairs.join(words.toDF("w", "cw"), "w").groupBy("v").agg(F.sum(discounted).alias("taken"), F.sum(single("cw")).alias("p1"))
    # Where every successor is trusted, nothing is left over: such a word keeps a trace for the unseen.
    rest = F.greatest((1 - F.col("taken") / F.col("n")) / (1 - F.col("p1")), F.lit(1e-9))
    weighed = kept(words.join(left.withColumnRenamed("v", "key"), "key").select("key", "n", F.log10(rest).alias("rest")), "weighed")

    base = F.log10(single("n")) - unknown
    of_words = weighed.select("key", "n", base.alias("base"), (base + F.col("rest")).alias("score"), F.lit(1).alias("known"))
    seen = pairs.join(weighed.toDF("v", "cv", "rest"), "v").join(words.toDF("w", "cw"), "w")
    pair_gain = F.log10(discounted / F.col("cv")) - F.col("rest") - F.log10(single("cw"))
    of_pairs = seen.select(F.expr(PAIR_KEY).alias("key"), "n", F.lit(0.0).alias("base"), pair_gain.alias("score"), F.lit(0).alias("known"))
    table = kept(of_words.unionByName(of_pairs), "table")
    frequent = table.where(F.col("n") * KNOWN_IN >= total).toArrow()
    keys = frequent["key"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(keys)
    keys = np.append(keys[order], ~np.uint64(0))  # the last stands for all that is not there
    gains = [np.append(frequent[c].to_numpy()[order], 0) for c in ("known", "base", "score")]
    table = table.where(F.col("n") * KNOWN_IN < total).drop("n")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            sums, lists, counts = [], [], []
            for _, found, before in _read(batch):
                sizes = np.diff(before)
                asked = np.concatenate([found, pair_keys(previous(found, before), found)])
                owner = np.tile(np.repeat(np.arange(len(sizes)), sizes), 2)
                at = np.searchsorted(keys[:-1], asked)
                there = keys[at] == asked
                at[~there] = len(keys) - 1
                known, base, score = (np.bincount(owner, g[at], len(sizes)) for g in gains)
                sums.append([sizes, known.astype(np.int64), base + sizes * unknown, score + sizes * unknown])
                owner, asked = owner[~there], asked[~there].view(np.int64)
                by_doc = np.lexsort([asked, owner])
                owner, asked = owner[by_doc], asked[by_doc]
                new = np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (np.diff(asked) != 0))[: len(owner)])
                times = np.diff(np.append(new, len(owner)))
                starts = np.searchsorted(owner[new], np.arange(len(sizes) + 1)).astype(np.int32)
                lists.append(pa.ListArray.from_arrays(starts, pa.array(asked[new], pa.int64())))
                counts.append(pa.ListArray.from_arrays(starts, pa.array(times, pa.int32())))
            if sums:
                n_rows = batch.num_rows
                columns = [pa.array(np.concatenate(c)) for c in zip(*sums)]
                ids = pa.array(np.arange(row, row + n_rows))
                row += n_rows
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1), ids, *columns, pa.concat_arrays(lists), pa.concat_arrays(counts)], names=names
                )

    names = ["id", "row", "n_tokens", "n_known", "base", "score", "keys", "times"]
    picked = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    kind = picked.schema["id"].dataType.simpleString()
    read = map_arrow(picked, run, f"id {kind}, row long, n_tokens long, n_known long, base double, score double, keys array<long>, times array<int>")
    asked = read.select("row", F.explode(F.arrays_zip("keys", "times")).alias("asked")).select("row", F.col("asked.keys").alias("key"), F.col("asked.times").alias("times"))
    added = asked.join(table, "key").groupBy("row").agg(*[F.sum(F.col(c) * F.col("times")).alias(f"{c}_gain") for c in ("base", "score", "known")])
    found = read.drop("keys", "times").join(added, "row", "left")
    added = {c: F.coalesce(f"{c}_gain", F.lit(0)) for c in ("base", "score", "known")}
    return found.select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + added["known"]).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + added["base"]).alias("base_score"), (F.col("score") + added["score"]).alias("score"),
    )


#: One document in five, chosen by its id, is held out of training.
HELD_OUT = "crc32(coalesce(cast({id} AS string), '')) % 5 = 1"


def score_documents(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score_texts`` with every fifth document held out, and ``held_out``."""
    held_out = HELD_OUT.format(id=f"`{id_col}`")
    scored = score_texts(docs, f"NOT ({held_out})", folder, id_col, text_col)
    return scored.select(id_col, F.expr(held_out).alias("held_out"), *[c for c in scored.columns if c != id_col])
