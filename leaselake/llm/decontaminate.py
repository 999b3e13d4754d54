"""Benchmark decontamination with suffix arrays of the training text.

Each task sorts the suffixes of its share of the documents by their next
words and looks up every suffix of the benchmark in that array by binary
search. What it finds are verbatim matches with their places; from them come
the words that a document shares with the benchmark, the items they belong
to and the longest match. Suffixes that cannot match, because no benchmark
text holds their first two words in a row, are left out of the arrays.

The benchmark is kept as a few files of bounded size, which tasks load one
after the other, so it may outgrow memory.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from leaselake.llm.storage import create, exists, open_random, publish
from leaselake.llm.texts import annotate, byte_table, free_name, groups, hashed_words, map_arrow, owners, utf8

#: Words are runs of digits, letters and bytes beyond ASCII.
ALPHANUMERIC = byte_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
#: Consecutive words that make a match.
WINDOW = 13
#: Benchmark text in one file.
BLOCK_BYTES = 32 << 20

FIELDS = StructType(
    [StructField(n, LongType()) for n in ("n_words", "n_hit", "longest_match", "n_items")] + [StructField("items_sha256", StringType())]
)


class BenchmarkBlock:
    """The suffixes of some benchmark items, ready to be looked up."""

    def __init__(self, ids: Sequence[object], texts: pa.Array, window: int):
        words, before = hashed_words(*utf8(texts), ALPHANUMERIC)
        self.window, self.ids = window, [None if i is None else str(i) for i in ids]
        self.vocabulary = np.unique(words)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(self.vocabulary & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
        codes, owner = self.codes(words), owners(before)
        sizes = np.minimum(np.diff(before), window)
        self.starts = np.flatnonzero(np.arange(len(words)) + sizes[owner] <= before[1:][owner])
        self.item, self.sizes = owner[self.starts], sizes[owner[self.starts]]
        low = suffix_keys(codes, self.starts, self.starts + self.sizes, window)
        high = low.copy()
        high[np.arange(window) >= self.sizes[:, None]] = 0xFFFFFFFF
        self.low, self.high = as_text(low), as_text(high)
        self.pairs = np.unique(self.pair(low[:, 0], low[:, 1] if window > 1 else low[:, 0]))
        self.single = np.unique(low[self.sizes == 1, 0])

    def codes(self, words: np.ndarray) -> np.ndarray:
        """Words as positions in the benchmark's vocabulary, from 1; 0 for others."""
        codes = np.zeros(len(words), np.uint32)
        maybe = np.flatnonzero(self.seen[(words & np.uint64((1 << 20) - 1)).astype(np.int64)])
        if len(maybe):
            at = np.minimum(np.searchsorted(self.vocabulary, words[maybe]), len(self.vocabulary) - 1)
            codes[maybe] = np.where(self.vocabulary[at] == words[maybe], at + 1, 0)
        return codes

    @staticmethod
    def pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64)

    def matches(self, words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``words`` and the numbers of the benchmark suffixes found there."""
        none = np.zeros(0, np.int64)
        codes = self.codes(words)
        candidates = np.flatnonzero(codes)
        if not len(candidates) or not len(self.starts):
            return none, none
        following = np.append(codes[1:], np.uint32(0))[candidates]
        fits = np.isin(self.pair(codes[candidates], following), self.pairs)
        if len(self.single):
            fits |= np.isin(codes[candidates], self.single)
        candidates = candidates[fits]
        stops = before[np.searchsorted(before, candidates, "right")]
        keys = as_text(suffix_keys(codes, candidates, stops, self.window))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first, last = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        found = np.flatnonzero(last > first)
        counts = (last - first)[found]
        steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return candidates[order[np.repeat(first[found], counts) + steps]], np.repeat(found, counts)


def suffix_keys(codes: np.ndarray, starts: np.ndarray, stops: np.ndarray, window: int) -> np.ndarray:
    """The next ``window`` codes from each start, 0 from its stop on."""
    places = starts[:, None] + np.arange(window)
    inside = places < np.asarray(stops)[:, None]
    return np.where(inside, codes[np.minimum(places, max(len(codes) - 1, 0))], 0).astype(np.uint32)


def as_text(keys: np.ndarray) -> np.ndarray:
    """Rows of codes as byte strings that sort as the codes do."""
    return np.ascontiguousarray(keys.astype(">u4")).view(f"S{4 * keys.shape[1]}").ravel()


@lru_cache(maxsize=2)
def _load(uri: str, window: int) -> BenchmarkBlock:
    table = pa.ipc.open_file(open_random(uri)).read_all().combine_chunks()
    texts = table.column("text").combine_chunks() if table.num_rows else pa.array([], pa.string())
    return BenchmarkBlock(table.column("id").to_pylist(), texts, window)


def store_benchmark(benchmark: DataFrame, folder: str, id_col: str = "item_id", text_col: str = "text") -> list[str]:
    """Write the items to files of about ``BLOCK_BYTES`` each and return their names."""
    items = benchmark.select(F.col(id_col).cast("string").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    kinds = pa.schema({"id": pa.string(), "text": pa.string()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = f"{folder}/made/{uuid.uuid4().hex}.arrow"
        with create(made) as sink, pa.ipc.new_file(sink, kinds) as file:
            for batch in batches:
                file.write_batch(pa.RecordBatch.from_arrays([c.cast(pa.string()) for c in batch.columns], schema=kinds))
        publish(made, names[TaskContext.get().partitionId()])
        yield pa.RecordBatch.from_pydict({"done": [True]})

    names = [f"{folder}/made/block-{i}.arrow" for i in range(1 + size // BLOCK_BYTES)]
    map_arrow(items.repartition(len(names)), run, "done boolean").write.format("noop").mode("overwrite").save()
    return [name for name in names if exists(name)]  # a part without items may have no file


def match_benchmark(
    docs: DataFrame, blocks: Sequence[str], keep: Sequence[str], into: str, text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """The columns ``keep`` and a struct ``into``: words of the text, those
    inside a match, words of the longest match, items that match, and the
    SHA-256 of their ids (sorted as text, joined by commas).

    A match is ``window`` consecutive words of an item, or a whole shorter
    item. Texts without words match nothing. An item without an id marks
    words but is not listed.
    """
    blocks = list(blocks)

    def measure_group(data: np.ndarray, offsets: np.ndarray) -> list[list]:
        words, before = hashed_words(data, offsets, ALPHANUMERIC)
        n, hits = len(offsets) - 1, np.zeros(len(words) + 1, np.int64)
        longest, items = np.zeros(n, np.int64), [set() for _ in range(n)]
        for uri in blocks:
            block = _load(uri, window)
            places, found = block.matches(words, before)
            if not len(places):
                continue
            sizes = block.sizes[found]
            np.add.at(hits, places, 1)
            np.add.at(hits, places + sizes, -1)
            doc = np.searchsorted(before, places, "right") - 1
            for d, i in np.unique(np.stack([doc, block.item[found]]), axis=1).T.tolist():
                if block.ids[i] is not None:
                    items[d].add(block.ids[i])
            # Matches on one diagonal at consecutive places are parts of a longer one.
            order = np.lexsort([places, block.starts[found] - places])
            p, diagonal = places[order], (block.starts[found] - places)[order]
            fresh = np.append(True, (np.diff(p) != 1) | (np.diff(diagonal) != 0))
            begins = np.maximum.accumulate(np.where(fresh, np.arange(len(p)), 0))
            np.maximum.at(longest, doc[order], p - p[begins] + sizes[order])
        inside = np.append(0, np.cumsum(np.cumsum(hits[:-1]) > 0))
        digests = [hashlib.sha256(",".join(sorted(found)).encode()).hexdigest() for found in items]
        return [np.diff(before), np.diff(inside[before]), longest, np.array([len(i) for i in items], np.int64), digests]

    def measure(texts: pa.Array) -> list[pa.Array]:
        parts = [measure_group(data, offsets) for _, _, data, offsets in groups(*utf8(texts))]
        if not parts:
            return [pa.array([], f) for f in [pa.int64()] * 4 + [pa.string()]]
        return [pa.array(np.concatenate(c)) for c in list(zip(*parts))[:4]] + [pa.array(sum((p[4] for p in parts), []), pa.string())]

    return annotate(docs, text_col, measure, FIELDS, keep, into)


def contaminated(found: str, percent: int = 5) -> Column:
    """Whether at least ``percent`` of the words of a text are inside matches."""
    return (F.col(f"{found}.n_hit") > 0) & (F.col(f"{found}.n_hit") * 100 >= F.col(f"{found}.n_words") * percent)


def report_contamination(docs: DataFrame, benchmark: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, what ``match_benchmark`` finds, and ``contaminated``, for each row."""
    into = free_name([id_col], "found")
    rows = match_benchmark(docs, store_benchmark(benchmark, folder), [id_col], into)
    return rows.select(id_col, *[F.col(f"{into}.{n}") for n in ("n_words", "n_hit", "n_items", "items_sha256")], contaminated(into).alias("contaminated"), F.col(f"{into}.longest_match"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    into = free_name(docs.columns, "found")
    rows = match_benchmark(docs, store_benchmark(benchmark, folder), docs.columns, into)
    return rows.where(~contaminated(into)).drop(into)
