"""Whole texts inside Arrow batches: annotated columns and word hashes.

Operators that need more than Spark's built-in functions read their texts in
Arrow batches and work on the UTF-8 bytes of many documents at once with
numpy. Words are compared by 64-bit hashes of their bytes; two different
words share one with a chance of about one in 10^19.
"""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

#: Documents are worked on in groups of about this many bytes, which bounds
#: memory; a longer document is a group of its own.
GROUP_BYTES = 1 << 19

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


_served: set[str] = set()


def map_arrow(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """``df.mapInArrow(run, schema)``, where tasks can import this library
    though it is not installed on the executors: it is sent along once."""
    context = df.sparkSession.sparkContext
    if context.applicationId not in _served:
        package = Path(__file__).parents[1]
        target = Path(tempfile.mkdtemp()).resolve() / package.name
        context.addPyFile(shutil.make_archive(str(target), "zip", package.parent, package.name))
        _served.add(context.applicationId)
    return df.mapInArrow(run, schema)


def free_name(columns: Sequence[str], wanted: str) -> str:
    """``wanted``, with underscores appended until no column has that name."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def annotate(
    docs: DataFrame,
    text_col: str,
    measure: Callable[[pa.Array], list[pa.Array]],
    fields: StructType,
    keep: Sequence[str],
    into: str,
) -> DataFrame:
    """The columns ``keep`` of ``docs`` and a struct column ``into`` whose
    fields ``measure`` computes from the texts of each Arrow batch."""
    read = [*keep, *([] if text_col in keep else [text_col])]
    at = read.index(text_col)
    picked = docs.select(*[docs[c] for c in read])
    schema = StructType([*picked.schema.fields[: len(keep)], StructField(into, fields, False)])
    names, inner = [*keep, into], [f.name for f in fields.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.StructArray.from_arrays(measure(batch.column(at)), names=inner)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], found], names=names)

    return map_arrow(picked, run, schema)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offsets of each text in them
    (one more than texts); a null is an empty text."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[ends[0] : ends[-1]], ends - ends[0]


def groups(data: np.ndarray, offsets: np.ndarray, size: int = GROUP_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive documents of about ``size`` bytes: first, last (excluded),
    their bytes and their offsets in those bytes."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """64-bit hashes whose every bit depends on every bit of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 258, dtype=np.uint64) * _ODD)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        made = []
        for base in (_ODD, _INVERSE):
            row = np.full(n, base, np.uint64)
            row[0] = 1
            made.append(np.multiply.accumulate(row))
        if n > 2 * GROUP_BYTES:
            return made[0], made[1]
        _powers = (made[0], made[1])
    return _powers


class SpanHasher:
    """Hashes of any byte spans of ``data`` from one pass of prefix sums."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = _powers_to(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * power[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def byte_table(separators: bytes) -> np.ndarray:
    """What stands for each byte in words: 0 for a separator, else the byte
    plus one, with A-Z lower-cased."""
    table = np.arange(1, 257, dtype=np.uint16)
    table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words are runs of anything but ASCII white space.
SPACED = byte_table(bytes([0x20, *range(0x09, 0x0E)]))


def word_spans(is_word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of word bytes, none across documents, and
    the number of runs before each document (one more than documents)."""
    n = len(is_word)
    if not n:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    starts = is_word.copy()
    starts[1:] &= ~is_word[:-1] | edge[1:n]
    ends = is_word.copy()
    ends[:-1] &= ~is_word[1:] | edge[1:n]
    begin = np.flatnonzero(starts)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, offsets)


def hashed_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word and the number of words before each document. One
    very long document is read in pieces that end between words."""
    if len(offsets) == 2 and len(data) > 2 * GROUP_BYTES:
        pieces, at = [], 0
        while at < len(data):
            end = at + GROUP_BYTES
            while end < len(data) and table[data[end]]:
                end += 1
            piece = data[at:end]
            pieces.append(hashed_words(piece, np.array([0, 0, len(piece)]), table)[0])
            at = end
        words = np.concatenate(pieces)
        return words, np.array([0, len(words)])
    plain = table[data]
    starts, ends, before = word_spans(plain != 0, offsets)
    return SpanHasher(plain)(starts, ends), before


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive words (documents are not
    told apart)."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n].copy()
    for k in range(1, width):
        total = total * _ODD + words[k : k + n]
    return mix(total)


def owners(before: np.ndarray) -> np.ndarray:
    """The document of each word, from the words before each document."""
    return np.repeat(np.arange(len(before) - 1), np.diff(before))
