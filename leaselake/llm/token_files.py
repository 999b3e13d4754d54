"""Token ids in Arrow files whose batches hold fixed-size lists.

Each file is a run of equal-length sequences: one column of ids and one of
masks, both fixed-size lists, so sequence ``k`` lies at a computed place and
is read without copying, straight from the mapped file. Documents follow
each other in one stream, each closed by an end id; only the last sequence
of a file is padded, and its mask says where. An index row per document
tells its file and its place in the stream.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from leaselake.llm.storage import create, open_random
from leaselake.llm.texts import map_arrow

#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 800_000
#: Marks that may follow a word's letters.
MARKS = ".,;:!?|*#&%$"
#: Sequences in a record batch; what a writer holds in memory.
BATCH_SEQUENCES = 256


class WordEncoder(dict):
    """Ids of whole texts, as little-endian bytes, from a byte-level BPE file.

    Such a tokenizer splits before every single space and around every
    single line end, so a text's ids are those of its words, each with the
    space or line end before it. As a mapping, it holds the ids of the words
    met so far. Texts with longer white space, or that spell a special
    token, are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.long_space = re.compile(r"\s\s(?:\s|\Z)")

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        plain = word.rstrip(MARKS)
        if plain != word and plain[-1:].isalpha():  # letters and marks never share a token
            ids = self[plain] + self.marks(word[len(plain) :])
        else:
            ids = self.encode(word if word[:1] == "\n" else " " + word)
        self[word] = ids
        return ids

    def marks(self, tail: str) -> bytes:
        key = "\0" + tail  # no word starts so: a zero byte is encoded with its text
        if key not in self:
            self[key] = self.encode(tail)
        return self[key]

    def __call__(self, text: str) -> bytes:
        if self.long_space.search(text) or "\0" in text or any(s in text for s in self.special):
            return self.encode(text)
        first, *rest = text.replace("\n", " \n").split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=4)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


class SequenceWriter:
    """Packs ids into sequences and writes a record batch when enough are full."""

    def __init__(self, uri: str, dtype: np.dtype, length: int):
        self.length, self.dtype = length, dtype
        ids = pa.list_(pa.uint16() if dtype.itemsize == 2 else pa.uint32(), length)
        self.schema = pa.schema({"input_ids": ids, "mask": pa.list_(pa.bool_(), length)})
        self.sink = create(uri)
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.held, self.waiting, self.written = [], 0, 0

    def add(self, ids: bytes) -> None:
        self.held.append(ids)
        self.waiting += len(ids) // self.dtype.itemsize
        self.written += len(ids) // self.dtype.itemsize
        if self.waiting >= BATCH_SEQUENCES * self.length:
            self._flush(BATCH_SEQUENCES)

    def _flush(self, each: int) -> None:
        flat = np.frombuffer(b"".join(self.held), self.dtype)
        step = each * self.length
        while len(flat) >= step:
            self._write(flat[:step], step)
            flat = flat[step:]
        self.held, self.waiting = [flat.tobytes()], len(flat)

    def _write(self, flat: np.ndarray, real: int) -> None:
        columns = [flat, np.arange(len(flat)) < real]
        self.file.write_batch(
            pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(pa.array(c), self.length) for c in columns], schema=self.schema
            )
        )

    def close(self) -> None:
        flat = np.frombuffer(b"".join(self.held), self.dtype)
        if len(flat):
            self._write(np.pad(flat, (0, -len(flat) % self.length)), len(flat))
        self.file.close()
        self.sink.close()


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    order: Sequence[str | Column] = ("doc_id",),
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_length: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Write the ids of every whole text to Arrow files in ``folder``, in the
    given order, and return the index, itself kept as Parquet beside them:
    ``id_col``, ``file``, ``part`` (files in order), ``at`` (ids before the
    document in its file) and ``n_tokens`` (its end id included).

    A null or empty text is an end id alone. Rows with equal ids each have
    an entry, and null ids come first. Other columns are ignored.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    named = {f"order{i}": k for i, k in enumerate(keys)}
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *[k.alias(n) for n, k in named.items()])
    ties = [F.xxhash64("text")]  # rows with equal keys keep one order if a task runs again
    rows = rows.repartitionByRange(*named).sortWithinPartitions(*named, *ties).select("id", "text")
    schema = StructType(
        [StructField("id", rows.schema["id"].dataType), StructField("file", StringType())]
        + [StructField(n, LongType()) for n in ("part", "at", "n_tokens")]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        uri = f"{folder}/tokens/{part:06d}-{uuid.uuid4().hex}.arrow"
        encode, writer = _encoder(tokenizer), None
        for batch in batches:
            if writer is None:
                writer = SequenceWriter(uri, encode.dtype, sequence_length)
                end = np.array([end_id], encode.dtype).tobytes()
            places = []
            for text in batch.column(1):
                places.append(writer.written)
                writer.add(encode(text.as_py() or "") + end)
            n = len(places)
            ends = np.array([*places[1:], writer.written][:n], np.int64)
            places = np.array(places, np.int64)
            columns = [batch.column(0), pa.array([uri] * n, pa.string()), pa.array([part] * n, pa.int64()), pa.array(places), pa.array(ends - places)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)
        if writer is not None:
            writer.close()

    map_arrow(rows, run, schema).withColumnRenamed("id", id_col).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


class TokenFile:
    """Random access to one file: any sequence, or any run of the id stream."""

    def __init__(self, uri: str):
        self.file = pa.ipc.open_file(open_random(uri))
        self.length = self.file.schema.field("input_ids").type.list_size
        self.step = BATCH_SEQUENCES * self.length
        self.batch: tuple[int, np.ndarray] = (-1, np.zeros(0))

    def _flat(self, k: int) -> np.ndarray:
        if self.batch[0] != k:
            self.batch = (k, self.file.get_batch(k).column(0).flatten().to_numpy(zero_copy_only=True))
        return self.batch[1]

    def ids(self, at: int, n: int) -> np.ndarray:
        """``n`` ids from place ``at`` of the stream; a view where one batch holds them."""
        pieces = []
        while n > 0:
            k, skip = divmod(at, self.step)
            pieces.append(self._flat(k)[skip : skip + n])
            if not len(pieces[-1]):
                raise ValueError(f"the file ends before place {at}")
            at, n = at + len(pieces[-1]), n - len(pieces[-1])
        return pieces[0] if len(pieces) == 1 else np.concatenate(pieces or [np.zeros(0, np.uint16)])


def read_checksums(index: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """For each document of ``index``, read back from its file: ``start`` (ids
    of all documents before it), ``n_tokens`` and ``ids_crc32`` (of its ids
    as little-endian unsigned 32-bit integers)."""
    ends = index.groupBy("part").agg(F.max(F.col("at") + F.col("n_tokens")).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    starts = ends.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    rows = index.join(starts, "part").select(
        F.col(id_col).alias("id"), (F.col("before") + F.col("at")).alias("start"), "n_tokens", "file", "at"
    )
    schema = StructType([*rows.schema.fields[:3], StructField("ids_crc32", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, file = None, None
        for batch in batches:
            sums = []
            for n, name, at in zip(*(batch.column(c).to_pylist() for c in ("n_tokens", "file", "at"))):
                if name != uri:
                    uri, file = name, TokenFile(name)
                sums.append(zlib.crc32(file.ids(at, n).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], names=schema.names)

    return map_arrow(rows, run, schema).withColumnRenamed("id", id_col)


def tokenizer_path(folder: str, file: str = "byte_bpe_50k.json") -> str:
    return os.path.join(folder, file)
