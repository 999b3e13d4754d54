"""Removing text that an earlier document has, by merged Burrows-Wheeler transforms.

Every string of ``LENGTH`` bytes holds an anchor: the k-gram with the lowest
hash in it. Equal strings have equal anchors, so only stretches whose anchor
occurs in several documents can repeat, and stretches with one anchor are
looked at together.

There, the stretches are cut into shards, each with its own Burrows-Wheeler
transform. The transforms are merged by refining their interleave: each pass
sorts the merged suffixes by their next leading bytes, using only those that
the transforms hold. They hold two bytes for each suffix, so a pass sorts by
two more bytes; after ``LENGTH / 2`` passes, suffixes that are still
together start with the same string, and the smallest document among them is
where that string was first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselake.llm.texts import SpanHasher, groups, map_arrow, mix, utf8

#: Bytes of a string that counts as repeated, an even number.
LENGTH = 50
#: Bytes of an anchor, and the number of places it can have in such a string.
ANCHOR, PLACES = 19, 32
#: Strings in one stretch, so a stretch has at most this many bytes more, less one.
STRETCH = 32
#: Bytes of stretches that are merged at once.
MERGED_BYTES = 1 << 20
SHARDS = 8
#: Documents are cut into stretches in groups of about this many bytes, which
#: stay in a processor's cache.
GROUP_BYTES = 1 << 16
#: Bytes of text whose anchors make a bucket, of text whose documents' anchors
#: are gathered at once, and of stretches sent at once.
BUCKET_BYTES, PART_BYTES, SENT_BYTES = 1 << 22, 1 << 24, 1 << 25
#: Anchors that a task packs at once.
SENT_ANCHORS = 1 << 20


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, start and number of strings of each stretch: a run of strings
    of one document with the same anchor, cut after ``STRETCH``."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = np.arange(len(data) - ANCHOR + 1)
    lowest = SpanHasher(data)(places, places + ANCHOR)
    width = 1
    while width < PLACES:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    doc_end = np.repeat(offsets[1:], np.diff(offsets))[:n]
    inside = np.arange(n) + LENGTH <= doc_end
    fresh = np.append(True, (lowest[1:] != lowest[:-1]) | (doc_end[1:] != doc_end[:-1]))
    run = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    starts = np.flatnonzero(inside & ((np.arange(n) - run) % STRETCH == 0))
    counts = np.minimum(np.diff(np.append(starts, n)), STRETCH)
    return lowest[starts], starts, np.minimum(counts, doc_end[starts] - LENGTH + 1 - starts)


class Shard:
    """The Burrows-Wheeler transform of some texts, given in ascending order,
    and where each of its suffixes lies. It has the two bytes before each
    suffix; before its start, a text goes on from its end. A text ends with a
    0; its bytes are raised by 1, which UTF-8 has room for."""

    def __init__(self, texts: list[bytes], first: int):
        sizes = np.array([len(t) + 1 for t in texts])
        flat = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).copy()
        ends = np.cumsum(sizes)
        flat += 1
        flat[ends - 1] = 0
        self.text = np.repeat(np.arange(len(texts)), sizes)
        self.offset = np.arange(len(flat)) - (ends - sizes)[self.text]
        width = int(sizes.max())
        place = np.arange(len(flat)) + self.text * width
        spaced = np.zeros(len(flat) + len(texts) * width, np.uint8)
        spaced[place] = flat
        suffixes = np.lib.stride_tricks.sliding_window_view(spaced, width)[place]
        order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
        last = np.where(self.offset == 0, ends[self.text], np.arange(len(flat))) - 1
        self.bytes = (flat[last[last]].astype(np.uint16) << 8 | flat[last])[order]
        self.text, self.offset = self.text[order] + first, self.offset[order]


def merge(shards: list[Shard], length: int) -> np.ndarray:
    """For the suffixes of all shards, one shard after the other, the number
    of the interval of suffixes with the same first ``length`` bytes."""
    source = np.repeat(np.arange(len(shards), dtype=np.uint8), [len(s.bytes) for s in shards])
    held = np.concatenate([s.bytes for s in shards])
    interval = np.zeros(len(held), np.int32)
    before = np.empty_like(held)
    for _ in range(length // 2):
        before[np.argsort(source, kind="stable")] = held
        order = np.argsort(before, kind="stable")
        source, sorted_, last = source[order], before[order], interval[order]
        interval[0] = 0
        np.cumsum((sorted_[1:] != sorted_[:-1]) | (last[1:] != last[:-1]), out=interval[1:])
    return interval[np.argsort(source, kind="stable")]


def first_documents(texts: list[bytes], docs: np.ndarray) -> list[np.ndarray]:
    """For each string of ``LENGTH`` bytes in each text, the smallest of
    ``docs`` whose text has it. ``texts`` are distinct and not shorter."""
    order = sorted(range(len(texts)), key=texts.__getitem__)
    step = -(-len(order) // SHARDS)
    parts = [order[i : i + step] for i in range(0, len(order), step)]
    shards = [Shard([texts[i] for i in part], k * step) for k, part in enumerate(parts)]
    interval = merge(shards, LENGTH)
    text = np.array(order)[np.concatenate([s.text for s in shards])]
    offset = np.concatenate([s.offset for s in shards])
    strings = np.array([len(t) - LENGTH + 1 for t in texts])
    whole = offset < strings[text]
    least = np.full(int(interval.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, interval[whole], docs[text[whole]])
    ends = np.cumsum(strings)
    found = np.empty(ends[-1], np.int64)
    found[(ends - strings)[text[whole]] + offset[whole]] = least[interval[whole]]
    return np.split(found, ends[:-1])


def lists(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[pa.ListArray]]:
    """The distinct ``keys``, in ascending order, and the values of each column that go with each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    bounds = pa.array(np.append(starts, len(keys)).astype(np.int32))
    return keys[starts], [pa.ListArray.from_arrays(bounds, pa.array(c[order])) for c in columns]


def shared_anchors(docs: DataFrame) -> DataFrame:
    """``doc`` and the ``anchors`` it shares with others.

    Anchors that several documents of a task have are known to be shared. To
    find the others, a task sends each of its anchors once, with one document,
    so a bucket of anchors has no more of one than there are senders. All that
    goes from one task to another is packed into a few rows.
    """
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, parts = 1 + size // BUCKET_BYTES, 1 + size // PART_BYTES

    def packed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        """One row for each part of the documents, with the anchors and their documents."""
        anchors, owners = (np.concatenate(c) for c in zip(*held))
        keys, columns = lists(owners % parts, anchors, owners)
        return pa.RecordBatch.from_arrays([pa.array(keys), *columns], names=["part", "anchors", "docs"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spread(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            anchors, owners = (np.concatenate(c) for c in zip(*held))
            order = np.lexsort([anchors, owners])
            anchors, owners = anchors[order], owners[order]
            new = np.append(True, (anchors[1:] != anchors[:-1]) | (owners[1:] != owners[:-1]))[: len(anchors)]
            anchors, owners = anchors[new], owners[new]
            _, one, which, counts = np.unique(anchors, return_index=True, return_inverse=True, return_counts=True)
            one, several = np.sort(one), counts[which] > 1
            for known, a, d, to in ((False, anchors[one], owners[one], anchors[one]), (True, anchors[several], owners[several], owners[several])):
                keys, columns = lists(to % buckets, a, d)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.full(len(keys), known)), *columns], names=["bucket", "known", "anchors", "docs"])

        held, waiting = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, _, data, offsets in groups(*utf8(batch.column(1)), GROUP_BYTES):
                found, starts, _ = stretches(data, offsets)
                held.append((found.view(np.int64), ids[first + np.searchsorted(offsets, starts, "right") - 1]))
                waiting += len(found)
                if waiting > SENT_ANCHORS:
                    yield from spread(held)
                    held, waiting = [], 0
        if held:
            yield from spread(held)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shared(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            anchors, owners = (np.concatenate(c) for c in zip(*held))
            order = np.argsort(anchors)
            anchors, owners = anchors[order], owners[order]
            starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])[: len(anchors)])
            if not len(starts):
                return anchors, owners
            several = np.minimum.reduceat(owners, starts) < np.maximum.reduceat(owners, starts)
            wanted = np.repeat(several, np.diff(np.append(starts, len(anchors))))
            return anchors[wanted], owners[wanted]

        held, bucket, ready = [], None, []
        for batch in batches:
            for row, (at, known) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                if at != bucket and held:
                    ready.append(shared(held))
                    held = []
                bucket = at
                (ready if known else held).append(tuple(batch.column(c)[row].values.to_numpy() for c in (2, 3)))
                if sum(len(a) for a, _ in ready) > SENT_ANCHORS:
                    yield packed(ready)
                    ready = []
        if held:
            ready.append(shared(held))
        if ready:
            yield packed(ready)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def by_document(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            anchors, owners = (np.concatenate(c) for c in zip(*held))
            keys, columns = lists(owners, anchors)
            return pa.RecordBatch.from_arrays([pa.array(keys), *columns], names=["doc", "anchors"])

        held, part = [], None
        for batch in batches:
            for row, at in enumerate(batch.column(0).to_pylist()):
                if at != part and held:
                    yield by_document(held)
                    held = []
                part = at
                held.append(tuple(batch.column(c)[row].values.to_numpy() for c in (1, 2)))
        if held:
            yield by_document(held)

    sent = map_arrow(docs, send, "bucket long, known boolean, anchors array<long>, docs array<long>")
    found = map_arrow(sent.repartition("bucket").sortWithinPartitions("bucket"), find, "part long, anchors array<long>, docs array<long>")
    return map_arrow(found.repartition("part").sortWithinPartitions("part"), gather, "doc long, anchors array<long>")


def shared_stretches(docs: DataFrame) -> DataFrame:
    """The stretches of ``docs`` (``doc``, ``text``, ``anchors``) that have one
    of the document's shared anchors: ``anchor``, ``stretch``, and the
    documents and places it has in one batch."""

    def distinct(parts: list[tuple]) -> pa.RecordBatch:
        anchors, owners, places = (np.concatenate(c) for c in list(zip(*parts))[:3])
        codes = pa.concat_arrays([p[3] for p in parts]).dictionary_encode()
        _, columns = lists(codes.indices.to_numpy(), owners, places)
        anchor = np.empty(len(codes.dictionary), np.int64)
        anchor[codes.indices.to_numpy()] = anchors
        return pa.RecordBatch.from_arrays([pa.array(anchor), codes.dictionary, *columns], names=["anchor", "stretch", "docs", "places"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts, size = batch.column(0).to_numpy(), [], 0
            for first, last, data, offsets in groups(*utf8(batch.column(1)), GROUP_BYTES):
                anchors, starts, counts = stretches(data, offsets)
                owner = np.searchsorted(offsets, starts, "right") - 1
                wanted = batch.column(2).slice(first, last - first)
                wanted_by = np.repeat(np.arange(last - first), wanted.value_lengths().to_numpy())
                # Another document's anchor would do no harm here.
                shared = np.isin(mix(anchors) + owner.view(np.uint64), mix(wanted.flatten().to_numpy().view(np.uint64)) + wanted_by.view(np.uint64))
                starts, owner, sizes = starts[shared], owner[shared], counts[shared] + LENGTH - 1
                ends = np.cumsum(sizes)
                text = data[np.arange(sizes.sum()) + np.repeat(starts - ends + sizes, sizes)]
                bounds = np.append(0, ends).astype(np.int32)
                cut = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(text)])
                parts.append((anchors[shared].view(np.int64), ids[first + owner], starts - offsets[owner], cut))
                size += len(text)
                if size > SENT_BYTES:
                    yield distinct(parts)
                    parts, size = [], 0
            if parts:
                yield distinct(parts)

    return map_arrow(docs, run, "anchor long, stretch binary, docs array<long>, places array<long>")


def spans_of(found: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document, start and stop of repeated text in the stretches ``found``,
    which are all that have their anchors."""
    found = found.combine_chunks()
    codes = found["stretch"].chunk(0).dictionary_encode()
    texts, code = codes.dictionary, codes.indices.to_numpy()
    held = found["docs"].chunk(0)
    docs, places = held.flatten().to_numpy(), found["places"].chunk(0).flatten().to_numpy()
    text = np.repeat(code, held.value_lengths().to_numpy())
    least = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(least, text, docs)
    strings = pc.binary_length(texts).to_numpy().astype(np.int64) - LENGTH + 1
    anchor = np.empty(len(texts), np.int64)
    anchor[code] = found["anchor"].to_numpy()
    _, which, counts = np.unique(anchor, return_inverse=True, return_counts=True)
    several = np.flatnonzero(counts[which] > 1)

    # The first document of each string, text by text; alone with its anchor, a text has one for all.
    firsts = np.repeat(least, strings)
    bounds = np.cumsum(strings) - strings
    if len(several):
        known = first_documents(texts.take(pa.array(several)).to_pylist(), least[several])
        sizes = strings[several]
        firsts[np.arange(sizes.sum()) + np.repeat(bounds[several] - np.cumsum(sizes) + sizes, sizes)] = np.concatenate(known)
    later = np.flatnonzero(np.minimum.reduceat(firsts, bounds)[text] < docs)
    whole = np.maximum.reduceat(firsts, bounds)[text[later]] < docs[later]
    all_of = later[whole]
    yield docs[all_of], places[all_of], places[all_of] + strings[text[all_of]] + LENGTH - 1
    partly = later[~whole]
    for k in range(0, len(partly), 1 << 16):
        some = partly[k : k + (1 << 16)]
        sizes = strings[text[some]] + 1  # and one that ends each
        ends = np.cumsum(sizes)
        row, offset = np.repeat(np.arange(len(some)), sizes), np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)
        again = firsts[np.minimum(bounds[text[some]][row] + offset, len(firsts) - 1)] < docs[some][row]
        again[ends - 1] = False
        edges = np.flatnonzero(np.diff(again, prepend=False))
        starts, stops = edges[::2], edges[1::2]
        at = some[row[starts]]
        yield docs[at], places[at] + offset[starts], places[at] + offset[stops] + LENGTH - 1


def repeated_spans(found: DataFrame) -> DataFrame:
    """``doc``, ``start`` and ``stop`` of text that a smaller document has."""

    def resolve(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in spans_of(pa.Table.from_batches(held)):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc", "start", "stop"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors = batch.column(0).to_numpy()
            if held and held[-1].column(0)[-1].as_py() != anchors[0] and size >= MERGED_BYTES:
                yield from resolve(held)
                held, size = [], 0
            # The last anchor of a batch can go on in the next one.
            last = int(np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))[-1])
            if last and size + batch.nbytes >= MERGED_BYTES:
                yield from resolve([*held, batch.slice(0, last)])
                held, size, batch = [], 0, batch.slice(last)
            held.append(batch)
            size += batch.nbytes
        if held:
            yield from resolve(held)

    together = found.repartition("anchor").sortWithinPartitions("anchor")
    return map_arrow(together, run, "doc long, start long, stop long")


def remove_repeats(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and
    ``kept`` (the remaining bytes) for each row of ``docs``.

    Removed is each byte inside a string of ``LENGTH`` bytes that also starts
    in a document with a smaller whole-number id. Null texts are empty.
    Rows with equal ids never remove text from each other, and rows without
    an id stay whole and remove nothing. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    named = rows.where("doc IS NOT NULL")
    shared_anchors(named).write.parquet(f"{folder}/anchors")
    anchors = spark.read.parquet(f"{folder}/anchors")
    spans = repeated_spans(shared_stretches(named.join(anchors, "doc").select("doc", "text", "anchors")))
    spans.groupBy("doc").agg(F.collect_set(F.struct("start", "stop")).alias("spans")).write.parquet(f"{folder}/spans")
    spans = spark.read.parquet(f"{folder}/spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = []
            for text, spans in zip(batch.column(1), batch.column(2).to_pylist()):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                steps = np.zeros(len(data) + 1, np.int64)
                for span in spans or ():
                    # Equal ids can belong to texts of different lengths.
                    if span["stop"] <= len(data):
                        steps[span["start"]] += 1
                        steps[span["stop"]] -= 1
                gone = np.cumsum(steps[:-1]) > 0
                left = data[~gone].tobytes()
                cut.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), hashlib.sha256(left).hexdigest(), left))
            kinds = [pa.int64()] * 3 + [pa.string(), pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*cut), kinds)] or [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    found = rows.join(spans, "doc", "left").select("doc", "text", "spans")
    schema = "doc long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return map_arrow(found, run, schema).withColumnRenamed("doc", id_col)
