"""WARC archives as seekable Zstandard files.

Records are grouped into frames that decompress on their own. A seek table
at the end of the file (a skippable frame, as the Zstandard seekable format
lays it down) gives each frame's size, and an index row for each record
gives its frame and its place in the frame's bytes, so one record is read
by decompressing one frame. A payload that another record holds already is
not stored again: its record is a revisit that names the one that has it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from leaselake.llm.storage import create, open_random
from leaselake.llm.texts import map_arrow

#: Bytes of records after which a frame is closed.
FRAME_BYTES = 1 << 18
#: Bytes of records after which a file is closed.
FILE_BYTES = 1 << 30
#: WARC-Date of records whose source has no time of its own.
UNDATED = "1970-01-01T00:00:00Z"

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page: object) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def warc_record(page: object, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One record; with ``refers_to`` (a record id) a revisit, without payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    head = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id(page),
        "WARC-Date": UNDATED,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        head |= {"WARC-Refers-To": refers_to, "WARC-Profile": _SAME_PAYLOAD}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of the record that starts ``data``."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


class FrameWriter:
    """A seekable Zstandard file of whole records."""

    def __init__(self, uri: str):
        self.uri, self.sink = uri, create(uri)
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frame, self.table, self.size = bytearray(), [], 0

    def add(self, record: bytes) -> tuple[int, int]:
        """The frame of the record and its place in the frame's bytes."""
        if len(self.frame) >= FRAME_BYTES:
            self._flush()
        at = len(self.frame)
        self.frame += record
        self.size += len(record)
        return len(self.table), at

    def _flush(self) -> None:
        packed = self.compressor.compress(bytes(self.frame))
        self.sink.write(packed)
        self.table.append((len(packed), len(self.frame)))
        self.frame = bytearray()

    def close(self) -> None:
        if self.frame:
            self._flush()
        rows = b"".join(struct.pack("<II", *sizes) for sizes in self.table)
        self.sink.write(struct.pack("<II", _SKIPPABLE, len(rows) + 9) + rows)
        self.sink.write(struct.pack("<IBI", len(self.table), 0, _SEEKABLE))
        self.sink.close()


class FrameReader:
    """Reads records of a seekable file by frame and place."""

    def __init__(self, uri: str):
        self.file = open_random(uri)
        size = self.file.size()
        self.file.seek(size - 9)
        frames, _, magic = struct.unpack("<IBI", self.file.read(9))
        if magic != _SEEKABLE:
            raise ValueError(f"no seek table in {uri}")
        self.file.seek(size - 9 - 8 * frames)
        self.starts, at = [], 0
        for packed, _ in struct.iter_unpack("<II", self.file.read(8 * frames)):
            self.starts.append((at, packed))
            at += packed
        self.frame: tuple[int, bytes] = (-1, b"")

    def record(self, frame: int, at: int) -> memoryview:
        if self.frame[0] != frame:
            start, packed = self.starts[frame]
            self.file.seek(start)
            self.frame = (frame, zstandard.ZstdDecompressor().decompress(self.file.read(packed)))
        return memoryview(self.frame[1])[at:]


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record for each row of ``pages`` to archives in ``folder`` and
    return the index, kept as Parquet beside them: ``id_col``, ``file``,
    ``frame`` and ``at``.

    Of rows with equal payloads, that with the largest id holds the payload
    and the others revisit it; if the row is repeated, each copy holds it. A
    null payload is an empty one. Rows with a null id revisit others, or
    hold the payload where all its ids are null. Other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    rows = rows.withColumn("sha1", F.sha1("html"))
    holders = rows.groupBy("sha1").agg(F.max("id").alias("holder"), F.count(F.lit(1)).alias("n"))
    # Only repeated payloads are looked up; adaptive execution splits a payload that many pages share.
    holders = holders.where("n > 1 AND holder IS NOT NULL").drop("n")
    rows = rows.join(holders, "sha1", "left").select(
        "id", "url", "html", F.when(~F.col("id").eqNullSafe(F.col("holder")), F.col("holder")).alias("refers_to")
    )
    schema = StructType(
        [StructField("id", rows.schema["id"].dataType), StructField("file", StringType())]
        + [StructField(n, LongType()) for n in ("frame", "at")]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            places = []
            for page, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if writer is not None and writer.size >= FILE_BYTES:
                    writer.close()
                    writer = None
                writer = writer or FrameWriter(f"{folder}/archive/{uuid.uuid4().hex}.warc.zst")
                payload = html.encode()
                target = None if refers_to is None else record_id(refers_to)
                places.append((writer.uri, *writer.add(warc_record(page, url, payload, base32_sha1(payload), target))))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*places), (pa.string(), pa.int64(), pa.int64()))]
            if places:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)
        if writer is not None:
            writer.close()

    map_arrow(rows, run, schema).withColumnRenamed("id", id_col).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_archive(index: DataFrame, id_col: str = "page_id") -> DataFrame:
    """For each record of ``index``, read back from its archive: the size and
    digest of the full payload, ``record_type`` and ``refers_to`` (the id a
    revisit names). Payloads that are stored are digested anew."""
    rows = index.select(F.col(id_col).alias("id"), "file", "frame", "at")
    texts = [StructField(n, StringType()) for n in ("payload_digest", "record_type", "refers_to")]
    schema = StructType([rows.schema["id"], StructField("payload_bytes", LongType()), *texts])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, archive = None, None
        for batch in batches:
            found = []
            for name, frame, at in zip(*(batch.column(c).to_pylist() for c in ("file", "frame", "at"))):
                if name != uri:
                    uri, archive = name, FrameReader(name)
                data = archive.record(frame, at)
                head, http, payload = parse_record(bytes(data[: _record_size(data)]))
                kind, target = head["WARC-Type"], head.get("WARC-Refers-To")
                digest = base32_sha1(payload) if kind == "response" else head["WARC-Payload-Digest"].removeprefix("sha1:")
                target = target and target.removeprefix("<urn:page:").removesuffix(">")
                found.append((int(http["Content-Length"]), digest, kind, target))
            columns = [pa.array(c, pa.int64() if i == 0 else pa.string()) for i, c in enumerate(zip(*found))]
            if found:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    read = map_arrow(rows, run, schema)
    target = F.col("refers_to").cast(rows.schema["id"].dataType).alias("refers_to")
    return read.select(F.col("id").alias(id_col), "payload_bytes", "payload_digest", "record_type", target)


def _record_size(data: memoryview) -> int:
    """Bytes up to the end of the first record's block."""
    look = 1 << 12
    while (end := bytes(data[:look]).find(b"\r\n\r\n")) < 0:
        look *= 2
    head = bytes(data[:end])
    return end + 4 + int(head.rpartition(b"Content-Length: ")[2].split(b"\r\n")[0])
