"""URL allow and block rules by a sort-merge range join.

A host's labels in reverse order, each closed by a mark, make a key under
which a host and all its subdomains lie in one interval. URLs are sorted by
that key and swept together with the rules' intervals: a stack holds the
rules whose intervals are open, from the widest to the narrowest, and only
those are tried on a URL.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from leaselake.llm.texts import map_arrow

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Closes each label of a key; it sorts before every character of a host.
CLOSE = "\x01"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for URLs on ``host`` or a subdomain whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def key(self) -> str:
        return CLOSE.join(reversed(self.host.split("."))) + CLOSE

    def __str__(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL as it is written; both are
    empty without ``://`` or where the URL is null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


class Sweep:
    """Finds the longest fitting rule for URLs that come in key order."""

    def __init__(self, rules: Sequence[UrlRule]):
        self.rules = sorted(rules, key=lambda r: (r.key.encode(), r.path))
        self.keys = [r.key.encode() for r in self.rules]
        self.next, self.open = 0, []

    def start(self, key: bytes) -> None:
        """Open the rules whose intervals hold ``key``, the first of a part:
        those of its own host and of each host above it."""
        self.next = bisect_right(self.keys, key)
        ends = [i + 1 for i, byte in enumerate(key) if byte == ord(CLOSE)]
        for end in ends:
            last = bisect_right(self.keys, key[:end])
            first = last
            while first and self.keys[first - 1] == key[:end]:
                first -= 1
            self.open += range(first, last)

    def find(self, key: bytes, path: str) -> UrlRule | None:
        while self.next < len(self.keys) and self.keys[self.next] <= key:
            self._close(self.keys[self.next])
            self.open.append(self.next)
            self.next += 1
        self._close(key)
        fits = [self.rules[i] for i in self.open if path.startswith(self.rules[i].path)]
        return max(fits, key=lambda r: (len(str(r)), len(r.host), r.verdict), default=None)

    def _close(self, key: bytes) -> None:
        while self.open and not key.startswith(self.keys[self.open[-1]]):
            self.open.pop()


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], otherwise: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` for each row.

    The longest fitting rule decides (of equally long ones that with the
    longer host, then ``block``); without one ``rule`` is null and the
    verdict ``otherwise``. Null or malformed URLs have an empty host, which
    no rule fits. Repeated rows are each judged; other columns are ignored.
    ``rules`` is a list the caller holds, so it is sent to every task.
    """
    host, path = url_parts(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    key = F.concat(F.array_join(F.reverse(F.split("host", r"\.", -1)), CLOSE), F.lit(CLOSE))
    rows = rows.withColumn("key", F.encode(key, "UTF-8"))
    # The path and id split a host that many pages share between tasks.
    rows = rows.repartitionByRange("key", "path", "id").sortWithinPartitions("key")
    schema = StructType([*rows.schema.fields[:3], StructField("rule", StringType()), StructField("verdict", StringType())])
    rules = list(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sweep = None
        for batch in batches:
            found = []
            for where, path in zip(batch.column("key").to_pylist(), batch.column("path").to_pylist()):
                if sweep is None:
                    sweep = Sweep(rules)
                    sweep.start(where)
                found.append(sweep.find(where, path))
            names = pa.array([None if r is None else str(r) for r in found], pa.string())
            verdicts = pa.array([otherwise if r is None else r.verdict for r in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], names, verdicts], names=schema.names)

    return map_arrow(rows, run, schema).withColumnRenamed("id", id_col)
