"""The layered lake: ``{root}/{layer}/{table}`` on any Hadoop file system.

A table is a folder of versions. A write makes a new version beside the ones
before it and, when all its files are complete, publishes it by creating one
small file in ``_versions``. Readers take the newest published version, so
they find the last good table until the new one is complete; a write that
fails or is stopped midway leaves nothing that anybody reads, and the next
one needs no repair. A plan may read the table that it replaces.

A version can also replace only some parts of a table: its file then lists
folders of earlier versions for all other parts.

Earlier versions stay in place for readers that still use them;
``superseded`` lists the folders that the newest version no longer needs.
Audit records are the one append-only table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

LANDING, BRONZE, SILVER, GOLD, AUDIT = "landing", "bronze", "silver", "gold", "audit"
#: Folder of a table that names its published versions, and the column whose
#: values name the folders of a table's parts.
VERSIONS, PART = "_versions", "_part"


@dataclass(frozen=True)
class Lake:
    """A lake rooted at ``root`` storing tables in ``fmt`` (Parquet by
    default; any format Spark can read and write as files works, with
    ``options`` passed to every writer). Parquet and ORC files are compressed
    with Zstandard, which takes about a fourth less room than their default."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    #: Version folders that this object has written.
    written: list[str] = field(default_factory=list, compare=False)

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    # -- versions ---------------------------------------------------------------

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        small = {"compression": "zstd"} if self.fmt in ("parquet", "orc") else {}
        return df.write.format(self.fmt).options(**{**small, **self.options})

    def _files(self, path: str):
        """The Hadoop file system of ``path`` and the path as it takes it."""
        context = self.spark.sparkContext
        hadoop = context._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop.getFileSystem(context._jsc.hadoopConfiguration()), hadoop

    def _names(self, path: str) -> list[str]:
        files, folder = self._files(path)
        return sorted(s.getPath().getName() for s in files.listStatus(folder)) if files.exists(folder) else []

    def _newest(self, layer: str, table: str) -> str | None:
        published = [n for n in self._names(f"{self.path(layer, table)}/{VERSIONS}") if not n.startswith(".")]
        return published[-1] if published else None

    def folders(self, layer: str, table: str) -> list[str]:
        """The folders that hold the table's newest version; the table's own
        folder where no version was published (appended tables, and those
        that other tools wrote)."""
        base, newest = self.path(layer, table), self._newest(layer, table)
        if newest is None:
            return [base]
        files, path = self._files(f"{base}/{VERSIONS}/{newest}")
        stream = files.open(path)
        try:
            text = bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
        return [f"{base}/{name}" for name in json.loads(text)]

    def superseded(self, layer: str, table: str) -> list[str]:
        """Folders of earlier or unfinished versions that the newest one does
        not use. They can be deleted once no reader and no writer is at work."""
        base, used = self.path(layer, table), set(self.folders(layer, table))
        if used == {base}:
            return []
        versions = [f"{base}/{name}" for name in self._names(base) if not name.startswith("_")]
        parts = [f"{v}/{name}" for v in versions for name in self._names(v) if name.startswith(f"{PART}=")]
        whole = [v for v in versions if not any(p.startswith(f"{v}/") for p in parts)]
        return sorted(set(parts + whole) - used)

    def discard_superseded(self, layer: str, table: str) -> list[str]:
        """Delete those superseded folders that this object has written itself,
        and return the others, which earlier runs wrote and whoever runs the
        lake has to delete. No reader may be at work on them."""
        left = []
        for folder in self.superseded(layer, table):
            if any(folder == w or folder.startswith(f"{w}/") for w in self.written):
                files, path = self._files(folder)
                files.delete(path, True)
            else:
                left.append(folder)
        return left

    def _write_version(
        self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str], kept: Sequence[str] = (), in_parts: bool = False
    ) -> int:
        """Write ``df`` as a new version that also has the folders ``kept`` of
        earlier ones, publish it, and return the rows written."""
        base, newest = self.path(layer, table), self._newest(layer, table)
        number = int(newest.split("-")[0]) + 1 if newest else 1
        version = f"{number:010d}-{uuid.uuid4().hex[:12]}"
        try:
            writer = self._writer(df)
            (writer.partitionBy(*partition_by) if partition_by else writer).save(f"{base}/{version}")
            made = [version]
            if in_parts:
                made = [f"{version}/{n}" for n in self._names(f"{base}/{version}") if n.startswith(f"{PART}=")]
            rows = self._load([f"{base}/{m}" for m in made]).count() if made else 0
            folders = [*(k.removeprefix(f"{base}/") for k in kept), *made]
            if not folders:  # a file without rows keeps the columns of a table that has no parts left
                folders = [f"{version}/empty"]
                self._writer(df.drop(PART).limit(0)).save(f"{base}/{folders[0]}")
            self._publish(base, version, json.dumps(folders))
            self.written.append(f"{base}/{version}")
        except BaseException:
            files, path = self._files(f"{base}/{version}")
            files.delete(path, True)
            raise
        return rows

    def _publish(self, base: str, version: str, content: str) -> None:
        """Create the version's file under another name and rename it, so
        that no reader finds it half written."""
        files, draft = self._files(f"{base}/{VERSIONS}/.{version}")
        stream = files.create(draft, False)
        stream.write(content.encode())
        stream.close()
        if not files.rename(draft, self._files(f"{base}/{VERSIONS}/{version}")[1]):
            raise OSError(f"could not publish {base}/{version}")

    # -- tables -----------------------------------------------------------------

    def _load(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.format(self.fmt).load(list(folders))

    def read(self, layer: str, table: str) -> DataFrame:
        """The newest complete version of the table."""
        return self._load(self.folders(layer, table))

    def exists(self, layer: str, table: str) -> bool:
        try:
            self.read(layer, table).schema
        except AnalysisException:
            return False
        return True

    def overwrite(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        partition_by: Sequence[str] = (),
        rebalance: bool = False,
        sort_within: Sequence[str] = (),
    ) -> int:
        """Replace ``layer/table`` with ``df`` -- data and schema -- and
        return the number of rows written, counted in the new files (for
        Parquet, from their footers), so the plan runs once. Readers keep the
        version before until this one is complete; if the write fails, the
        error is raised and the table stays as it was.

        ``rebalance`` adds a rebalance hint so adaptive execution writes
        evenly sized files instead of many small ones. ``sort_within`` sorts
        each output partition (no shuffle), so Parquet row-group statistics
        on those columns let filtered reads skip row groups.
        """
        out = df.hint("rebalance") if rebalance else df
        out = out.sortWithinPartitions(*sort_within) if sort_within else out
        return self._write_version(out, layer, table, partition_by)

    def overwrite_parts(self, df: DataFrame, layer: str, table: str, part: str, only: Sequence[int] | None = None) -> int:
        """Replace the parts ``only`` of a table with ``df`` (default: all of
        it) and return the rows written. Column ``part`` of ``df`` tells the
        part of each row, a whole number; it is not stored. The other parts
        keep their files. A table that was not written in parts can only be
        replaced whole."""
        kept = []
        if only is not None:
            replaced = {f"{PART}={p}" for p in only}
            kept = [f for f in self.folders(layer, table) if f.rpartition("/")[2] not in replaced]
        rows = df.withColumnRenamed(part, PART).repartition(F.col(PART))
        return self._write_version(rows, layer, table, [PART], kept, in_parts=True)

    def in_parts(self, layer: str, table: str) -> bool:
        """Whether the newest version was written by ``overwrite_parts``."""
        return all(f.rpartition("/")[2].startswith(f"{PART}=") for f in self.folders(layer, table))

    def append(self, df: DataFrame, layer: str, table: str) -> None:
        self._writer(df).mode("append").save(self.path(layer, table))
