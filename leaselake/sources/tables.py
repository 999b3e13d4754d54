"""Folders that hold one Parquet file or folder per table (``{dir}/{name}.parquet``)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from leaselake.contracts import ALL_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder; columns are pruned and filters pushed to the scan."""
    return spark.read.parquet(table_path(folder, name))


class TableFolder(Mapping[str, DataFrame]):
    """Tables of a folder by name, each resolved on first use (resolving a
    Parquet table reads its footers, so a job touching three tables does
    not pay for eight)."""

    def __init__(self, spark: SparkSession, folder: str, names: Iterable[str]):
        self.spark = spark
        self.folder = folder
        self._names = list(names)
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_tables(spark: SparkSession, folder: str, names: Iterable[str] | None = None) -> TableFolder:
    """The tables ``names`` of a folder (default: every rental table, the log
    included), read lazily by name."""
    names = [t.name for t in ALL_TABLES] if names is None else list(names)
    return TableFolder(spark, folder, names)
