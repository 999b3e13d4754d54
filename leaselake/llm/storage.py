"""Files that tasks write and read themselves, on any shared file system.

Paths are URIs as Spark takes them (``file:``, ``hdfs:``, ``s3a:``, ``gs:``).
A task writes under a name no other attempt uses and reports that name in
its rows, so a lost or repeated task leaves at most an unread file.
"""

from __future__ import annotations

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    for hadoop_name in ("s3a://", "s3n://"):
        uri = uri.replace(hadoop_name, "s3://", 1) if uri.startswith(hadoop_name) else uri
    return fs.FileSystem.from_uri(uri)


def create(uri: str) -> pa.NativeFile:
    """A new file for writing; missing folders are made."""
    system, path = _resolve(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def publish(made: str, name: str) -> None:
    """Give the finished file ``made`` its final name; of several attempts at
    the same file, the last one stays."""
    system, path = _resolve(made)
    system.move(path, _resolve(name)[1])


def exists(uri: str) -> bool:
    system, path = _resolve(uri)
    return system.get_file_info(path).type == fs.FileType.File


def open_random(uri: str) -> pa.NativeFile:
    """A file for reads at any position; a local file is mapped into memory."""
    system, path = _resolve(uri)
    return pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path)


def delete_table(spark: SparkSession, path: str) -> None:
    """Delete a table's folder; only for intermediate tables that the caller wrote in this run."""
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
