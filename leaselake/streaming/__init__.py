"""Structured Streaming jobs: incremental bronze ingestion and live counts.

Both jobs keep exact de-duplication state with no watermark (a repeat or a
late entry may arrive at any time). The state grows with the data, so it
lives in RocksDB on each executor's local disk, not in executor memory, and
its changes are saved to the checkpoint location. A checkpoint keeps the
provider it was created with.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB for queries started from now on."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
