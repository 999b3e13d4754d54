"""Incremental bronze ingestion of lease files with Structured Streaming.

New Parquet files in a landing folder are read as a stream and go through
the same bronze steps as the batch job (``plans.bronze.bronze_rows``):
required fields, contract types, text cleaning and removal of exact repeats.
The repeat removal is a streaming ``dropDuplicates`` over every data column,
so a copy that arrives in a later file than its first copy is still dropped;
its state (one entry per distinct row) lives in the state store, partitioned
like a shuffle, and is saved with the query's progress in the checkpoint
location. Lineage is stamped per micro-batch, so ``processing_date`` and
``batch_id`` record when each batch was processed.

The file sink writes each micro-batch exactly once (its own metadata log
lists the committed files), and a restart with the same checkpoint location
resumes after the last committed batch: nothing is lost or written twice.
For large state, set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider before the first start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from leaselake.contracts import LEASE, TableSpec
from leaselake.plans.bronze import bronze_rows
from leaselake.streaming import use_rocksdb_state_store


def bronze_stream(raw: DataFrame, spec: TableSpec = LEASE, ascii_only: bool = False) -> DataFrame:
    """The bronze rows of a streaming source, lineage stamped per micro-batch
    (the batch id is the micro-batch time as UTC ``yyyyMMdd_HHmmss``)."""
    rows = bronze_rows(raw, spec, ascii_only)
    now = F.current_timestamp()
    return rows.withColumns(
        {
            "processing_date": now,
            "source_layer": F.lit("landing"),
            "source_file": F.lit(spec.name),
            "batch_id": F.date_format(F.to_utc_timestamp(now, F.current_timezone()), "yyyyMMdd_HHmmss"),
        }
    )


def start_bronze_stream(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_location: str,
    schema: StructType | None = None,
    spec: TableSpec = LEASE,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream from ``source_dir`` (Parquet files) to ``sink_dir``.

    ``schema`` defaults to that of the files present at start.
    ``available_now`` processes what is there, in as many micro-batches as
    ``max_files_per_trigger`` requires, and stops; otherwise the query runs
    every ``processing_time`` (or as soon as files arrive).
    """
    use_rocksdb_state_store(spark)
    schema = schema or spark.read.parquet(source_dir).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    out = bronze_stream(reader.parquet(source_dir), spec)
    writer = out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_location)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(sink_dir)


def run_bronze_stream_available(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_location: str,
    schema: StructType | None = None,
    spec: TableSpec = LEASE,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every file not yet processed, then stop (a scheduled run)."""
    query = start_bronze_stream(
        spark, source_dir, sink_dir, checkpoint_location, schema, spec, max_files_per_trigger, available_now=True
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"bronze stream failed: {query.exception()}")
