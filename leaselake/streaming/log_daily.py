"""Running count of operations-log entries per day, from a stream.

Log entries arrive roughly in ``log_id`` order, but some are late: their
``logged_at`` is hours to weeks earlier than entries already seen. The count
per calendar day must include them whenever they arrive, so the aggregate
keeps its per-day state with no watermark (one row per day: the state grows
with the time span, not with the number of entries) and is emitted in
``complete`` mode. Exact repeats count once: entries are deduplicated on
their identity (``log_id`` with its time) before counting.

Each micro-batch replaces the daily table with the complete result
(``foreachBatch`` overwrite, bounded by the number of days), so a rerun of a
batch after a failure writes the same table again. Progress and state are in
the checkpoint location; a restart resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from leaselake.streaming import use_rocksdb_state_store

#: Reference SQL (DuckDB dialect) of the final daily table over ``rent_log``.
STREAMING_LOG_DAILY_SQL = """
SELECT CAST(logged_at AS DATE) AS day, count(*) AS entries
FROM (SELECT DISTINCT log_id, logged_at FROM rent_log WHERE logged_at IS NOT NULL)
GROUP BY 1
"""


def daily_entries(log: DataFrame) -> DataFrame:
    """``(day, entries)``: distinct dated entries per calendar day of
    ``logged_at``; works on a batch or a streaming frame."""
    entries = log.where(F.col("logged_at").isNotNull()).dropDuplicates(["log_id", "logged_at"])
    return entries.groupBy(F.to_date("logged_at").alias("day")).agg(F.count(F.lit(1)).alias("entries"))


def start_log_daily_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_location: str,
    schema: StructType | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream from ``source_dir`` (Parquet files) keeping the
    daily table at ``table_dir`` up to date."""
    use_rocksdb_state_store(spark)
    schema = schema or spark.read.parquet(source_dir).schema
    counts = daily_entries(spark.readStream.schema(schema).parquet(source_dir))

    def replace_table(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_dir)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(replace_table)
        .option("checkpointLocation", checkpoint_location)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_log_daily_available(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_location: str,
    schema: StructType | None = None,
) -> None:
    """Process every log file not yet processed, then stop."""
    query = start_log_daily_stream(spark, source_dir, table_dir, checkpoint_location, schema, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"log stream failed: {query.exception()}")
