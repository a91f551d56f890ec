"""Shared pieces of the streaming jobs: sources, triggers and where state is kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# State that grows with the stream lies on disk, with bounded memory for all of a worker's state.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def landing_stream(spark: SparkSession, source_dir: str, schema: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``source_dir``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def with_trigger(writer: DataStreamWriter, processing_time: str | None) -> DataStreamWriter:
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer.trigger(availableNow=True)


def start_with_disk_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query whose state may outgrow memory.

    A query keeps the settings it starts with, so the session gets its own back.
    A restarted query goes on with the kind of state its checkpoint holds.
    """
    before = {key: spark.conf.get(key, None) for key in DISK_STATE}
    try:
        for key, value in DISK_STATE.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
