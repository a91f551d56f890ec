"""Streaming ingestion of uploaded export files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marginbook.operators.dedup import one_per_key
from marginbook.plans.keyed_table import KeyedTable
from marginbook.sources import schemas
from marginbook.sources.export_files import INGEST_COLUMNS, REJECT_COLUMNS, classified_lines
from marginbook.streaming.common import landing_stream, with_trigger


def ingest_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, os.path.join(out_dir, "rows"), ["file_id", "line_no"])


def reject_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, os.path.join(out_dir, "rejects"), ["file_id", "line_no"])


def seen_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, os.path.join(out_dir, "seen_files"), ["file_id"])


def start_export_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = 1,
                        processing_time: str | None = None) -> StreamingQuery:
    """Parse each uploaded file once into typed rows and a quarantine of bad lines.

    Files already recorded as seen are skipped; a file's rows and rejects are
    written before the file is recorded, and both writes are keyed by (file,
    line), so a replayed micro-batch neither loses nor repeats a line.
    """
    rows_t, rejects_t, seen_t = ingest_table(spark, out_dir), reject_table(spark, out_dir), seen_table(spark, out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        bid = str(batch_id)
        files = one_per_key(batch, ["file_id"])
        if seen_t.exists():
            files = files.join(seen_t.read().select("file_id"), "file_id", "left_anti")
        lines = classified_lines(files).persist()
        try:
            rows_t.insert_new(lines.where(F.col("reason").isNull()).select(*INGEST_COLUMNS), bid)
            rejects_t.insert_new(lines.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS), bid)
        finally:
            lines.unpersist()
        seen_t.insert_new(files.select("file_id", "account_id", "file_name", "uploaded_at"), bid)

    writer = (landing_stream(spark, source_dir, schemas.EXPORT_FILES, max_files_per_trigger)
              .writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir))
    return with_trigger(writer, processing_time).start()
