"""Streaming alerts over landing transfers."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marginbook.functions import money as M
from marginbook.functions.times import parse_iso, seconds_between
from marginbook.sources import schemas
from marginbook.streaming.common import landing_stream, with_trigger


def start_large_withdrawals(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                            threshold: str = "10000", max_files_per_trigger: int | None = 1,
                            processing_time: str | None = None) -> StreamingQuery:
    """One alert per USDC withdrawal of at least ``threshold``, whatever its status.

    Copies of a transfer alert once, however late they land: every alerted
    transfer_id stays in the query's state. The parquet sink and the checkpoint
    make every alert appear exactly once across restarts.
    """
    stream = landing_stream(spark, source_dir, schemas.TRANSFERS, max_files_per_trigger)
    created = parse_iso("created_at")
    alerts = (stream.where(F.col("type").isin(*M.WITHDRAWAL_TYPES)
                           & (F.col("debit_asset") == M.USDC)
                           & (F.col("debit_amount") >= F.lit(threshold).cast(M.MONEY)))
              .dropDuplicates(["transfer_id"])
              .select("transfer_id", "account_id", created.alias("created"), "type", "debit_amount",
                      M.blank_to_null("to_address").alias("to_address"),
                      seconds_between(created, F.col("ingested_at")).alias("delay")))
    writer = (alerts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", out_dir))
    return with_trigger(writer, processing_time).start()
