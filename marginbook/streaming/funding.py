"""Streaming daily funding per account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marginbook.functions import money as M
from marginbook.operators.cleaning import funding_parse
from marginbook.plans.batched_table import BatchedTable
from marginbook.sources import schemas
from marginbook.streaming.common import landing_stream, with_trigger


def daily_table(spark: SparkSession, out_dir: str) -> BatchedTable:
    return BatchedTable(spark, out_dir, ["account_id", "day"])


def start_daily_funding(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = 1,
                        processing_time: str | None = None) -> StreamingQuery:
    """Daily net funding per account, updated as payments land, however late.

    A streaming aggregation keeps the exact running sum per account and day
    in the checkpointed state store (no watermark: any earlier day may still
    change); each micro-batch upserts the days it changed, rounded half to
    even to 10 places and labelled by sign.
    """
    parsed = funding_parse(landing_stream(spark, source_dir, schemas.FUNDING_PAYMENTS,
                                          max_files_per_trigger))
    sums = (parsed.where(F.col("day").isNotNull())
            .groupBy("account_id", "day")
            .agg(F.sum("payment_value").alias("total")))
    table = daily_table(spark, out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        amount = F.bround(F.coalesce(F.col("total"), M.zero()), 10).cast(M.MONEY)
        rows = (batch.select("account_id", "day", amount.alias("amount"))
                .select("account_id", "day", "amount",
                        F.when(F.col("amount") < 0, F.lit(M.MARGIN_FEE))
                        .otherwise(F.lit(M.LENDING_INTEREST)).alias("label"),
                        F.lit(M.USDC).alias("currency"), F.lit(M.FUNDING).alias("description")))
        table.upsert(rows, str(batch_id))

    writer = (sums.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    return with_trigger(writer, processing_time).start()
