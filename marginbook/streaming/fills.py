"""Streaming jobs over landing fills."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marginbook.functions import money as M
from marginbook.operators import positions
from marginbook.operators.cleaning import validate_fills
from marginbook.operators.ledgers import TRADE_LEDGER_COLUMNS, with_trade_columns
from marginbook.plans.batched_table import BatchedTable, GroupedTable
from marginbook.plans.incremental import changed_pairs
from marginbook.plans.resumed_loans import ResumedLoans
from marginbook.sources import schemas
from marginbook.streaming.common import landing_stream, start_with_disk_state, with_trigger

PAIR_GROUP = ["account_id", "pair"]


def _fills(spark, source_dir, max_files):
    return landing_stream(spark, source_dir, schemas.FILLS, max_files)


# Trade ledger -------------------------------------------------------------------

def ledger_table(spark: SparkSession, out_dir: str) -> BatchedTable:
    return BatchedTable(spark, os.path.join(out_dir, "trade_ledger"), ["fill_id"], first_holds=True)


def quarantine_table(spark: SparkSession, out_dir: str) -> BatchedTable:
    return BatchedTable(spark, os.path.join(out_dir, "quarantine"), ["fill_id"], first_holds=True)


def start_trade_ledger(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = 1,
                       processing_time: str | None = None) -> StreamingQuery:
    """Keep the trade ledger and the fill quarantine current as fills land.

    Each micro-batch appends its ledger rows, and the rejected fills to their
    quarantine, without going back over earlier ones. Copies of a written fill
    don't count when the tables are read, also when a batch is replayed after a
    restart.
    """
    ledger = ledger_table(spark, out_dir)
    quarantine = quarantine_table(spark, out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = validate_fills(batch).persist()
        try:
            valid = (checked.where(F.col("reason").isNull())
                     .select("fill_id", "account_id", "seq", "created", "market",
                             F.col("side_norm").alias("side"), "size", "price", "fee"))
            ledger.upsert(with_trade_columns(valid).select(*TRADE_LEDGER_COLUMNS), str(batch_id))
            bad = (checked.where(F.col("reason").isNotNull())
                   .select("fill_id", "account_id", "market", "created_at", "reason"))
            quarantine.upsert(bad, str(batch_id))
        finally:
            checked.unpersist()

    writer = (_fills(spark, source_dir, max_files_per_trigger).writeStream
              .foreachBatch(write).option("checkpointLocation", checkpoint_dir))
    return with_trigger(writer, processing_time).start()


# De-duplicated fill stream ----------------------------------------------------------

def start_fill_dedup(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = 1,
                     processing_time: str | None = None) -> StreamingQuery:
    """Pass every fill on once: later copies of a fill_id are dropped.

    Every fill_id stays in the query's state on disk, also across restarts, so files
    may land in any order and at any distance. The parquet sink commits each
    micro-batch exactly once.
    """
    stream = (_fills(spark, source_dir, max_files_per_trigger)
              .dropDuplicates(["fill_id"]))
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", out_dir))
    return start_with_disk_state(spark, with_trigger(writer, processing_time))


# Minute volume ----------------------------------------------------------------------

def minute_table(spark: SparkSession, out_dir: str) -> BatchedTable:
    return BatchedTable(spark, out_dir, ["market", "minute"])


def start_minute_volume(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = 1, processing_time: str | None = None,
                        lateness_minutes: int = 10) -> StreamingQuery:
    """Fills and notional per market and trade minute, leaving out fills that land late.

    A fill is late when it lands more than ``lateness_minutes`` after its
    trade time. Files themselves may arrive in any order, so ids and minutes
    stay in state without a time limit. Updated minutes are upserted into a
    keyed table.
    """
    valid = (validate_fills(_fills(spark, source_dir, max_files_per_trigger))
             .where(F.col("reason").isNull())
             .where(F.col("ingested_at") <= F.col("created") + F.expr(f"INTERVAL {lateness_minutes} MINUTES")))
    counted = (valid.dropDuplicates(["fill_id", "created"])
               .groupBy("market", F.window("created", "1 minute").alias("w"))
               .agg(F.count(F.lit(1)).alias("fills"),
                    F.sum("size").cast("decimal(30,10)").alias("size_sum"),
                    F.sum(F.col("size") * F.col("price")).cast(M.MONEY).alias("notional")))
    table = minute_table(spark, out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("market", F.col("w.start").alias("minute"), "fills", "size_sum", "notional")
        table.upsert(rows, str(batch_id))

    writer = (counted.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    return start_with_disk_state(spark, with_trigger(writer, processing_time))


# Positions and loans, revised as fills arrive -------------------------------------------

def landed_table(spark: SparkSession, out_dir: str) -> BatchedTable:
    return BatchedTable(spark, os.path.join(out_dir, "landed_fills"), ["fill_id"], first_holds=True)


def position_table(spark: SparkSession, out_dir: str) -> GroupedTable:
    return GroupedTable(spark, os.path.join(out_dir, "position_blocks"), PAIR_GROUP)


def loan_store(spark: SparkSession, out_dir: str) -> ResumedLoans:
    """Where :func:`start_loan_events` keeps its results; read them with ``loan_events()``."""
    return ResumedLoans(spark, os.path.join(out_dir, "loans"))


def _revise_positions(spark: SparkSession, out_dir: str):
    landed = landed_table(spark, out_dir)
    pos_table = position_table(spark, out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            bid = str(batch_id)
            landed.upsert(batch, bid)
            changed = changed_pairs(batch).persist()
            if changed.limit(1).count() == 0:
                return
            fills = landed.read().join(changed.select("account_id", "market"),
                                       ["account_id", "market"], "left_semi")
            pos_table.upsert(positions.position_blocks(positions.positioned_fills(fills)), bid)
            changed.unpersist()
        finally:
            batch.unpersist()

    return write


def start_position_blocks(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = 1,
                          processing_time: str | None = None) -> StreamingQuery:
    """Running positions and blocks per account and pair, revised when late fills arrive.

    Each micro-batch stores its fills, then recomputes only the pairs that
    received valid fills, over all their landed fills in seq order, and
    replaces those pairs' rows. A late fill with a low seq thereby revises the
    running sums and blocks of the fills after it.
    """
    writer = (_fills(spark, source_dir, max_files_per_trigger).writeStream
              .foreachBatch(_revise_positions(spark, out_dir))
              .option("checkpointLocation", checkpoint_dir))
    return with_trigger(writer, processing_time).start()


def start_loan_events(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = 1,
                      processing_time: str | None = None) -> StreamingQuery:
    """Margin loan and repayment events of all fills landed so far.

    Each micro-batch goes on from the stored summaries of the pairs it touches,
    so an open block's repayment follows its latest fill. A late fill renews
    the blocks after it, and those that no longer exist lose their events.
    """
    store = loan_store(spark, out_dir)
    writer = (_fills(spark, source_dir, max_files_per_trigger).writeStream
              .foreachBatch(lambda batch, number: store.apply(batch, f"{number:018d}"))
              .option("checkpointLocation", checkpoint_dir))
    return with_trigger(writer, processing_time).start()
