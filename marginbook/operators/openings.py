"""Histories that begin too late or have holes, found from the positions the exchange reports.

A running position taken from an incomplete history is off by what is missing.
Wherever the exchange states an account's position in a market, as it does
with every funding payment, that difference shows: at the first statement as
an opening position, later as trades missing since the statement before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions import money as M
from marginbook.operators.cleaning import unique_rows, valid_fill_rows
from marginbook.operators.ledgers import with_trade_columns
from marginbook.operators.scan import assign_buckets, partition_keys, running_sums

PAIR = ["account_id", "pair"]


def reported_positions(parsed_funding: DataFrame) -> DataFrame:
    """Positions stated with funding payments: account_id, pair, reported_at, size.

    Rows without a usable time state nothing. Copies of a row count once; of
    different sizes for the same instant the largest is taken.
    """
    return (parsed_funding.where(F.col("effective").isNotNull() & F.col("position_size").isNotNull())
            .groupBy("account_id", F.concat("market", F.lit("C")).alias("pair"), F.col("effective").alias("reported_at"))
            .agg(F.max("position_size").cast(M.QUANTITY).alias("size")))


def trade_amounts(fills: DataFrame) -> DataFrame:
    """Signed amount of every valid fill at its exact time: account_id, pair, created, amount."""
    return with_trade_columns(valid_fill_rows(unique_rows(fills, "fill_id"))).select(*PAIR, "created", "amount")


def positions_at(trades: DataFrame, instants: DataFrame, at: str) -> DataFrame:
    """Add ``position`` to ``instants``: the pair's trade amounts summed up to and including the time ``at``.

    Trades and instants are stacked in time order and summed along it, with hot
    pairs cut into time ranges, so no instant is joined with many trades.
    """
    extra = F.struct(*[c for c in instants.columns if c not in (*PAIR, at)], F.lit(True).alias("_asked"))
    asked = instants.select(*PAIR, F.col(at).alias("_at"), F.lit(1).alias("_kind"),
                            F.lit(0).cast(M.SIGNED_SIZE).alias("_amount"), extra.alias("_extra"))
    traded = trades.select(*PAIR, F.col("created").alias("_at"), F.lit(0).alias("_kind"), F.col("amount").alias("_amount"),
                           F.lit(None).cast(asked.schema["_extra"].dataType).alias("_extra"))
    both, info = assign_buckets(traded.unionByName(asked), traded.select(*PAIR, "_at"), PAIR, "_at")
    both = both.repartition(*partition_keys(PAIR, info))
    summed = running_sums(both, PAIR, ["_at", "_kind"], {"_position": F.col("_amount")}, info)
    return summed.where(F.col("_kind") == 1).select(
        *PAIR, F.col("_at").alias(at), "_extra.*", F.col("_position").cast(M.QUANTITY).alias("position")).drop("_asked")


def history_gaps(trades: DataFrame, reports: DataFrame) -> DataFrame:
    """Reports at which the amount missing from a history changes, and by how much.

    ``trades`` has account_id, pair, created and amount, ``reports`` one row per
    account_id, pair and reported_at with the true size. ``previous_at`` is
    null at a pair's first report, where ``missing`` is its opening position. A
    complete history gives no rows.
    """
    gap = (F.col("size") - F.col("position")).cast(M.QUANTITY)
    in_order = Window.partitionBy(*PAIR).orderBy("reported_at")
    gaps = positions_at(trades, reports, "reported_at").select(*PAIR, "reported_at", gap.alias("gap"))
    changed = (F.col("gap") - F.coalesce(F.lag("gap").over(in_order), F.lit(0))).cast(M.QUANTITY)
    return gaps.select(*PAIR, "reported_at", F.lag("reported_at").over(in_order).alias("previous_at"),
                       changed.alias("missing")).where("missing <> 0")


def with_openings(fills: DataFrame, reports: DataFrame) -> DataFrame:
    """Raw fills with one more per pair whose history begins while a position is open.

    The added fill brings in the opening position just before the pair's first
    fill, at that fill's time and price and without a fee. Pairs without a
    valid fill or without a report get none.
    """
    first = (valid_fill_rows(fills).groupBy("account_id", "market")
             .agg(F.min_by(F.struct("fill_id", "seq", "created", "price", "ingested_at"), F.struct("seq", "fill_id"))
                  .alias("first"))
             .withColumn("pair", F.concat("market", F.lit("C"))))
    opened = history_gaps(trade_amounts(fills), reports).where("previous_at is null")
    added = first.join(opened, PAIR).select(
        (-F.col("first.fill_id") - 1).alias("fill_id"), "account_id", (F.col("first.seq") - 1).alias("seq"),
        F.date_format("first.created", "yyyy-MM-dd HH:mm:ss.SSS").alias("created_at"), "market",
        F.when(F.col("missing") > 0, "BUY").otherwise("SELL").alias("side"),
        F.abs("missing").cast(M.SIZE).alias("size"), "first.price", F.lit(0).cast(M.MONEY).alias("fee"),
        F.lit("MAKER").alias("liquidity"), F.lit("LIMIT").alias("type"), F.lit(None).cast("bigint").alias("order_id"),
        "first.ingested_at")
    return fills.unionByName(added)
