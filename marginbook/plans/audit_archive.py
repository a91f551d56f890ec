"""A stored audit ledger, laid out by month, from which a slice reads only the months it covers.

Slicing audit ledgers starts from positions over the whole history. The
archive keeps these positions with each trade, so later slices neither compute
them again nor read other months. Separators are not stored: each follows from
the trade that closes the block before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.operators.positions import AUDIT_COLUMNS, AUDIT_TRADE_COLUMNS
from marginbook.operators.slicing import date_slice

KEYS = ["account_id", "pair_key"]


def write_archive(positioned: DataFrame, root: str) -> str:
    """Write the trades of positioned fills to the new folder ``root``, one partition per calendar month.

    Large months are spread over several files. Rows are sorted by account and
    pair, so a reader who asks for some of them skips most row groups.
    """
    trades = positioned.select(
        "account_id", F.col("pair").alias("pair_key"), (F.col("row_in_pair") + F.col("block")).alias("row_number"),
        *AUDIT_TRADE_COLUMNS, "block", "is_flat", F.trunc(F.to_date("date"), "month").alias("month"))
    (trades.hint("rebalance", F.col("month")).sortWithinPartitions("month", *KEYS, "row_number")
     .write.partitionBy("month").parquet(root))
    return root


def slice_archive(spark: SparkSession, root: str, start: str, end: str, keep_single_trade_blocks: bool = False) -> DataFrame:
    """The audit ledgers of ``root`` cut to a date range, equal to ``block_slice`` over the whole history.

    A block after the first one has a separator before it, so one trade in
    range makes it recur; the first block needs two, or one with
    ``keep_single_trade_blocks``.
    """
    stored = spark.read.parquet(root)
    first, last = (F.trunc(F.lit(day).cast("date"), "month") for day in (start, end))
    trades = date_slice(stored.where(F.col("month").between(first, last)), "date", start, end)

    early, closed = F.col("block") == 0, F.col("is_flat")
    spans = trades.groupBy(*KEYS).agg(
        F.when(F.count_if(early) >= (1 if keep_single_trade_blocks else 2), 0)
        .otherwise(F.min(F.when(~early, F.col("block")))).alias("lo"), F.max("block").alias("hi"),
        F.count_if(closed).alias("closed"), F.count_if(closed & early).alias("closed_early"),
        F.max(F.when(closed, F.col("block"))).alias("last_closed")).where("lo is not null")

    # In order of time, all blocks but the last one close within the range. Where
    # times don't follow the order of trades, a closing trade may lie in any month.
    within = F.expr("closed - if(lo > 0, closed_early, 0) - if(last_closed = hi, 1, 0)")
    is_whole = spans.where(within < F.col("hi") - F.col("lo")).isEmpty()
    closing = (trades if is_whole else stored).where(closed).select(*KEYS, "row_number", "block")

    empty = [F.lit(None).cast(stored.schema[c].dataType).alias(c) for c in AUDIT_TRADE_COLUMNS]
    separators = closing.join(spans, KEYS).where("block >= lo and block < hi").select(
        *KEYS, (F.col("row_number") + 1).alias("row_number"), *empty, (F.col("block") + 1).alias("block"))
    return trades.join(spans, KEYS).where("block >= lo").select(*AUDIT_COLUMNS).unionByName(separators)
