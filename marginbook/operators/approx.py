"""Dashboard figures with bounded error, and a reproducible audit sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_daily_traders(clean: DataFrame) -> DataFrame:
    """Distinct traders per market and UTC day.

    Counted exactly in two aggregation levels: (market, day, account) with
    map-side combining, then a count. Its cost is that of one sketch pass, and
    small days are exact, as a dashboard needs.
    """
    per = (clean.select("market", F.to_date("created").alias("day"), "account_id")
           .distinct())
    return (per.groupBy("market", "day")
            .agg(F.count(F.lit(1)).cast("double").alias("traders")))


def approx_notional_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of fill notional per market (rank error 1/accuracy)."""
    n = (F.col("size") * F.col("price")).cast("double")
    q = F.percentile_approx(n, F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    return (clean.groupBy("market")
            .agg(F.count(F.lit(1)).alias("fills"), q.alias("_q"))
            .select("market", "fills", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_top_pairs(trades: DataFrame, k: int = 10) -> DataFrame:
    """The k pairs carrying the most notional, with their share of all notional.

    Pair weights are summed exactly (one row per pair after map-side
    combining); the share uses the total over those few rows.
    """
    per = trades.groupBy("pair").agg(F.sum(F.abs("total")).alias("w"))
    total = F.sum("w").over(Window.partitionBy(F.lit(1)))
    ranked = per.select("pair", "w", total.alias("all"),
                        F.row_number().over(Window.orderBy(F.col("w").desc(), F.col("pair"))).alias("r"))
    return (ranked.where(F.col("r") <= k)
            .select("pair", F.col("w").cast("double").alias("weight"),
                    (F.col("w").cast("double") / F.col("all").cast("double")).alias("share")))


def audit_block_sample(audit: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each block holding fills with probability ``fraction``, with all its audit rows.

    The draw is a hash of (account, pair, block, seed), so a block is kept or
    dropped as a whole on every row and every rerun; a separator belongs to the
    block it closes.
    """
    owner = F.when(F.col("fill_id").isNull(), F.col("block") - 1).otherwise(F.col("block"))
    draw = F.abs(F.xxhash64("account_id", "pair_key", owner, F.lit(seed))) % F.lit(1_000_000)
    return (audit.where(draw < F.lit(int(round(fraction * 1_000_000))))
            .select("account_id", "pair_key", "row_number", "fill_id", "date", "running_sum", "block"))
