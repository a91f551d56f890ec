"""Funding reconciled against trading: payments while the account held no position."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions import money as M
from marginbook.operators.scan import BUCKET, HOT, assign_buckets, partition_keys


def funding_without_position(parsed: DataFrame, positioned: DataFrame) -> DataFrame:
    """Funding rows of a market at instants when the account's position there was 0.

    The position at instant e is the running sum of the highest-seq valid fill
    of the pair created at or before e (0 when there is none). Fills and
    funding rows of an account and market are stacked in time order (fills
    first on equal times) and a running maximum of (seq, fill_id,
    running_sum) carries the deciding fill to each funding row: an as-of
    lookup without a join. Hot keys are cut into time buckets; a bucket
    starts from the maximum of all earlier buckets.
    """
    fund = (parsed.where(F.col("effective").isNotNull())
            .select("account_id", "market", F.col("effective").alias("t"), F.lit(1).alias("kind"),
                    F.lit(None).cast("struct<seq:bigint,fill_id:bigint,running_sum:decimal(38,8)>")
                    .alias("fill"), "payment_value"))
    trades = positioned.select(
        "account_id", "market", F.col("created").alias("t"), F.lit(0).alias("kind"),
        F.struct("seq", "fill_id", "running_sum").alias("fill"),
        F.lit(None).cast(M.MONEY).alias("payment_value"))
    both = trades.unionByName(fund)
    keys = ["account_id", "market"]
    bucketed, info = assign_buckets(both, both.select(*keys, "t"), keys, "t")
    part_keys = partition_keys(keys, info)
    part = bucketed.repartition(*part_keys)
    w = (Window.partitionBy(*part_keys).orderBy("t", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = part.select("account_id", "market", "kind", "payment_value", BUCKET,
                        F.max("fill").over(w).alias("_last"))
    if info.any_hot:
        tops = (part.where(F.col(HOT)).groupBy(*keys, BUCKET).agg(F.max("fill").alias("_top")))
        before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        carried = tops.select(*keys, BUCKET, F.max("_top").over(before).alias("_carry"))
        side = F.broadcast(carried) if info.small(info.hot_buckets) else carried
        local = (local.join(side, [*keys, BUCKET], "left")
                 .select("account_id", "market", "kind", "payment_value",
                         F.greatest("_last", "_carry").alias("_last")))
    position = F.coalesce(F.col("_last.running_sum"), F.lit(0).cast(M.POSITION))
    flat = local.where((F.col("kind") == 1) & (position == 0))
    return (flat.groupBy("account_id", "market")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum("payment_value"), M.zero()).cast(M.MONEY).alias("payment_total")))


# Reference SQL (DuckDB): each funding row looks up the highest-seq fill created
# at or before it with a plain join, instead of the running maximum above.

def _ctes() -> str:
    from marginbook.operators.loans import _ctes as loan_ctes

    return loan_ctes()


FUNDING_WITHOUT_POSITION_SQL = _ctes() + """,
f AS (SELECT row_number() OVER () AS rid, account_id, market,
        try_cast(effective_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS e,
        try_cast(payment AS DECIMAL(38,18)) AS pv
      FROM funding_payments),
pos AS (SELECT f.rid, any_value(f.account_id) AS account_id, any_value(f.market) AS market,
          any_value(f.pv) AS pv, arg_max(t.running_sum, t.seq) AS rs
        FROM f LEFT JOIN tb t ON t.account_id = f.account_id AND t.pair = f.market || 'C' AND t.created <= f.e
        WHERE f.e IS NOT NULL GROUP BY f.rid)
SELECT account_id, market, count(*) AS rows, CAST(coalesce(sum(pv), 0) AS DECIMAL(38,18)) AS payment_total
FROM pos WHERE coalesce(rs, 0) = 0 GROUP BY ALL"""
