"""Wallet balances as they will stand once every ledger is imported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions import money as M
from marginbook.operators import ledgers, loans, positions


def _movements(ledger: DataFrame, date: Column, *legs: tuple[Column, Column]) -> DataFrame:
    """One row per leg (currency, signed amount) of each ledger row."""
    structs = [F.struct(currency.alias("currency"), F.coalesce(M.exact(amount), F.lit(0).cast("decimal(36,18)"))
                        .alias("amount")) for currency, amount in legs]
    return (ledger.select("account_id", date.cast("timestamp").alias("at"), F.explode(F.array(*structs)).alias("leg"))
            .select("account_id", "at", "leg.currency", "leg.amount").where(F.col("currency").isNotNull()))


def wallet_balances(fills: DataFrame, transfers: DataFrame, funding: DataFrame) -> DataFrame:
    """Final and lowest balance per account and currency, and when it first falls below zero.

    Balances start at 0 and are read after all movements of an instant. Null
    amounts count as 0; movements without a currency are left out. Movements
    are summed per instant before they are ordered, which bounds the window of
    even the busiest account by the minutes it was active.
    """
    positioned = positions.positioned_fills(fills)
    events = loans.loan_events(loans.block_stats(positioned))
    c, usdc = F.col, F.lit(M.USDC)
    moves = [
        _movements(ledgers.transfer_ledger(transfers), c("date"), (c("currency"), c("amount"))),
        _movements(ledgers.deposit_swaps(transfers), c("date"), (c("sent_currency"), -c("sent_amount")),
                   (c("received_currency"), c("received_amount"))),
        _movements(ledgers.daily_funding(funding), c("day"), (usdc, c("amount"))),
        _movements(positioned, c("date"), (F.expr("left(pair, length(pair) - 5)"), c("amount")),
                   (usdc, -c("total")), (usdc, c("fee_amount"))),
        _movements(events, c("date"), (c("received_currency"), c("received_amount")),
                   (c("sent_currency"), -c("sent_amount"))),
    ]
    every = moves[0]
    for more in moves[1:]:
        every = every.unionByName(more)
    instants = every.groupBy("account_id", "currency", "at").agg(F.sum("amount").alias("amount"))
    so_far = Window.partitionBy("account_id", "currency").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    read = instants.select("account_id", "currency", "at", "amount",
                           F.sum("amount").over(so_far).cast(M.MONEY).alias("balance"))
    return read.groupBy("account_id", "currency").agg(
        F.sum("amount").cast(M.MONEY).alias("final_balance"),
        F.min("balance").alias("lowest_balance"),
        F.min_by("at", F.struct("balance", "at")).alias("lowest_at"),
        F.min(F.when(F.col("balance") < 0, F.col("at"))).alias("negative_since"))


# Reference SQL (DuckDB), over the reference SQL of the ledgers.

WALLET_BALANCES_SQL = f"""WITH tl AS ({ledgers.TRANSFER_LEDGER_SQL}), ds AS ({ledgers.DEPOSIT_SWAPS_SQL}),
fd AS ({ledgers.DAILY_FUNDING_SQL}), tr AS ({positions.TRADE_LEDGER_SQL}), ev AS ({loans.LOAN_EVENTS_SQL}),
moves AS (
  SELECT account_id, date AS instant, currency, amount FROM tl
  UNION ALL SELECT account_id, date, sent_currency, -sent_amount FROM ds
  UNION ALL SELECT account_id, date, received_currency, received_amount FROM ds
  UNION ALL SELECT account_id, CAST(day AS TIMESTAMP), 'USDC', amount FROM fd
  UNION ALL SELECT account_id, date, left(pair, length(pair) - 5), amount FROM tr
  UNION ALL SELECT account_id, date, 'USDC', -total + coalesce(fee_amount, 0) FROM tr
  UNION ALL SELECT account_id, date, received_currency, received_amount FROM ev
  UNION ALL SELECT account_id, date, sent_currency, -sent_amount FROM ev),
instants AS (SELECT account_id, currency, instant, sum(coalesce(amount, 0)) AS amount FROM moves
             WHERE currency IS NOT NULL GROUP BY ALL),
read AS (SELECT *, sum(amount) OVER (PARTITION BY account_id, currency ORDER BY instant NULLS FIRST
                                     ROWS UNBOUNDED PRECEDING) AS balance FROM instants),
lowest AS (SELECT account_id, currency, min(balance) AS low FROM read GROUP BY ALL)
SELECT account_id, currency, CAST(sum(amount) AS DECIMAL(38,18)) AS final_balance,
  CAST(min(balance) AS DECIMAL(38,18)) AS lowest_balance, min(instant) FILTER (balance = low) AS lowest_at,
  min(instant) FILTER (balance < 0) AS negative_since
FROM read JOIN lowest USING (account_id, currency) GROUP BY ALL"""
