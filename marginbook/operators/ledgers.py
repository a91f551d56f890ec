"""The four account ledgers: transfers, deposit swaps, daily funding and trades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions import money as M
from marginbook.functions.times import minute, parse_iso
from marginbook.operators.cleaning import funding_parse, unique_rows, valid_fill_rows


def transfer_ledger(transfers: DataFrame,
                    negated_types: tuple[str, ...] = M.NEGATED_TRANSFER_TYPES,
                    keep_seq: bool = False) -> DataFrame:
    """One signed row per transfer, dated to the minute.

    The debit is negated only for the listed types (fast withdrawals by
    default); every other type keeps its sign, and status filters nothing.
    """
    t = unique_rows(transfers, "transfer_id")
    amount = (F.when(F.col("type").isin(*negated_types), -F.col("debit_amount"))
              .otherwise(F.col("debit_amount")).cast(M.MONEY))
    return t.select(
        "transfer_id", "account_id",
        minute(parse_iso("created_at")).alias("date"),
        F.col("debit_asset").alias("currency"),
        M.blank_to_null("credit_asset").alias("credit_asset"),
        "credit_amount",
        M.blank_to_null("transaction_hash").alias("tx_hash"),
        M.blank_to_null("status").alias("status"),
        M.blank_to_null("confirmed_at").alias("confirmed_at"),
        M.blank_to_null("from_address").alias("from_address"),
        M.blank_to_null("to_address").alias("to_address"),
        amount.alias("amount"),
        *(["seq"] if keep_seq else []),
    )


def deposit_swaps(transfers: DataFrame, keep_seq: bool = False) -> DataFrame:
    """Every transfer not debited in USDC, reported as a swap into the credit asset.

    A missing debit asset is kept (null-safe comparison) and the type is not
    looked at, so the same deposit also shows in the transfer ledger.
    """
    t = unique_rows(transfers, "transfer_id")
    return (t.where(~F.col("debit_asset").eqNullSafe(F.lit(M.USDC)))
            .select("transfer_id", "account_id",
                    parse_iso("created_at").alias("date"),
                    F.col("debit_amount").alias("sent_amount"),
                    F.col("debit_asset").alias("sent_currency"),
                    F.col("credit_amount").alias("received_amount"),
                    F.col("credit_asset").alias("received_currency"),
                    F.col("transaction_hash").alias("tx_hash"),
                    F.lit(None).cast(M.MONEY).alias("fee_amount"),
                    F.lit(M.USDC).alias("fee_currency"),
                    F.lit(M.SWAP).alias("label"),
                    F.lit(M.AUTO_DEPOSIT).alias("description"),
                    *(["seq", "created_at"] if keep_seq else [])))


def daily_funding_from_parsed(parsed: DataFrame) -> DataFrame:
    """Net parsed funding rows per account and UTC day, rounded half to even to 10 places."""
    amount = F.bround(F.coalesce(F.sum("payment_value"), M.zero()), 10).cast(M.MONEY)
    return (parsed.where(F.col("day").isNotNull())
            .groupBy("account_id", "day")
            .agg(amount.alias("amount"))
            .select("account_id", "day", "amount",
                    F.when(F.col("amount") < 0, F.lit(M.MARGIN_FEE))
                    .otherwise(F.lit(M.LENDING_INTEREST)).alias("label"),
                    F.lit(M.USDC).alias("currency"),
                    F.lit(M.FUNDING).alias("description")))


def daily_funding(funding: DataFrame) -> DataFrame:
    """Funding per account and UTC day across all markets, labelled by sign.

    Every landed row counts; rows without a usable time are dropped and
    non-numeric payments add nothing (a day of only those nets to 0).
    """
    return daily_funding_from_parsed(funding_parse(funding))


def with_trade_columns(valid: DataFrame) -> DataFrame:
    """Add the trade-ledger columns to valid fills: pair, signed amount and total, fee."""
    sell = F.col("side") == F.lit("Sell")
    notional = (F.col("size") * F.col("price")).cast(M.MONEY)
    fee_amount = F.when(F.col("fee") > 0, -F.col("fee")).otherwise(F.col("fee")).cast(M.MONEY)
    return valid.select(
        "*",
        minute("created").alias("date"),
        F.concat(F.col("market"), F.lit("C")).alias("pair"),
        F.when(sell, -F.col("size")).otherwise(F.col("size")).cast(M.SIGNED_SIZE).alias("amount"),
        F.when(sell, -notional).otherwise(notional).cast(M.MONEY).alias("total"),
        fee_amount.alias("fee_amount"),
        F.lit(M.USDC).alias("fee_currency"),
    )


TRADE_LEDGER_COLUMNS = ("fill_id", "account_id", "seq", "date", "pair", "side", "amount",
                        "price", "total", "fee_amount", "fee_currency")


def trade_ledger(fills: DataFrame) -> DataFrame:
    """One ledger row per valid fill: pair, side, signed amount and total, non-positive fee."""
    rows = with_trade_columns(valid_fill_rows(unique_rows(fills, "fill_id")))
    return rows.select(*TRADE_LEDGER_COLUMNS)


# Reference SQL (DuckDB) for the ledgers, used by the tests.

TRANSFER_LEDGER_SQL = """SELECT DISTINCT transfer_id, account_id,
  date_trunc('minute', try_cast(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS date,
  debit_asset AS currency, nullif(credit_asset, '') AS credit_asset, credit_amount,
  nullif(transaction_hash, '') AS tx_hash, nullif(status, '') AS status,
  nullif(confirmed_at, '') AS confirmed_at, nullif(from_address, '') AS from_address,
  nullif(to_address, '') AS to_address,
  CASE WHEN type = 'FAST_WITHDRAWAL' THEN -debit_amount ELSE debit_amount END AS amount
FROM transfers"""

DEPOSIT_SWAPS_SQL = """SELECT DISTINCT transfer_id, account_id,
  try_cast(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS date,
  debit_amount AS sent_amount, debit_asset AS sent_currency,
  credit_amount AS received_amount, credit_asset AS received_currency,
  transaction_hash AS tx_hash, CAST(NULL AS DECIMAL(38,18)) AS fee_amount,
  'USDC' AS fee_currency, 'Swap' AS label, 'Auto Deposit' AS description
FROM transfers WHERE debit_asset IS DISTINCT FROM 'USDC'"""

DAILY_FUNDING_SQL = """WITH f AS (
  SELECT account_id, CAST(try_cast(effective_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS day,
         try_cast(payment AS DECIMAL(38,18)) AS p
  FROM funding_payments
), g AS (
  SELECT account_id, day, CAST(round_even(coalesce(sum(p), 0), 10) AS DECIMAL(38,18)) AS amount
  FROM f WHERE day IS NOT NULL GROUP BY account_id, day
)
SELECT account_id, day, amount,
  CASE WHEN amount < 0 THEN 'Margin Fee' ELSE 'Lending Interest' END AS label,
  'USDC' AS currency, 'Funding' AS description
FROM g"""
