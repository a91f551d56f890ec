"""Validation and de-duplication of the raw account tables.

Raw rows land as the exchange exports them: copies of the same fill or
transfer, times in two text forms or missing, sides in any case, payments
that are not numbers. Everything downstream reads the rows produced here, so
every ledger agrees on which fills count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.operators.dedup import one_per_key
from marginbook.functions.money import blank_to_null, parse_decimal
from marginbook.functions.times import parse_fill_time, parse_iso, utc_day

CLEAN_FILL_COLUMNS = ("fill_id", "account_id", "seq", "created", "market", "side", "size",
                      "price", "fee", "liquidity", "type", "order_id", "ingested_at")

# Validation reasons for fills, in the order they are checked.
FILL_REASONS = ("bad_time", "no_market", "bad_side", "no_size", "no_price")


def normalise_side(c):
    """'buy'/' SELL ' in any case to 'Buy'/'Sell'; anything else to null."""
    s = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(s == "buy", F.lit("Buy")).when(s == "sell", F.lit("Sell"))


def validate_fills(fills: DataFrame) -> DataFrame:
    """Parse every raw fill row and attach the first failing reason (null when valid).

    A narrow, row-local step: no shuffle, and copies of a fill get the same
    verdict, so de-duplication can happen wherever the data is next shuffled.
    """
    created = parse_fill_time("created_at")
    side = normalise_side(F.col("side"))
    reason = (F.when(created.isNull(), F.lit("bad_time"))
              .when(F.col("market").isNull(), F.lit("no_market"))
              .when(side.isNull(), F.lit("bad_side"))
              .when(F.col("size").isNull(), F.lit("no_size"))
              .when(F.col("price").isNull(), F.lit("no_price")))
    return fills.select("*", created.alias("created"), side.alias("side_norm"), reason.alias("reason"))


def valid_fill_rows(fills: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid fills with normalised columns (plus any ``keep`` columns); copies are still present."""
    return (validate_fills(fills).where(F.col("reason").isNull())
            .select("fill_id", "account_id", "seq", "created", "market",
                    F.col("side_norm").alias("side"), "size", "price", "fee",
                    "liquidity", "type", "order_id", "ingested_at", *keep))


def unique_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per id. The rows are shuffled by id first, so de-duplication and all
    per-row parsing after it run spread over tasks, however the input is split."""
    return one_per_key(df.repartition(key), [key])


def clean_fills(fills: DataFrame) -> DataFrame:
    """One row per valid fill_id, normalised; see :func:`fill_quarantine` for the rest."""
    return valid_fill_rows(unique_rows(fills, "fill_id"))


def fill_quarantine(fills: DataFrame) -> DataFrame:
    """One row per rejected fill_id, with the raw time text and the first failing reason."""
    return (validate_fills(unique_rows(fills, "fill_id")).where(F.col("reason").isNotNull())
            .select("fill_id", "account_id", "market", "created_at", "reason"))


def clean_transfers(transfers: DataFrame) -> DataFrame:
    """One row per transfer_id, times parsed as UTC, blank addresses as null.

    No row is dropped for its status or a missing asset: the ledgers report
    every transfer.
    """
    return (unique_rows(transfers, "transfer_id")
            .select("transfer_id", "account_id", "seq",
                    parse_iso("created_at").alias("created"),
                    "type", "debit_asset", "credit_asset", "debit_amount", "credit_amount",
                    "transaction_hash", "status",
                    parse_iso("confirmed_at").alias("confirmed"),
                    blank_to_null("from_address").alias("from_address"),
                    blank_to_null("to_address").alias("to_address"),
                    "ingested_at"))


def funding_parse(funding: DataFrame) -> DataFrame:
    """Every funding row, with its UTC time, day, exact payment and a status.

    Repeated rows are kept: each landed payment counts.
    """
    effective = parse_iso("effective_at")
    value = parse_decimal("payment")
    status = (F.when(effective.isNull(), F.lit("no_time"))
              .when(value.isNull(), F.lit("bad_payment"))
              .otherwise(F.lit("ok")))
    return funding.select("account_id", "market", effective.alias("effective"),
                          utc_day(effective).alias("day"), value.alias("payment_value"),
                          status.alias("status"), "rate", "position_size", "price")


# Reference SQL (DuckDB) for the validation steps, used by the tests as an
# independent statement of the same rules over the raw tables.

FILL_TIME_SQL = r"""CASE
  WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
    THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ')
  WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
    THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S.%g')
END"""

FILL_REASON_SQL = f"""CASE
  WHEN ({FILL_TIME_SQL}) IS NULL THEN 'bad_time'
  WHEN market IS NULL THEN 'no_market'
  WHEN lower(trim(side)) NOT IN ('buy', 'sell') OR side IS NULL THEN 'bad_side'
  WHEN size IS NULL THEN 'no_size'
  WHEN price IS NULL THEN 'no_price'
END"""

VALID_FILLS_CTE = f"""valid_fills AS (
  SELECT DISTINCT fill_id, account_id, seq, ({FILL_TIME_SQL}) AS created, market,
    CASE lower(trim(side)) WHEN 'buy' THEN 'Buy' ELSE 'Sell' END AS side,
    size, price, fee, liquidity, type, order_id, ingested_at
  FROM fills WHERE ({FILL_REASON_SQL}) IS NULL
)"""

CLEAN_FILLS_SQL = f"""WITH {VALID_FILLS_CTE}
SELECT fill_id, account_id, seq, created, market, side, size, price, fee, liquidity, type,
       order_id, ingested_at AT TIME ZONE 'UTC' AS ingested_at
FROM valid_fills"""

FILL_QUARANTINE_SQL = f"""SELECT DISTINCT fill_id, account_id, market, created_at, ({FILL_REASON_SQL}) AS reason
FROM fills WHERE ({FILL_REASON_SQL}) IS NOT NULL"""

ISO_TIME_SQL = "(try_cast({c} AS TIMESTAMPTZ) AT TIME ZONE 'UTC')"

CLEAN_TRANSFERS_SQL = f"""SELECT DISTINCT transfer_id, account_id, seq,
  {ISO_TIME_SQL.format(c='created_at')} AS created, type, debit_asset, credit_asset,
  debit_amount, credit_amount, transaction_hash, status,
  {ISO_TIME_SQL.format(c='confirmed_at')} AS confirmed,
  nullif(from_address, '') AS from_address, nullif(to_address, '') AS to_address,
  ingested_at AT TIME ZONE 'UTC' AS ingested_at
FROM transfers"""

FUNDING_PARSE_SQL = f"""SELECT account_id, market, {ISO_TIME_SQL.format(c='effective_at')} AS effective,
  CAST({ISO_TIME_SQL.format(c='effective_at')} AS DATE) AS day,
  try_cast(payment AS DECIMAL(38,18)) AS payment_value,
  CASE WHEN {ISO_TIME_SQL.format(c='effective_at')} IS NULL THEN 'no_time'
       WHEN try_cast(payment AS DECIMAL(38,18)) IS NULL THEN 'bad_payment' ELSE 'ok' END AS status,
  rate, position_size, price
FROM funding_payments"""
