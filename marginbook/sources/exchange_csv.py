"""The exchange's own CSV exports on disk, read into the raw table layouts.

An account's exports are three files: trades (``createdAt, market, side,
size, price, fee, liquidity, type`` in any column order), transfers and
funding. They are newest first, carry no ids and no landing time. Columns
bind by header name and are read as text, then cast by name (a value that
does not parse becomes null and is quarantined or flagged downstream).

Rows are ordered by time. At equal times the file decides, and within a file
the rows run from the last line up. Ids carry that order: a hash of the file's
path, then the row's place counted down, taken at the scan from the offset of
its split and its position in the read task. ``path`` may name one file, a
folder or a pattern; every row of every file is kept. The landing time is the
file's modification time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions import money as M
from marginbook.functions.times import parse_fill_time, parse_iso
from marginbook.sources.csv_records import read_records


def _read(spark: SparkSession, path: str) -> DataFrame:
    return read_records(spark, path, line_end=None)


def _row_id() -> Column:
    """Text id of a row; ids of a file descend, so newest-first files give ascending time."""
    offset = F.lit(10 ** 18 - 1) - F.col("_metadata.file_block_start")
    position = F.lit((1 << 33) - 1) - F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return F.concat_ws("-", F.lpad(F.hex(F.xxhash64("_metadata.file_path")), 16, "0"),
                       F.lpad(offset.cast("string"), 18, "0"), F.lpad(position.cast("string"), 10, "0"))


def _seq() -> Column:
    """Microseconds of a row's time; rows without a usable time come first."""
    return F.coalesce(F.unix_micros(parse_iso("createdAt")), F.unix_micros(parse_fill_time("createdAt")), F.lit(0))


def _text(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def read_trades(spark: SparkSession, path: str, account_id: int) -> DataFrame:
    """Trades export -> raw fills (fill_id, account_id, seq, created_at, ...)."""
    df = _read(spark, path)
    rows = df.select(F.lit(account_id).cast("bigint").alias("account_id"), _row_id().alias("id"), _seq().alias("seq"),
                     *[_text(df, c).alias(c) for c in ("createdAt", "market", "side", "size", "price",
                                                       "fee", "liquidity", "type")],
                     F.col("_metadata.file_modification_time").alias("ingested_at"))
    return rows.select(
        F.col("id").alias("fill_id"), "account_id", "seq", F.col("createdAt").alias("created_at"), "market",
        "side", F.col("size").try_cast(M.SIZE).alias("size"), F.col("price").try_cast(M.PRICE).alias("price"),
        F.col("fee").try_cast(M.MONEY).alias("fee"), "liquidity", "type", F.col("id").alias("order_id"),
        "ingested_at")


def read_transfers(spark: SparkSession, path: str, account_id: int) -> DataFrame:
    """Transfers export -> raw transfers; blank addresses stay blank until cleaning."""
    df = _read(spark, path)
    rows = df.select(F.lit(account_id).cast("bigint").alias("account_id"), _row_id().alias("id"), _seq().alias("seq"),
                     *[_text(df, c).alias(c) for c in (
                         "createdAt", "type", "debitAsset", "creditAsset", "debitAmount", "creditAmount",
                         "transactionHash", "status", "confirmedAt", "fromAddress", "toAddress")],
                     F.col("_metadata.file_modification_time").alias("ingested_at"))
    return rows.select(
        F.col("id").alias("transfer_id"), "account_id", "seq",
        F.col("createdAt").alias("created_at"), "type", F.col("debitAsset").alias("debit_asset"),
        F.col("creditAsset").alias("credit_asset"),
        F.col("debitAmount").try_cast(M.MONEY).alias("debit_amount"),
        F.col("creditAmount").try_cast(M.MONEY).alias("credit_amount"),
        F.col("transactionHash").alias("transaction_hash"), "status",
        F.col("confirmedAt").alias("confirmed_at"), F.col("fromAddress").alias("from_address"),
        F.col("toAddress").alias("to_address"), "ingested_at")


def read_funding(spark: SparkSession, path: str, account_id: int) -> DataFrame:
    """Funding export -> raw funding payments; the payment stays text for funding_parse."""
    df = _read(spark, path)
    return df.select(
        F.lit(account_id).cast("bigint").alias("account_id"), _text(df, "market").alias("market"),
        _text(df, "effectiveAt").alias("effective_at"), _text(df, "payment").alias("payment"),
        _text(df, "rate").try_cast("decimal(20,10)").alias("rate"),
        _text(df, "positionSize").try_cast(M.SIZE).alias("position_size"),
        _text(df, "price").try_cast(M.PRICE).alias("price"))
