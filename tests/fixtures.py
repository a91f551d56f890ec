"""Small hand-built input tables shared by the tests.

All rows are made up for the tests; they follow the raw table layouts.
"""

from __future__ import annotations

from decimal import Decimal as D

FILL_SCHEMA = ("fill_id bigint, account_id bigint, seq bigint, created_at string, market string, "
               "side string, size decimal(20,10), price decimal(17,8), fee decimal(38,18), "
               "liquidity string, type string, order_id bigint, ingested_at timestamp")

TRANSFER_SCHEMA = ("transfer_id bigint, account_id bigint, seq bigint, created_at string, type string, "
                   "debit_asset string, credit_asset string, debit_amount decimal(38,18), "
                   "credit_amount decimal(38,18), transaction_hash string, status string, "
                   "confirmed_at string, from_address string, to_address string, ingested_at timestamp")

FUNDING_SCHEMA = ("account_id bigint, market string, effective_at string, payment string, "
                  "rate decimal(20,10), position_size decimal(20,10), price decimal(17,8)")


# Worked example: three pairs of one account, oldest first.
# (seq, created_at, market, side, size, price, fee)
TRADES = [
    (1, "2023-01-02T10:00:30.000Z", "BTC-USD", "BUY", "0.1", "20000", "1"),
    (2, "2023-01-02T10:00:45.000Z", "BTC-USD", "BUY", "0.2", "21000", "2.1"),
    (3, "2023-01-03T09:15:10.000Z", "BTC-USD", "SELL", "0.3", "22000", "-0.5"),
    (4, "2023-01-10T08:00:00.000Z", "ETH-USD", "BUY", "1", "1300", "0"),
    (5, "2023-01-11T08:00:00.000Z", "ETH-USD", "SELL", "3", "1400", "0"),
    (6, "2023-01-12T08:00:00.000Z", "ETH-USD", "BUY", "2", "1350", "0"),
    (7, "2023-01-20T06:00:00.000Z", "SOL-USD", "SELL", "0.00001", "25", "0"),
    (8, "2023-01-21T06:00:00.000Z", "SOL-USD", "BUY", "0.00001", "24", "0"),
    (9, "2023-02-01T12:00:00.000Z", "BTC-USD", "SELL", "0.5", "23000", "0"),
    (10, "2023-02-02T12:00:00.000Z", "BTC-USD", "BUY", "0.2", "22500", "0"),
    (11, "2023-02-03T12:00:00.000Z", "BTC-USD", "SELL", "0.4", "22800", "0"),
    (12, "2023-02-04T12:00:00.000Z", "BTC-USD", "BUY", "0.7", "22000", "0"),
    (13, "2023-03-01T00:00:20.000Z", "BTC-USD", "BUY", "0.1", "24000", "0"),
]


def worked_fills(spark, account_id: int = 7, extra=()):
    """The worked example as raw fills, landed newest first, plus any extra raw rows."""
    import datetime as dt
    rows = []
    for seq, created, market, side, size, price, fee in reversed(TRADES):
        rows.append((100 + seq, account_id, seq, created, market, side, D(size), D(price), D(fee),
                     "TAKER", "LIMIT", 900 + seq, dt.datetime(2023, 6, 1)))
    rows.extend(extra)
    return spark.createDataFrame(rows, FILL_SCHEMA)
