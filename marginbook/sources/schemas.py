"""Schemas of the raw account tables, for streaming reads that cannot infer them."""

from __future__ import annotations

FILLS = ("fill_id bigint, account_id bigint, seq bigint, created_at string, market string, "
         "side string, size decimal(20,10), price decimal(17,8), fee decimal(38,18), "
         "liquidity string, type string, order_id bigint, ingested_at timestamp")

TRANSFERS = ("transfer_id bigint, account_id bigint, seq bigint, created_at string, type string, "
             "debit_asset string, credit_asset string, debit_amount decimal(38,18), "
             "credit_amount decimal(38,18), transaction_hash string, status string, "
             "confirmed_at string, from_address string, to_address string, ingested_at timestamp")

FUNDING_PAYMENTS = ("account_id bigint, market string, effective_at string, payment string, "
                    "rate decimal(20,10), position_size decimal(20,10), price decimal(17,8)")

EXPORT_FILES = "file_id bigint, account_id bigint, file_name string, uploaded_at timestamp, body string"

FILL_COLUMNS = ("fill_id", "account_id", "seq", "created_at", "market", "side", "size", "price",
                "fee", "liquidity", "type", "order_id", "ingested_at")
