"""Incremental upkeep as fill batches land: a keyed fills table and the loan ledger.

A batch of fills is merged by ``fill_id`` into a :class:`BatchedTable`, which
rewrites no earlier fills; then only the (account, market) pairs that received a valid fill
in the batch are recomputed, over every fill landed so far, and their loan
events replace the stored ones. A late fill with a low ``seq`` renumbers the
later blocks of its pair, and the stale events of that pair disappear with
the replacement.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.operators import loans, positions
from marginbook.operators.cleaning import valid_fill_rows
from marginbook.plans.batched_table import BatchedTable
from marginbook.plans.keyed_table import KeyedTable

FILL_KEY = ["fill_id"]
PAIR_GROUP = ["account_id", "pair"]
LOAN_COLUMNS = ("account_id", "pair", "block", "side", "date", "received_amount",
                "received_currency", "sent_amount", "sent_currency", "label")


def fills_table(spark: SparkSession, root: str) -> BatchedTable:
    return BatchedTable(spark, os.path.join(root, "fills"), FILL_KEY)


def loans_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, os.path.join(root, "loan_events"), ["account_id", "pair", "block", "label"])


def merge_fills(store: BatchedTable, batch: DataFrame, batch_id: str) -> None:
    """Merge a batch of raw fills by fill_id (an incoming row replaces a present one)."""
    store.upsert(batch, batch_id)


def changed_pairs(batch: DataFrame) -> DataFrame:
    """(account_id, market, pair) of the valid fills in a batch."""
    return (valid_fill_rows(batch).select("account_id", "market").distinct()
            .withColumn("pair", F.concat(F.col("market"), F.lit("C"))))


def recompute_loans(fills_store: BatchedTable, loan_store: KeyedTable, batch: DataFrame,
                    batch_id: str, rows_per_bucket: int | None = None) -> None:
    """Recompute blocks and loan events of the pairs a batch touched, and replace them."""
    changed = changed_pairs(batch)
    landed = fills_store.read().join(changed.select("account_id", "market"), ["account_id", "market"],
                                     "left_semi")
    stats = loans.block_stats(positions.positioned_fills(landed, rows_per_bucket))
    events = loans.loan_events(stats).select(*LOAN_COLUMNS)
    loan_store.replace_keys(events, changed.select(*PAIR_GROUP), batch_id, group=PAIR_GROUP)


def apply_batch(fills_store: BatchedTable, loan_store: KeyedTable, batch: DataFrame, batch_id: str) -> None:
    """One landing: merge fills, then refresh the loans of the touched pairs.

    Safe to repeat: both steps replace by key. A job restarted after a failure
    re-applies the first batch without a loan marker.
    """
    if not fills_store.applied(batch_id):
        merge_fills(fills_store, batch, batch_id)
    if not loan_store.applied(batch_id):
        recompute_loans(fills_store, loan_store, batch, batch_id)
