"""Keyed tables, incremental loan upkeep and a streaming job with a restart, on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal as D

from pyspark.sql import functions as F

from marginbook.operators import loans, positions
from marginbook.plans import incremental
from marginbook.plans.keyed_table import KeyedTable
from marginbook.streaming import fills as fill_streams
from tests.fixtures import FILL_SCHEMA


def _fill(fid, seq, created, side, size, price, landed):
    return (fid, 7, seq, created, "BTC-USD", side, D(size), D(price), D("0"), "TAKER", "LIMIT", fid, landed)


def _batches(spark):
    # Made-up landings: a round trip in January, a buy in February, then a late
    # sell with a seq between the first two fills, which renumbers the blocks.
    jan = dt.datetime(2025, 1, 31)
    feb = dt.datetime(2025, 2, 28)
    mar = dt.datetime(2025, 3, 31)
    b1 = [_fill(1, 10, "2025-01-01T10:00:00.000Z", "BUY", "1", "100", jan),
          _fill(2, 30, "2025-01-03T10:00:00.000Z", "SELL", "1", "110", jan)]
    b2 = [_fill(3, 40, "2025-02-01T10:00:00.000Z", "BUY", "2", "120", feb)]
    b3 = [_fill(4, 20, "2025-01-02T10:00:00.000Z", "SELL", "1", "105", mar),
          _fill(4, 20, "2025-01-02T10:00:00.000Z", "SELL", "1", "105", mar)]
    return [spark.createDataFrame(b, FILL_SCHEMA) for b in (b1, b2, b3)]


def test_keyed_upsert_is_idempotent(spark, tmp_folder):
    store = KeyedTable(spark, os.path.join(tmp_folder, "t"), ["fill_id"], buckets=4)
    b1, b2, b3 = _batches(spark)
    store.upsert(b1, "1")
    store.upsert(b3, "3")
    store.upsert(b3, "3-again")
    store.insert_new(b1.union(b2), "4")
    got = sorted(r["fill_id"] for r in store.read().collect())
    assert got == [1, 2, 3, 4]
    assert store.applied("3-again") and not store.applied("5")


def test_incremental_loans_replace_stale_events(spark, tmp_folder):
    fills_store = incremental.fills_table(spark, tmp_folder)
    loan_store = incremental.loans_table(spark, tmp_folder)
    batches = _batches(spark)
    for i, b in enumerate(batches[:2]):
        incremental.apply_batch(fills_store, loan_store, b, str(i))
    before = {(r["block"], r["side"]) for r in loan_store.read().collect()}
    assert before == {(0, "long"), (1, "long")}
    incremental.apply_batch(fills_store, loan_store, batches[2], "2")
    incremental.apply_batch(fills_store, loan_store, batches[2], "2")
    got = loan_store.read().select(*incremental.LOAN_COLUMNS)
    all_fills = batches[0].union(batches[1]).union(batches[2])
    want = loans.loan_events(loans.block_stats(positions.positioned_fills(all_fills))) \
        .select(*incremental.LOAN_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # The late sell closes the first buy early: block 1 now opens with the
    # January sell (short) instead of the February buy (long).
    sides = {(r["block"], r["side"]) for r in got.collect()}
    assert sides == {(0, "long"), (1, "short")}


def test_trade_ledger_stream_survives_restart(spark, tmp_folder):
    landing = os.path.join(tmp_folder, "landing")
    out = os.path.join(tmp_folder, "out")
    checkpoint = os.path.join(tmp_folder, "checkpoint")
    batches = _batches(spark)
    clock = time.time() - 1000

    def land(df, name):
        nonlocal clock
        path = os.path.join(landing, name)
        df.coalesce(1).write.parquet(path + ".tmp")
        part = [p for p in os.listdir(path + ".tmp") if p.endswith(".parquet")][0]
        os.makedirs(landing, exist_ok=True)
        os.link(os.path.join(path + ".tmp", part), path + ".parquet")
        clock += 10
        os.utime(path + ".parquet", (clock, clock))

    land(batches[0], "b1")
    fill_streams.start_trade_ledger(spark, landing, out, checkpoint).awaitTermination()
    land(batches[1], "b2")
    land(batches[2], "b3")
    fill_streams.start_trade_ledger(spark, landing, out, checkpoint).awaitTermination()
    ledger = fill_streams.ledger_table(spark, out).read()
    assert sorted(r["fill_id"] for r in ledger.collect()) == [1, 2, 3, 4]
    row = ledger.where(F.col("fill_id") == 4).first()
    assert row["amount"] == D("-1") and row["total"] == D("-105") and row["pair"] == "BTC-USDC"
