"""Tables that grow by whole batches, on made-up rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from marginbook.operators.ledgers import trade_ledger
from marginbook.operators.positions import position_blocks, positioned_fills
from marginbook.plans import incremental
from marginbook.plans.batched_table import GroupedTable
from marginbook.sources import schemas
from marginbook.streaming import fills, funding
from tests.fixtures import worked_fills


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_merging_fills_rewrites_no_earlier_ones(spark, tmp_folder):
    store = incremental.fills_table(spark, tmp_folder)
    fills = worked_fills(spark)
    incremental.merge_fills(store, fills, "2025-01")
    before = _files(tmp_folder)
    incremental.merge_fills(store, fills, "2025-01-again")
    assert before and before.items() <= _files(tmp_folder).items()
    assert sorted(store.read().collect()) == sorted(fills.distinct().collect())


def test_the_latest_row_of_a_key_holds_and_broken_batches_do_not_count(spark, tmp_folder):
    store = incremental.BatchedTable(spark, f"{tmp_folder}/t", ["k"])
    schema = "k long, v string"
    for i in range(1, 12):  # more than nine, so that the order is not that of the names
        store.upsert(spark.createDataFrame([(0, f"v{i}"), (i, "own"), (None, "x")], schema), str(i))
    # A run that broke off leaves a folder without its mark.
    store.upsert(spark.createDataFrame([(0, "lost"), (99, "lost")], schema), "12")
    os.remove(f"{tmp_folder}/t/12-12/_SUCCESS")
    assert store.applied("11") and not store.applied("12")
    want = [(0, "v11"), *[(i, "own") for i in range(1, 12)]]
    rows = [tuple(r) for r in store.read().collect()]
    assert sorted(r for r in rows if r[0] is not None) == want and rows.count((None, "x")) == 11
    store.upsert(spark.createDataFrame([(0, "new")], schema), "12")
    assert {r["k"]: r["v"] for r in store.read().where("k in (0, 99)").collect()} == {0: "new"}


def _landed_twice(spark, tmp_folder, start, rows):
    """Run a stream on two landings of the same rows; files it kept after the first, and after both."""
    kept = []
    for _ in range(2):
        rows.write.mode("append").parquet(f"{tmp_folder}/landing")
        start(spark, f"{tmp_folder}/landing", f"{tmp_folder}/out", f"{tmp_folder}/checkpoint", None).awaitTermination()
        kept.append(_files(f"{tmp_folder}/out"))
    return kept


def test_daily_funding_stream_rewrites_no_earlier_days(spark, tmp_folder):
    # A made-up payment that lands twice counts twice, as payments have no id.
    paid = spark.createDataFrame([(7, "BTC-USD", "2025-01-01T10:00:00.000Z", "-1.5")],
                                 "account_id long, market string, effective_at string, payment string")
    paid = paid.selectExpr(*[f"cast({c if c in paid.columns else 'null'} as {kind}) {c}" for c, kind in
                             (field.split() for field in schemas.FUNDING_PAYMENTS.split(", "))])
    before, after = _landed_twice(spark, tmp_folder, funding.start_daily_funding, paid)
    assert before and before.items() <= after.items()
    assert [r["amount"] for r in funding.daily_table(spark, f"{tmp_folder}/out").read().collect()] == [-3]


def test_trade_ledger_stream_reads_no_earlier_rows_and_keeps_the_first_of_copies(spark, tmp_folder):
    rows = worked_fills(spark)
    before, after = _landed_twice(spark, tmp_folder, fills.start_trade_ledger, rows)
    assert before and before.items() <= after.items()
    ledger = fills.ledger_table(spark, f"{tmp_folder}/out")
    want = trade_ledger(rows)
    assert sorted(ledger.read().select(*want.columns).collect()) == sorted(want.collect())
    ledger.upsert(ledger.read().withColumn("side", F.lit("changed")), "again")
    assert ledger.read().where("side = 'changed'").count() == 0


def test_position_stream_rewrites_no_earlier_rows(spark, tmp_folder):
    rows = worked_fills(spark)
    before, after = _landed_twice(spark, tmp_folder, fills.start_position_blocks, rows)
    assert before and before.items() <= after.items()
    want = position_blocks(positioned_fills(rows))
    assert sorted(fills.position_table(spark, f"{tmp_folder}/out").read().select(*want.columns).collect()) == sorted(want.collect())


def test_a_group_holds_the_rows_of_its_latest_batch_alone(spark, tmp_folder):
    store = GroupedTable(spark, f"{tmp_folder}/t", ["k"])
    for name, rows in {"1": [(1, "a"), (1, "b"), (2, "c")], "2": [(1, "d"), (1, "d")]}.items():
        store.upsert(spark.createDataFrame(rows, "k long, v string"), name)
    assert sorted(tuple(r) for r in store.read().collect()) == [(1, "d"), (1, "d"), (2, "c")]
