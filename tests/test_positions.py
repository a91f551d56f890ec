"""Running positions, blocks, the audit ledger and loans on the worked example."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from marginbook.operators import loans, positions
from tests.fixtures import worked_fills


def _by(rows, *keys):
    return sorted(rows, key=lambda r: tuple(r[k] for k in keys))


def test_running_sum_and_blocks(spark):
    p = positions.positioned_fills(worked_fills(spark))
    got = {r["seq"]: (r["running_sum"], r["block"], r["is_flat"])
           for r in positions.position_blocks(p).collect()}
    assert got[3] == (D("0E-8"), 0, True)
    assert got[5] == (D("-2.00000000"), 0, False)
    assert got[6][1] == 0 and got[6][2]
    assert got[7] == (D("-0.00001000"), 0, False)
    assert got[9] == (D("-0.50000000"), 1, False)
    assert got[12][1] == 1 and got[12][2]
    assert got[13] == (D("0.10000000"), 2, False)


def test_loans_match_worked_example(spark):
    stats = loans.block_stats(positions.positioned_fills(worked_fills(spark)))
    ev = loans.loan_events(stats)
    usdc = _by(loans.usdc_loans(ev).collect(), "pair", "block", "label")
    crypto = _by(loans.crypto_loans(ev).collect(), "pair", "block", "label")
    assert len(usdc) == 6 and len(crypto) == 4
    btc0 = [r for r in usdc if r["pair"] == "BTC-USDC" and r["block"] == 0]
    loan = [r for r in btc0 if r["label"] == "Margin Loan"][0]
    repay = [r for r in btc0 if r["label"] == "Margin Repayment"][0]
    assert loan["date"] == dt.datetime(2023, 1, 2, 9, 59)
    assert loan["received_amount"] == D("6200")
    assert repay["date"] == dt.datetime(2023, 1, 3, 9, 16)
    assert repay["sent_amount"] == D("6200") and repay["sent_currency"] == "USDC"
    btc1 = [r for r in crypto if r["pair"] == "BTC-USDC" and r["label"] == "Margin Loan"][0]
    assert btc1["received_amount"] == D("0.7") and btc1["received_currency"] == "BTC"
    assert btc1["date"] == dt.datetime(2023, 2, 1, 11, 59)
    btc2 = [r for r in usdc if r["pair"] == "BTC-USDC" and r["block"] == 2]
    assert {r["date"] for r in btc2} == {dt.datetime(2023, 2, 28, 23, 59), dt.datetime(2023, 3, 1, 0, 1)}
    sol = [r for r in crypto if r["pair"] == "SOL-USDC" and r["label"] == "Margin Loan"][0]
    assert sol["received_amount"] == D("0.00001")
    eth = [r for r in usdc if r["pair"] == "ETH-USDC" and r["label"] == "Margin Loan"][0]
    assert eth["received_amount"] == D("1300")
    summary = {(r["pair"], r["block"]): r for r in loans.long_loan_summary(stats).collect()}
    assert summary[("ETH-USDC", 0)]["has_flip"] is True
    assert summary[("BTC-USDC", 2)]["is_closed"] is False
    assert summary[("BTC-USDC", 0)]["is_closed"] is True


def test_audit_ledger_separators(spark):
    audit = positions.position_audit(positions.positioned_fills(worked_fills(spark)))
    btc = sorted((r["row_number"], r["fill_id"], r["block"])
                 for r in audit.where(F.col("pair_key") == "BTC-USDC").collect())
    assert [(n, b) for n, _, b in btc] == [(0, 0), (1, 0), (2, 0), (3, 1), (4, 1), (5, 1),
                                            (6, 1), (7, 1), (8, 2), (9, 2)]
    assert btc[3][1] is None and btc[8][1] is None
    assert btc[4][1] == 109


def test_hot_key_buckets_match_plain_windows(spark, sf001):
    """Forcing tiny buckets splits every pair; results must not change."""
    from marginbook.sources import tables as T
    fills = T.fills(spark, sf001)
    plain = positions.position_blocks(positions.positioned_fills(fills))
    split = positions.position_blocks(positions.positioned_fills(fills, rows_per_bucket=7))
    assert plain.exceptAll(split).count() == 0
    assert split.exceptAll(plain).count() == 0
    a1 = positions.position_audit(positions.positioned_fills(fills))
    a2 = positions.position_audit(positions.positioned_fills(fills, rows_per_bucket=5))
    assert a1.exceptAll(a2).count() == 0 and a2.exceptAll(a1).count() == 0


def test_one_exchange_for_positions(spark, sf001):
    from marginbook.sources import tables as T
    df = positions.position_blocks(positions.positioned_fills(T.fills(spark, sf001)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 1, plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_pair_lookup_kinds(spark):
    import pytest

    from marginbook.plans import lookup

    p = positions.positioned_fills(worked_fills(spark))
    trade = lookup.pair_lookup(p, "trade", "BTC-USDC")
    assert trade.count() == 10 and {r["pair_key"] for r in trade.collect()} == {"BTC-USDC"}
    assert lookup.pair_lookup(p, "buy_side", "ETH-USDC").count() == 2
    assert lookup.pair_lookup(p, "sell_side").count() == 4
    assert lookup.pair_lookup(p, "trade", "NOPE-USDC").count() == 0
    with pytest.raises(ValueError):
        lookup.pair_lookup(p, "loans")
