"""Hand-worked transfers, swaps, funding and block slices."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from marginbook.operators import ledgers
from tests.fixtures import FUNDING_SCHEMA, TRANSFER_SCHEMA

T0 = dt.datetime(2023, 6, 1)


def _transfers(spark):
    # Made-up transfers: a fast withdrawal, a plain withdrawal, an ETH deposit,
    # a deposit with no asset, and a copy of the first row.
    rows = [
        (1, 7, 4, "2023-05-04T10:20:59.999Z", "FAST_WITHDRAWAL", "USDC", "USDC", D("500.25"), D("495"),
         "0xaa", "CONFIRMED", "2023-05-04T10:25:00.000Z", "0xf1", "0xt1", T0),
        (2, 7, 3, "2023-05-03T09:00:01.000Z", "WITHDRAWAL", "USDC", "USDC", D("40"), D("40"),
         "0xbb", "PENDING", None, "0xf1", "0xt2", T0),
        (3, 7, 2, "2023-05-02T08:30:15.250Z", "DEPOSIT", "ETH", "USDC", D("2"), D("3700"),
         "0xcc", "CONFIRMED", "2023-05-02T08:31:00.000Z", "", "", T0),
        (4, 7, 1, "2023-05-01T07:00:00.000Z", "DEPOSIT", None, "USDC", D("10"), D("10"),
         None, "CONFIRMED", None, None, None, T0),
    ]
    rows.append(rows[0])
    return spark.createDataFrame(rows, TRANSFER_SCHEMA)


def test_transfer_ledger_signs_and_minutes(spark):
    got = {r["transfer_id"]: r for r in ledgers.transfer_ledger(_transfers(spark)).collect()}
    assert len(got) == 4
    assert got[1]["amount"] == D("-500.25") and got[1]["date"] == dt.datetime(2023, 5, 4, 10, 20)
    assert got[2]["amount"] == D("40")
    assert got[3]["amount"] == D("2") and got[3]["from_address"] is None
    assert got[4]["currency"] is None


def test_deposit_swaps_keep_null_assets_and_full_time(spark):
    got = {r["transfer_id"]: r for r in ledgers.deposit_swaps(_transfers(spark)).collect()}
    assert set(got) == {3, 4}
    assert got[3]["date"] == dt.datetime(2023, 5, 2, 8, 30, 15, 250000)
    assert got[3]["sent_currency"] == "ETH" and got[3]["received_amount"] == D("3700")
    assert got[4]["sent_currency"] is None and got[4]["label"] == "Swap"


def test_daily_funding_rounding_and_labels(spark):
    # Made-up payments, including text that is not a number.
    rows = [(7, "BTC-USD", t, p, D("0.0001"), D("1"), D("100")) for t, p in [
        ("2023-01-01T00:00:00.000Z", "-0.75"), ("2023-01-01T23:00:00.000Z", "0.25"),
        ("2023-01-02T00:00:00.000Z", "1.5"), ("2023-01-02T01:00:00.000Z", "oops"),
        ("2023-01-03T05:00:00.000Z", "oops"), ("2023-01-04T05:00:00.000Z", "-0.00000000001"),
        ("2023-01-06T01:00:00+02:00", "-1e0"), (None, "9")]]
    got = {r["day"]: r for r in ledgers.daily_funding(spark.createDataFrame(rows, FUNDING_SCHEMA)).collect()}
    assert got[dt.date(2023, 1, 1)]["amount"] == D("-0.5") and got[dt.date(2023, 1, 1)]["label"] == "Margin Fee"
    assert got[dt.date(2023, 1, 2)]["amount"] == D("1.5")
    assert got[dt.date(2023, 1, 3)]["amount"] == 0 and got[dt.date(2023, 1, 3)]["label"] == "Lending Interest"
    assert got[dt.date(2023, 1, 4)]["amount"] == 0 and got[dt.date(2023, 1, 4)]["label"] == "Lending Interest"
    # 01:00 at +02:00 is 23:00 UTC of the day before.
    assert got[dt.date(2023, 1, 5)]["amount"] == D("-1") and dt.date(2023, 1, 6) not in got
    assert len(got) == 5
