"""Loans continued batch by batch equal those of the whole history, and read only what they need."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from marginbook.operators import loans, positions
from marginbook.plans.incremental import LOAN_COLUMNS
from marginbook.plans.resumed_loans import ResumedLoans
from tests.fixtures import FILL_SCHEMA


def made_fills(seed, n=160):
    """Made-up fills of two pairs that often return to flat; positions below the rounding occur."""
    dice, held, rows = random.Random(seed), {}, []
    for i in range(n):
        at = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=7 * i)
        market = dice.choice(["AAA-USD", "BBB-USD"])
        side, size = dice.choice(["BUY", "SELL"]), D(dice.randint(1, 4)) + D("0.0000000001") * dice.randint(0, 2)
        if held.get(market) and dice.random() < 0.5:
            side, size = ("SELL" if held[market] > 0 else "BUY"), abs(held[market]).quantize(D("0.000000001"))
        held[market] = held.get(market, D(0)) + (size if side == "BUY" else -size)
        rows.append([i, 1, i, at.isoformat(" ", "milliseconds"), market, side, size, D(dice.randint(5, 9)), D(0), "TAKER",
                     "LIMIT", i, at])
    return [r for r in rows if r[6]]


@pytest.mark.parametrize("seed", [1, 2])
def test_batches_with_late_fills_and_copies_equal_the_whole_history(spark, tmp_folder, seed):
    rows, dice = made_fills(seed), random.Random(seed)
    batches = [[], [], [], []]
    for i, row in enumerate(rows):
        at = min(3, i * 4 // len(rows) + (dice.random() < 0.08))  # some land one batch later
        row[-1] = dt.datetime(2025, 2 + at, 1)
        batches[at].append(row)
    batches[2].append(batches[1][3])
    store = ResumedLoans(spark, tmp_folder)
    for number, batch in enumerate(batches):
        store.apply(spark.createDataFrame(batch, FILL_SCHEMA), f"b{number}")
        landed = spark.createDataFrame([r for b in batches[:number + 1] for r in b], FILL_SCHEMA)
        want = loans.loan_events(loans.block_stats(positions.positioned_fills(landed))).select(*LOAN_COLUMNS)
        got = store.loan_events().select(*LOAN_COLUMNS)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    store.apply(spark.createDataFrame(batches[0], FILL_SCHEMA), "b0")  # applied before: nothing happens
    assert store.applied() == ["b0", "b1", "b2", "b3"]
    with pytest.raises(ValueError):
        store.apply(spark.createDataFrame(batches[0], FILL_SCHEMA), "a")


def test_only_fills_after_the_boundary_are_read(spark, tmp_folder):
    rows = made_fills(5)
    store = ResumedLoans(spark, tmp_folder)
    store.apply(spark.createDataFrame(rows[:100], FILL_SCHEMA), "1")
    in_order = spark.createDataFrame(rows[100:], FILL_SCHEMA)
    assert store.fills_to_read(in_order, store.restarts(in_order, "1"), "1").count() == len(rows) - 100
    late = list(rows[90])
    late[0] = 1000  # follows another fill at the same seq
    batch = spark.createDataFrame([late], FILL_SCHEMA)
    ends = [b["ended"]["seq"] for b in store.blocks().where(f"market = '{late[4]}' and ended.is_closed").collect()]
    boundary = max(e for e in ends if e <= late[2])
    after = [r for r in rows[:100] if r[4] == late[4] and r[2] > boundary]
    read = store.fills_to_read(batch, store.restarts(batch, "1"), "1")
    assert read.count() == 1 + len(after) < 40
