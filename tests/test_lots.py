"""First-in-first-out gains against a plain queue of lots, with and without split keys."""

from __future__ import annotations

import datetime as dt
import random
from collections import deque
from decimal import Decimal as D

import pytest

from marginbook.operators.lots import fifo_gains
from tests.fixtures import FILL_SCHEMA


def queue_of_lots(trades):
    """Match (fill_id, signed size, price) one by one."""
    lots, out = deque(), []
    for fill, size, price in trades:
        while size and lots and (lots[0][1] > 0) != (size > 0):
            first = lots[0]
            part = min(abs(first[1]), abs(size))
            gain = part * (price - first[2]) * (1 if first[1] > 0 else -1)
            out.append((first[0], fill, "long" if first[1] > 0 else "short", part, gain))
            step = part if size > 0 else -part
            size -= step
            first[1] += step
            if not first[1]:
                lots.popleft()
        if size:
            lots.append([fill, size, price])
    return out


@pytest.mark.parametrize("rows_per_bucket", [None, 7])
def test_matches_a_queue_of_lots(spark, rows_per_bucket):
    # Made-up trades: sizes repeat, so that positions turn flat and flip often.
    dice = random.Random(5)
    rows, want = [], []
    for account in (1, 2, 3):
        trades = []
        for n in range(60 if account == 1 else 9):
            size = D(dice.choice(["0", "0.0000000001", "1", "2", "2.5"]))
            side, price = dice.choice(["BUY", "SELL"]), D(dice.randrange(1, 900)) / 100
            fill = account * 1000 + n
            trades.append((fill, size if side == "BUY" else -size, price))
            rows.append((fill, account, n, f"2024-01-01T00:{n:02d}:00.000Z", "BTC-USD", side, size, price, D(0),
                         "TAKER", "LIMIT", fill, dt.datetime(2024, 2, 1)))
        want += queue_of_lots(trades)
    dice.shuffle(rows)
    got = fifo_gains(spark.createDataFrame(rows, FILL_SCHEMA), rows_per_bucket).collect()
    assert sorted((r["open_fill_id"], r["close_fill_id"], r["side"], r["quantity"], r["gain"]) for r in got) == sorted(want)
