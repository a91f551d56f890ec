"""Missing opening positions and trades, found from reported positions."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

from marginbook.operators import loans, openings, positions
from tests.fixtures import FILL_SCHEMA, worked_fills


def made_history(spark, seed, fills=60):
    """A made-up history of two accounts and two markets, and true positions every few hours."""
    dice, start = random.Random(seed), dt.datetime(2025, 1, 1)
    rows, reports, held = [], [], {}
    for i in range(fills):
        at = start + dt.timedelta(hours=i, seconds=dice.randint(0, 3599))
        key = (dice.randint(1, 2), dice.choice(["AAA-USD", "BBB-USD"]))
        size = D(dice.randint(1, 5))
        if held.get(key) and dice.random() < 0.4:  # close the position
            side, size = ("SELL", held[key]) if held[key] > 0 else ("BUY", -held[key])
        else:
            side = dice.choice(["BUY", "SELL"])
        held[key] = held.get(key, D(0)) + (size if side == "BUY" else -size)
        rows.append((i, key[0], i, at.isoformat(" ", "milliseconds"), key[1], side, size, D(dice.randint(5, 9)), D(0),
                     "TAKER", "LIMIT", i, at))
        if i % 3 == 0:
            hour = start + dt.timedelta(hours=i + 1)
            reports += [(a, m + "C", hour, D(v)) for (a, m), v in held.items()]
    return rows, spark.createDataFrame(reports, "account_id long, pair string, reported_at timestamp, size decimal(38,10)")


def test_cut_histories_give_back_the_removed_position(spark):
    for seed in (1, 2, 3):
        rows, reports = made_history(spark, seed)
        whole = openings.trade_amounts(spark.createDataFrame(rows, FILL_SCHEMA))
        assert openings.history_gaps(whole, reports).count() == 0
        cut = random.Random(seed).randint(5, 50)
        removed = {}
        for r in rows[:cut]:
            key = (r[1], r[4] + "C")
            removed[key] = removed.get(key, D(0)) + (r[6] if r[5] == "BUY" else -r[6])
        since = reports.where(f"reported_at > '{rows[cut][3]}'")
        gaps = openings.history_gaps(openings.trade_amounts(spark.createDataFrame(rows[cut:], FILL_SCHEMA)), since)
        found = {(r["account_id"], r["pair"]): r["missing"] for r in gaps.where("previous_at is null").collect()}
        assert gaps.where("previous_at is not null").count() == 0
        assert found == {k: v for k, v in removed.items() if v}


def test_blocks_after_a_late_start_end_when_those_of_the_whole_history_do(spark):
    rows, reports = made_history(spark, 7, fills=90)
    whole = spark.createDataFrame(rows, FILL_SCHEMA)
    late = openings.with_openings(spark.createDataFrame(rows[30:], FILL_SCHEMA), reports.where(f"reported_at > '{rows[30][3]}'"))

    def repaid(fills):
        events = loans.loan_events(loans.block_stats(positions.positioned_fills(fills)))
        return {tuple(r) for r in events.where("label = 'Margin Repayment'").select("account_id", "pair", "date").collect()}

    got = repaid(late)
    assert got and got <= repaid(whole)
    assert not repaid(spark.createDataFrame(rows[30:], FILL_SCHEMA)) <= repaid(whole)  # without the opening positions


def test_reports_come_from_funding_rows(spark):
    rows = [(7, "AAA-USD", dt.datetime(2025, 1, 1, 10), D(2))] * 2 + [(7, "AAA-USD", None, D(3)), (7, None, None, None)]
    parsed = spark.createDataFrame(rows, "account_id long, market string, effective timestamp, position_size decimal(20,10)")
    assert [tuple(r) for r in openings.reported_positions(parsed).collect()] == [(7, "AAA-USDC", rows[0][2], D(2))]
    gaps = openings.history_gaps(openings.trade_amounts(worked_fills(spark)), openings.reported_positions(parsed))
    assert [tuple(r) for r in gaps.collect()] == [(7, "AAA-USDC", rows[0][2], None, D(2))]
