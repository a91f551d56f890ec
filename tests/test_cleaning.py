"""Validation covers every fill once, and results do not depend on input order or splits."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from marginbook import jobs
from marginbook.operators import cleaning, positions
from marginbook.sources import tables as T
from tests.fixtures import FILL_SCHEMA


def test_clean_and_quarantine_partition_the_fill_ids(spark, sf001, odd):
    for path in (sf001, odd):
        fills = T.fills(spark, path)
        good = jobs.clean_fills(spark, path).select("fill_id")
        bad = jobs.fill_quarantine(spark, path).select("fill_id")
        ids = fills.select("fill_id").distinct()
        both = good.unionByName(bad)
        assert both.count() == ids.count()
        assert both.distinct().count() == ids.count()


def test_reasons_in_order(spark):
    t = dt.datetime(2025, 3, 1)
    # Made-up raw fills, each failing a different check (the first two fail several).
    rows = [
        (1, 1, 1, "not a date", None, None, None, None, None, "TAKER", "LIMIT", 1, t),
        (2, 1, 2, "2025-03-01T10:00:30.123Z", None, "sideways", D("1"), D("1"), None, "TAKER", "LIMIT", 1, t),
        (3, 1, 3, "2025-03-01 10:00:30.123", "ARX-USD", " sideways ", D("1"), D("1"), None, "TAKER", "LIMIT", 1, t),
        (4, 1, 4, "2025-03-01T10:00:30.123Z", "ARX-USD", " buy ", None, D("1"), None, "TAKER", "LIMIT", 1, t),
        (5, 1, 5, "2025-03-01T10:00:30.123Z", "ARX-USD", "SELL", D("1"), None, None, "TAKER", "LIMIT", 1, t),
        (6, 1, 6, "", "ARX-USD", "SELL", D("1"), D("1"), None, "TAKER", "LIMIT", 1, t),
        (7, 1, 7, "2025-03-01 10:00:30.123", "ARX-USD", " buy ", D("1"), D("2"), None, "MAKER", "LIMIT", 1, t),
    ]
    fills = spark.createDataFrame(rows, FILL_SCHEMA)
    got = {r["fill_id"]: r["reason"] for r in cleaning.fill_quarantine(fills).collect()}
    assert got == {1: "bad_time", 2: "no_market", 3: "bad_side", 4: "no_size", 5: "no_price", 6: "bad_time"}
    good = cleaning.clean_fills(fills).collect()
    assert len(good) == 1 and good[0]["side"] == "Buy" and good[0]["fee"] is None
    assert good[0]["created"] == dt.datetime(2025, 3, 1, 10, 0, 30, 123000)


def test_positions_do_not_depend_on_input_order(spark, sf001):
    fills = T.fills(spark, sf001)
    shuffled = fills.repartition(5, F.rand(seed=3)).orderBy(F.rand(seed=4))
    a = positions.position_blocks(positions.positioned_fills(fills))
    b = positions.position_blocks(positions.positioned_fills(shuffled))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
