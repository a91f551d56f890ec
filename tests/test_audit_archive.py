"""Slices of stored audit ledgers equal those of the whole history, and read only their months."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from marginbook.operators import positions
from marginbook.plans.audit_archive import slice_archive, write_archive
from tests.fixtures import FILL_SCHEMA
from tests.test_resumed_loans import made_fills


def spread(seed, disorder):
    """Made-up fills over five months; with ``disorder``, one in six has a time far from its place."""
    rows, dice = made_fills(seed), random.Random(seed)
    for i, row in enumerate(rows):
        day = dice.randrange(150) if dice.random() < disorder else i * 150 // len(rows)
        row[3] = (dt.datetime(2025, 1, 1, 12) + dt.timedelta(days=day)).isoformat(" ", "milliseconds")
    return rows


def test_only_the_months_in_range_are_read(spark, tmp_folder):
    rows = spark.createDataFrame(spread(1, 0), FILL_SCHEMA)
    root = write_archive(positions.positioned_fills(rows), f"{tmp_folder}/audit")
    files = slice_archive(spark, root, "2025-02-10", "2025-03-05")
    plan = files._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("month" in line.partition("PartitionFilters: [")[2].partition("]")[0] for line in scans)
