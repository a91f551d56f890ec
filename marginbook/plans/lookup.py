"""Inspection of one pair's (or every pair's) audit ledger or loan data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.operators import loans, positions

KINDS = ("trade", "buy_side", "sell_side")


def pair_lookup(positioned: DataFrame, kind: str, pair: str | None = None) -> DataFrame:
    """``trade``: the audit ledger; ``buy_side``/``sell_side``: USDC or crypto loan events.

    ``pair`` narrows to one pair (an unknown pair gives an empty result);
    any other kind raises ``ValueError``.
    """
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {', '.join(KINDS)}, not {kind!r}")
    if kind == "trade":
        df, col = positions.position_audit(positioned), "pair_key"
    else:
        events = loans.loan_events(loans.block_stats(positioned))
        df = loans.usdc_loans(events) if kind == "buy_side" else loans.crypto_loans(events)
        col = "pair"
    return df if pair is None else df.where(F.col(col) == pair)
