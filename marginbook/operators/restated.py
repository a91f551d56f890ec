"""Loan events that changed after they were reported, because fills landed late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions.times import parse_fill_time
from marginbook.operators import loans
from marginbook.operators.positions import KEYS, positioned_fills

EVENT_KEYS = ["account_id", "pair", "block", "label"]
FACTS = ("date", "amount", "currency")


def _events(fills: DataFrame, prefix: str) -> DataFrame:
    """Loan events with one date, amount and currency each, named after ``prefix``."""
    events = loans.loan_events(loans.block_stats(positioned_fills(fills)))
    return events.select(*EVENT_KEYS, F.col("date").alias(f"{prefix}_date"),
                         F.coalesce("received_amount", "sent_amount").alias(f"{prefix}_amount"),
                         F.coalesce("received_currency", "sent_currency").alias(f"{prefix}_currency"))


def restated_loans(fills: DataFrame, cutoff: str) -> DataFrame:
    """Events reported at ``cutoff`` (UTC) that fills landing later added, removed or changed.

    Only fills traded before the cut-off count. Accounts and markets without
    a late fill can't differ, so they are left out before any position is
    computed.
    """
    instant = F.lit(cutoff).cast("timestamp")
    traded = fills.where(parse_fill_time("created_at") < instant)
    late = traded.where(F.col("ingested_at") >= instant).select(*KEYS).distinct()
    touched = traded.join(late, KEYS, "left_semi")
    reported = _events(touched.where(F.col("ingested_at") < instant), "reported")
    corrected = _events(touched, "corrected")
    same = F.lit(True)
    for fact in FACTS:
        same = same & F.col(f"reported_{fact}").eqNullSafe(F.col(f"corrected_{fact}"))
    change = (F.when(F.col("in_report").isNull(), F.lit("added"))
              .when(F.col("in_correction").isNull(), F.lit("removed")).otherwise(F.lit("changed")))
    return (reported.withColumn("in_report", F.lit(True))
            .join(corrected.withColumn("in_correction", F.lit(True)), EVENT_KEYS, "full")
            .where(F.col("in_report").isNull() | F.col("in_correction").isNull() | ~same)
            .select(*EVENT_KEYS, change.alias("change"), *[f"reported_{f}" for f in FACTS],
                    *[f"corrected_{f}" for f in FACTS]))


# Reference SQL (DuckDB): all events of both states, compared by a full join.

def _state_sql(landed: str) -> str:
    from marginbook.operators.cleaning import FILL_TIME_SQL

    return f"""SELECT account_id, pair, block, label, date, coalesce(received_amount, sent_amount) AS amount,
    coalesce(received_currency, sent_currency) AS currency
  FROM (WITH fills AS (SELECT * FROM main.fills WHERE ({FILL_TIME_SQL}) < TIMESTAMP '2025-07-01'{landed})
        SELECT * FROM ({loans.LOAN_EVENTS_SQL}))"""


RESTATED_LOANS_SQL = f"""WITH r AS ({_state_sql(" AND ingested_at < TIMESTAMP '2025-07-01'")}),
c AS ({_state_sql("")})
SELECT account_id, pair, block, label,
  CASE WHEN r.date IS NULL THEN 'added' WHEN c.date IS NULL THEN 'removed' ELSE 'changed' END AS change,
  r.date AS reported_date, r.amount AS reported_amount, r.currency AS reported_currency,
  c.date AS corrected_date, c.amount AS corrected_amount, c.currency AS corrected_currency
FROM r FULL JOIN c USING (account_id, pair, block, label)
WHERE r.date IS DISTINCT FROM c.date OR r.amount IS DISTINCT FROM c.amount OR r.currency IS DISTINCT FROM c.currency"""
