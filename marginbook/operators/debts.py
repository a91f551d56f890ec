"""Margin loans of all blocks netted into one running debt per account and currency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions import money as M
from marginbook.operators.loans import LOAN_EVENTS_SQL
from marginbook.operators.scan import assign_buckets, partition_keys, running_sums

WALLET = ["account_id", "currency"]


def net_loans(events: DataFrame) -> DataFrame:
    """One row per instant at which an account's debt in a currency changes.

    ``events`` are the loans and repayments of position blocks, which may
    overlap. Those of the same instant are netted; ``amount`` is the size of the
    change, ``outstanding`` what is owed from then on. The debt is never
    negative and ends at 0.
    """
    change = (F.coalesce(M.exact("received_amount"), F.lit(0)) - F.coalesce(M.exact("sent_amount"), F.lit(0)))
    changes = (events.select("account_id", F.coalesce("received_currency", "sent_currency").alias("currency"), "date",
                             change.alias("change"))
               .groupBy(*WALLET, "date").agg(F.sum("change").cast(M.MONEY).alias("change")).where("change <> 0"))
    bucketed, info = assign_buckets(changes, changes.select(*WALLET, "date"), WALLET, "date")
    owed = running_sums(bucketed.repartition(*partition_keys(WALLET, info)), WALLET, ["date"],
                        {"outstanding": F.col("change")}, info)
    return owed.select(*WALLET, "date",
                       F.when(F.col("change") > 0, M.MARGIN_LOAN).otherwise(M.MARGIN_REPAYMENT).alias("label"),
                       F.abs("change").cast(M.MONEY).alias("amount"), F.col("outstanding").cast(M.MONEY).alias("outstanding"))


NET_LOANS_SQL = f"""WITH changes AS (
  SELECT account_id, coalesce(received_currency, sent_currency) AS currency, date,
    sum(coalesce(received_amount, 0) - coalesce(sent_amount, 0)) AS change
  FROM ({LOAN_EVENTS_SQL}) GROUP BY ALL
)
SELECT account_id, currency, date, CASE WHEN change > 0 THEN 'Margin Loan' ELSE 'Margin Repayment' END AS label,
  CAST(abs(change) AS DECIMAL(38,18)) AS amount,
  CAST(sum(change) OVER (PARTITION BY account_id, currency ORDER BY date) AS DECIMAL(38,18)) AS outstanding
FROM changes WHERE change <> 0"""
