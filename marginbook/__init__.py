"""marginbook: perpetual-futures account history turned into tax ledgers, on Spark.

Fills, transfers and funding payments of many accounts go in; signed transfer
ledgers, deposit swaps, daily funding, trade ledgers, flat-to-flat position
blocks and the margin loans inferred from them come out, together with audit
ledgers, date slices and a set of reconciliation reports.

Everything is a lazy ``DataFrame -> DataFrame`` function built from Spark's own
operators; money stays exact decimal end to end.
"""

__version__ = "0.1.0"
