"""Exact decimal money expressions and the fixed labels of the ledgers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,18)"
SIZE = "decimal(20,10)"
SIGNED_SIZE = "decimal(21,10)"
PRICE = "decimal(17,8)"
POSITION = "decimal(38,8)"
QUANTITY = "decimal(38,10)"

# Fixed texts of the tax ledgers: the settlement currency, funding labels,
# swap labels and the two legs of a margin loan.
USDC = "USDC"
MARGIN_FEE = "Margin Fee"
LENDING_INTEREST = "Lending Interest"
FUNDING = "Funding"
SWAP = "Swap"
AUTO_DEPOSIT = "Auto Deposit"
MARGIN_LOAN = "Margin Loan"
MARGIN_REPAYMENT = "Margin Repayment"

# Transfer types whose debit is shown negative in the transfer ledger.
NEGATED_TRANSFER_TYPES = ("FAST_WITHDRAWAL",)
# Transfer types that move money out of the account.
WITHDRAWAL_TYPES = ("FAST_WITHDRAWAL", "WITHDRAWAL")


def parse_decimal(c: Column | str, dtype: str = MONEY) -> Column:
    """Decimal text, plain or in exponent form, to an exact decimal; null if not a number."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast(dtype)


def exact(c: Column | str) -> Column:
    """Money with room for sums: Spark drops a decimal place when it adds two ``decimal(38,18)``."""
    return (F.col(c) if isinstance(c, str) else c).cast("decimal(36,18)")


def zero(dtype: str = MONEY) -> Column:
    return F.lit(0).cast(dtype)


def sum_or_zero(c: Column, dtype: str = MONEY) -> Column:
    """Sum ignoring nulls; 0 when there is nothing to add."""
    return F.coalesce(F.sum(c), zero(dtype)).cast(dtype)


def blank_to_null(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)
