"""Exact decimal money arithmetic.

Rates are decimal literals, never floats, and rounding is half-up to cents,
applied once per bill.  Spark's ``round`` rounds half-up (``bround`` would be
half-even).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(10, 2)
MONEY_MAX = Decimal("99999999.99")

# Billing rules: 2% fee on cash withdrawals, minimum due = max(5% of total, 200.00).
CASH_FEE_RATE = Decimal("0.02")
MINIMUM_DUE_RATE = Decimal("0.05")
MINIMUM_DUE_FLOOR = Decimal("200.00")
CASH_WITHDRAWAL = "cash_withdrawal"


def dec(value: str | Decimal) -> Column:
    """A decimal literal (never a double)."""
    return F.lit(Decimal(str(value)))


def fit_money(c: Column) -> Column:
    """Cast to decimal(10,2), giving NULL when the value does not fit."""
    return F.when(c.between(-MONEY_MAX, MONEY_MAX), c.cast(MONEY))


def half_up(c: Column, scale: int = 2) -> Column:
    return F.round(c, scale)


def zero_money() -> Column:
    return F.lit(Decimal("0.00")).cast(MONEY)


def cash_fee(amount: Column, txn_type: Column, rate: Decimal = CASH_FEE_RATE) -> Column:
    """Unrounded fee per transaction: rate x amount on exact ``cash_withdrawal``.

    The type must match exactly (case and blanks matter); any other type,
    NULL included, pays nothing.
    """
    fee = F.when(txn_type == F.lit(CASH_WITHDRAWAL), amount * dec(rate)).otherwise(dec("0"))
    return fee.cast(DecimalType(12, 4))


def minimum_due(total: Column, rate: Decimal = MINIMUM_DUE_RATE,
                floor: Decimal = MINIMUM_DUE_FLOOR) -> Column:
    """Larger of ``rate`` x total (half-up to cents) and ``floor``."""
    return F.greatest(half_up(total * dec(rate)), dec(floor))
