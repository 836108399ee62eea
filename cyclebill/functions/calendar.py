"""Billing-cycle date arithmetic as column expressions.

A card closes its cycle on ``billing_day``.  Two calendars are supported:

* strict (default): a card closes on day ``d`` only in months that have a day
  ``d``; the cycle runs from one calendar month before the close (same day, or
  that month's last day when shorter) to the close, both ends included, so a
  transaction dated on a closing day belongs to two cycles and month ends of
  day-29..31 cards leave gaps.
* clamped: a card closes on ``min(d, last day of month)`` every month and the
  cycle starts the day after the previous close, so cycles tile the calendar.

Instead of an interval join between transactions and a table of cycles, the
cycles that can contain a transaction date are computed directly from the
date and the billing day: at most two closing dates (this month's and next
month's) qualify.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def days_in_month(first_of_month: Column) -> Column:
    return F.dayofmonth(F.last_day(first_of_month))


def valid_billing_day(day: Column) -> Column:
    return day.between(1, 31)


def strict_close(first_of_month: Column, day: Column) -> Column:
    """Closing date in a month under the strict rule, NULL when there is none."""
    return F.when(valid_billing_day(day) & (day <= days_in_month(first_of_month)),
                  F.date_add(first_of_month, (day - 1).cast("int")))


def clamped_close(first_of_month: Column, day: Column) -> Column:
    """Closing date in a month under the clamped rule, NULL for invalid days."""
    return F.when(valid_billing_day(day),
                  F.date_add(first_of_month,
                             (F.least(day, days_in_month(first_of_month)) - 1).cast("int")))


def strict_cycle_start(close: Column) -> Column:
    """One calendar month before the close (clamped to the shorter month's end)."""
    return F.add_months(close, -1)


def next_strict_close(d: Column, day: Column) -> Column:
    """First strict closing date on or after ``d``; of three months in a row, one
    has both the day and a close that is not past."""
    closes = (strict_close(F.add_months(month_start(d), k), day) for k in range(3))
    return F.coalesce(*(F.when(close >= d, close) for close in closes))


def strict_candidates(txn_date: Column, day: Column, first=None, last=None,
                      include_start: bool = True) -> list[Column]:
    """The two strict cycles that can hold ``txn_date``: this month's close and
    next month's.

    Each is a struct ``(billing_start_date, billing_end_date)``, or NULL when
    the cycle does not exist, does not contain the date, or (with ``first``
    and ``last``) does not close inside [first, last].

    Membership reduces to day-number comparisons, with n0 and n1 the lengths
    of the date's month and the next month: this month's close (day d) holds
    the date when d <= n0 and day(date) <= d; next month's close holds it
    when d <= n1 and min(d, n0) <= day(date).  Dates are built only for the
    result, which keeps the expression cheap wherever Spark evaluates it.
    With ``include_start=False`` a cycle starts the day after the date one
    month back, so a closing day belongs to the cycle it closes only.
    """
    m0 = month_start(txn_date)
    m1 = F.add_months(m0, 1)
    n0 = F.dayofmonth(F.last_day(txn_date))
    n1 = F.dayofmonth(F.last_day(m1))
    t = F.dayofmonth(txn_date)
    valid = valid_billing_day(day)
    end0 = F.date_add(m0, (day - 1).cast("int"))
    end1 = F.date_add(m1, (day - 1).cast("int"))
    holds0 = valid & (day <= n0) & (t <= day)
    if include_start:
        holds1 = valid & (day <= n1) & (F.least(day, n0) <= t)
        start0 = F.add_months(end0, -1)
        start1 = F.date_add(m0, (F.least(day, n0) - 1).cast("int"))
    else:
        holds1 = valid & (day <= n1) & (F.least(day, n0) < t)
        start0 = F.date_add(F.add_months(end0, -1), 1)
        start1 = F.date_add(m0, F.least(day, n0).cast("int"))
    out = []
    for holds, start, end in ((holds0, start0, end0), (holds1, start1, end1)):
        cond = holds
        if first is not None:
            cond = cond & (end >= F.lit(first))
        if last is not None:
            cond = cond & (end <= F.lit(last))
        out.append(F.when(cond, F.struct(start.alias("billing_start_date"),
                                          end.alias("billing_end_date"))))
    return out


def explode_cycles(candidates: list[Column]) -> Column:
    """One row per candidate (NULL candidates are filtered out afterwards)."""
    return F.explode(F.array(*candidates))


def clamped_cycle(txn_date: Column, day: Column) -> Column:
    """The one clamped cycle ``(billing_start_date, billing_end_date)`` holding the date."""
    m0 = month_start(txn_date)
    this_close = clamped_close(m0, day)
    end = F.when(txn_date <= this_close, this_close).otherwise(
        clamped_close(F.add_months(m0, 1), day))
    start = F.date_add(clamped_close(F.add_months(month_start(end), -1), day), 1)
    return F.when(valid_billing_day(day),
                  F.struct(start.alias("billing_start_date"), end.alias("billing_end_date")))
