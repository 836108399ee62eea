"""Bill generation: due cards, cycles, cycle transactions, totals and bills.

Plan shape (for one run date or a range of them):

1. scan ``card_txns`` with literal date bounds and ``amount > 0`` pushed into
   the Parquet reader;
2. inner-join the card terms (``billing_day``, ``due_days``) of the cards
   that can close in the range; Spark broadcasts the card side only when its
   measured size allows, otherwise it uses a shuffle join whose skewed
   partition (a very busy card) AQE splits;
3. drop repeated rows (copies share every column) with a hash aggregate:
   partial deduplication on each task, then a shuffle on the row values;
4. compute the at most two cycles that can hold each transaction directly from
   its date and the billing day, and keep cycles closing on a run date;
5. aggregate per cycle key; the partial aggregate collapses a hot card to one
   row per task before the final shuffle.

There is no interval join and no cards x calendar product.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cyclebill.functions import calendar as cal
from cyclebill.functions.money import (CASH_FEE_RATE, MINIMUM_DUE_FLOOR,
                                       MINIMUM_DUE_RATE, cash_fee,
                                       fit_money, half_up, minimum_due,
                                       zero_money)
from cyclebill.schema import BILL_COLUMNS, CYCLE_KEY


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_range(first: str | dt.date, last: str | dt.date) -> list[dt.date]:
    a, b = as_date(first), as_date(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


@dataclass(frozen=True)
class BillingPolicy:
    """Billing rules and their options.

    ``clamp_month_end`` closes day-29..31 cards on the last day of shorter
    months and starts each cycle the day after the previous close, so every
    day belongs to exactly one cycle.  Without it a card closes only on its
    exact day and both period ends are included, unless ``include_start`` is
    false: then a cycle starts the day after the date one month back, so no
    transaction is billed twice.  ``cap_minimum_at_total``
    lowers a minimum due above the total (a total under the floor) to the
    total, so such bills pass the total-covers-minimum rule.
    """

    cash_fee_rate: Decimal = CASH_FEE_RATE
    minimum_due_rate: Decimal = MINIMUM_DUE_RATE
    minimum_due_floor: Decimal = MINIMUM_DUE_FLOOR
    clamp_month_end: bool = False
    include_start: bool = True
    cap_minimum_at_total: bool = False


DEFAULT_POLICY = BillingPolicy()


def cards_due(cards: DataFrame, run_date: str | dt.date,
              policy: BillingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Cards whose cycle closes on ``run_date`` (card status plays no part)."""
    r = as_date(run_date)
    day = F.col("billing_day")
    if policy.clamp_month_end:
        first = F.lit(r.replace(day=1))
        return cards.filter(cal.clamped_close(first, day) == F.lit(r))
    return cards.filter(day == F.lit(r.day))


def billing_period(cards: DataFrame, run_date: str | dt.date,
                   policy: BillingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Each due card with ``billing_start_date`` and ``billing_end_date``."""
    r = as_date(run_date)
    due = cards_due(cards, r, policy)
    end = F.lit(r)
    if policy.clamp_month_end:
        prev_first = F.add_months(F.lit(r.replace(day=1)), -1)
        start = F.date_add(cal.clamped_close(prev_first, F.col("billing_day")), 1)
    else:
        start = F.add_months(end, -1)
        if not policy.include_start:
            start = F.date_add(start, 1)
    return due.withColumns({"billing_start_date": start, "billing_end_date": end})


def counted_transactions(txns: DataFrame, first: dt.date | None = None,
                         last: dt.date | None = None) -> DataFrame:
    """Transactions that count towards bills: ``amount > 0``, once per ``txn_id``.

    Rows that share a ``txn_id`` are identical copies, so removing repeated
    rows (``distinct`` over the selected columns) keeps exactly one per
    ``txn_id``; it plans as a hash aggregate with map-side partial
    deduplication.  Optional literal date bounds are applied first so that
    the Parquet scan skips row groups outside them.
    """
    return dated_positive(txns, first, last).distinct()


def dated_positive(txns: DataFrame, first: dt.date | None = None,
                   last: dt.date | None = None) -> DataFrame:
    """Rows with ``amount > 0`` inside optional literal date bounds."""
    out = txns.filter(F.col("amount") > 0)
    if first is not None:
        out = out.filter(F.col("txn_date") >= F.lit(first))
    if last is not None:
        out = out.filter(F.col("txn_date") <= F.lit(last))
    return out


def month_before(d: dt.date) -> dt.date:
    """One calendar month before ``d`` (same day, or the shorter month's last day)."""
    last_prev = d.replace(day=1) - dt.timedelta(days=1)
    return last_prev.replace(day=min(d.day, last_prev.day))


def _scan_bounds(first: dt.date, last: dt.date) -> tuple[dt.date, dt.date]:
    """Oldest transaction date any cycle closing in [first, last] can hold."""
    prev_month = (first.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    return prev_month, last


def _due_day_filter(cards: DataFrame, run_dates: list[dt.date],
                    policy: BillingPolicy) -> DataFrame:
    """Keep only cards that can close on one of the run dates."""
    day = F.col("billing_day")
    closes = day.isin(sorted({r.day for r in run_dates}))
    if policy.clamp_month_end:
        month_ends = [r.day for r in run_dates if (r + dt.timedelta(days=1)).day == 1]
        if month_ends:
            closes = closes | day.between(min(month_ends), 31)
    return cards.filter(closes)


def cycle_transactions(cards: DataFrame, txns: DataFrame, first: str | dt.date,
                       last: str | dt.date | None = None,
                       policy: BillingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Counted transactions of cards with a cycle closing in [first, last].

    Plan: literal date bounds and ``amount > 0`` reach the Parquet scan; the
    card terms are joined next (a broadcast when Spark measures them small,
    otherwise a shuffle join whose hot-card partition AQE splits); repeats
    are removed with a hash aggregate; cycles come from column expressions.

    One row per (cycle, transaction): with the strict calendar a transaction
    dated on a closing day appears in both cycles that share that day.
    Columns: card_id, billing_start_date, billing_end_date, txn_id, txn_date,
    amount, txn_type, cash_fee (unrounded) plus the card's ``due_days``.
    """
    a = as_date(first)
    b = as_date(last) if last is not None else a
    lo, hi = _scan_bounds(a, b)
    rows = dated_positive(txns.select("txn_id", "card_id", "txn_date", "amount", "txn_type"),
                          lo, hi)
    terms = _due_day_filter(cards, date_range(a, b), policy).select(
        "card_id", "billing_day", "due_days")
    # Join the (often very selective) card terms before removing repeats, so
    # only transactions of cards that can close in the range are shuffled.
    # Dealing them out by txn_id lets Spark split a very busy card in the join
    # and spreads its transactions over all tasks afterwards.
    joined = rows.join(terms, "card_id").repartition("txn_id").distinct()
    day = F.col("billing_day")
    if policy.clamp_month_end:
        with_cycles = joined.withColumn("cycle", cal.clamped_cycle(F.col("txn_date"), day))
    else:
        with_cycles = joined.withColumn("cycle", cal.explode_cycles(
            cal.strict_candidates(F.col("txn_date"), day, a, b, policy.include_start)))
    return (with_cycles
            .filter(F.col("cycle").isNotNull()
                    & F.col("cycle.billing_end_date").between(F.lit(a), F.lit(b)))
            .select("card_id",
                    F.col("cycle.billing_start_date").alias("billing_start_date"),
                    F.col("cycle.billing_end_date").alias("billing_end_date"),
                    "txn_id", "txn_date", "amount", "txn_type",
                    cash_fee(F.col("amount"), F.col("txn_type"),
                             policy.cash_fee_rate).alias("cash_fee"),
                    "due_days"))


def card_totals(cycle_txns: DataFrame) -> DataFrame:
    """Exact sums per cycle key: total_amount, cash_fee_total, txn_count.

    ``due_days`` depends only on the card, so it rides along as a grouping
    column instead of being joined back afterwards.
    """
    return (cycle_txns
            .groupBy(*CYCLE_KEY, "due_days")
            .agg(F.sum("amount").alias("total_amount"),
                 F.sum("cash_fee").alias("cash_fee_total"),
                 F.count(F.lit(1)).alias("txn_count")))


def bills_from_totals(totals: DataFrame,
                      policy: BillingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Bill records from cycle totals.

    total and remaining = the exact total; minimum due = max(rate x total,
    floor) half-up; total_charges = cash fees rounded once; late fee and
    interest 0.00; status ``GENERATED``; due date = bill date + due_days.  A
    total that does not fit decimal(10,2) gives NULL amounts.
    """
    total = F.col("total_amount")
    fits = fit_money(total)
    minimum = minimum_due(total, policy.minimum_due_rate, policy.minimum_due_floor)
    if policy.cap_minimum_at_total:
        minimum = F.least(minimum, total)
    return totals.select(
        "card_id", "billing_start_date", "billing_end_date",
        F.col("billing_end_date").alias("bill_date"),
        F.date_add("billing_end_date", F.col("due_days").cast("int")).alias("due_date"),
        fits.alias("total_amount"),
        F.when(fits.isNotNull(), fit_money(minimum)).alias("minimum_due"),
        fits.alias("remaining_amount"),
        zero_money().alias("late_fee"),
        zero_money().alias("interest"),
        fit_money(half_up(F.col("cash_fee_total"))).alias("total_charges"),
        F.lit("GENERATED").alias("bill_status"))


def generate_bills(cards: DataFrame, txns: DataFrame, first: str | dt.date,
                   last: str | dt.date | None = None,
                   policy: BillingPolicy = DEFAULT_POLICY) -> DataFrame:
    """One bill per due card with activity, for every run date in [first, last].

    A range gives exactly the union of the single-day results.
    """
    cyc = cycle_transactions(cards, txns, first, last, policy)
    return bills_from_totals(card_totals(cyc), policy).select(*BILL_COLUMNS)


def public_cycle_transactions(cycle_txns: DataFrame) -> DataFrame:
    return cycle_txns.drop("due_days")


def public_card_totals(totals: DataFrame) -> DataFrame:
    return totals.select(*CYCLE_KEY, "total_amount",
                         F.col("cash_fee_total").cast(DecimalType(22, 4)).alias("cash_fee_total"),
                         "txn_count")


def billing_day_summary(cards: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Due cards per run date of [first, last]; ``no_cards_due`` marks empty days.

    Cards are counted per billing day first (one row per distinct day), then
    matched to a calendar of the run dates, so the work does not multiply
    cards by days.
    """
    a, b = as_date(first), as_date(last)
    spark = cards.sparkSession
    calendar = (spark.range((b - a).days + 1)
                .select(F.date_add(F.lit(a), F.col("id").cast("int")).alias("run_date"))
                .withColumn("billing_day", F.dayofmonth("run_date")))
    per_day = cards.groupBy("billing_day").agg(F.count(F.lit(1)).alias("due_cards"))
    due = F.coalesce(F.col("due_cards"), F.lit(0)).cast("bigint")
    return (calendar.join(per_day, "billing_day", "left")
            .select("run_date", due.alias("due_cards"), (due == 0).alias("no_cards_due")))
