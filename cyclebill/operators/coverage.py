"""Coverage analysis: how transactions fall into billing cycles.

All of these work per transaction: after one join with the card terms, the
cycles that can hold a transaction are computed from its date and the card's
billing day (``functions.calendar``), so there is no interval join and no
per-card list of cycles held in memory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cyclebill.functions import calendar as cal
from cyclebill.functions.money import cash_fee, half_up
from cyclebill.operators.billing import as_date, counted_transactions, dated_positive


def transactions_with_cycles(cards: DataFrame, txns: DataFrame, first: str | dt.date,
                             last: str | dt.date, txn_until: str | dt.date | None = None,
                             more: tuple[str, ...] = ()) -> DataFrame:
    """Counted transactions of known cards with ``cycles`` (how many strict
    cycles closing in [first, last] hold each one, 0 to 2) and ``last_close``
    (the latest of their closing dates).  ``more`` names further transaction columns to keep."""
    a, b = as_date(first), as_date(last)
    rows = dated_positive(txns.select("txn_id", "card_id", "txn_date", "amount", "created_ts", *more),
                          None, as_date(txn_until) if txn_until else None)
    terms = cards.select("card_id", "billing_day")
    c1, c2 = cal.strict_candidates(F.col("txn_date"), F.col("billing_day"), a, b)
    return (rows.join(terms, "card_id").repartition("txn_id").distinct()
            .withColumn("cycles", (c1.isNotNull().cast("int") + c2.isNotNull().cast("int"))
                        .cast("bigint"))
            .withColumn("last_close", F.coalesce(c2["billing_end_date"], c1["billing_end_date"])))


def unbilled_transactions(cards: DataFrame, txns: DataFrame, first, last,
                          txn_until) -> DataFrame:
    """Counted transactions that no cycle of their card covers."""
    t = transactions_with_cycles(cards, txns, first, last, txn_until)
    return t.filter(F.col("cycles") == 0).select("txn_id", "card_id", "txn_date")


def double_billed_transactions(cards: DataFrame, txns: DataFrame, first, last) -> DataFrame:
    """Counted transactions lying in two or more cycles of their card."""
    t = transactions_with_cycles(cards, txns, first, last)
    return t.filter(F.col("cycles") >= 2).select("txn_id", "card_id", "txn_date", "cycles")


def late_arriving_transactions(cards: DataFrame, txns: DataFrame, first, last) -> DataFrame:
    """Transactions recorded after the last bill that covers them was produced."""
    t = transactions_with_cycles(cards, txns, first, last)
    recorded = F.to_date("created_ts")
    return (t.filter(F.col("cycles") >= 1)
            .select("txn_id", "card_id", "txn_date", F.col("last_close").alias("bill_date"),
                    recorded.alias("recorded_date"))
            .filter(F.col("recorded_date") > F.col("bill_date"))
            .withColumn("days_late",
                        F.datediff("recorded_date", "bill_date").cast("int")))


def missed_transactions(cards: DataFrame, txns: DataFrame, first, last) -> DataFrame:
    """Transactions that no daily run billed, with the bill date that makes up for it.

    A run bills what is recorded by its date and dated inside its cycle.  What
    came later, or lies between two cycles, goes to the card's first run date in
    [first, last] on which it is both dated and recorded; without one it is left out.
    """
    t = transactions_with_cycles(cards, txns, first, last, more=("txn_type",))
    recorded = F.to_date("created_ts")
    missed = t.filter(F.col("last_close").isNull() | (F.col("last_close") < recorded))
    known = F.greatest("txn_date", recorded, F.lit(as_date(first)))
    return (missed.withColumn("bill_date", cal.next_strict_close(known, F.col("billing_day")))
            .filter(F.col("bill_date") <= F.lit(as_date(last)))
            .select("txn_id", "card_id", "txn_date", "amount", "txn_type", "bill_date"))


def missed_totals(lines: DataFrame) -> DataFrame:
    """What missed transactions add to each bill: their number, sum and cash fees (rounded once)."""
    return (lines.groupBy("card_id", "bill_date")
            .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast(DecimalType(20, 2)).alias("total_amount"),
                 half_up(F.sum(cash_fee(F.col("amount"), F.col("txn_type")))).cast(DecimalType(20, 2)).alias("total_charges")))


def daily_card_sums(txns: DataFrame) -> DataFrame:
    """Counted amounts summed per (card, day).

    Pre-aggregating before the join with bills turns a busy card's many
    transactions into one row per day, so the following join is small and
    free of skew.
    """
    return (counted_transactions(txns.select("txn_id", "card_id", "txn_date", "amount"))
            .groupBy("card_id", "txn_date").agg(F.sum("amount").alias("day_total")))


def bill_line_reconciliation(bills: DataFrame, txns: DataFrame, first, last) -> DataFrame:
    """Each stored bill's total against the counted transactions in its period."""
    a, b = as_date(first), as_date(last)
    sel = bills.filter(F.col("bill_date").between(F.lit(a), F.lit(b))).select(
        "bill_id", "card_id", "billing_start_date", "billing_end_date", "total_amount")
    # Transactions outside every selected period cannot contribute.
    lo, hi = sel.agg(F.min("billing_start_date"), F.max("billing_end_date")).first()
    t = txns
    if lo is not None:
        t = t.filter(F.col("txn_date").between(F.lit(lo), F.lit(hi)))
    days = daily_card_sums(t)
    matched = (sel.join(days, (sel.card_id == days.card_id)
                        & days.txn_date.between(sel.billing_start_date, sel.billing_end_date))
               .groupBy(sel.bill_id).agg(F.sum("day_total").alias("computed")))
    money = DecimalType(20, 2)
    out = sel.join(matched, "bill_id", "left")
    computed = F.coalesce(F.col("computed"), F.lit(0)).cast(money)
    return out.select("bill_id", "card_id", F.col("total_amount").alias("stored_total"),
                      computed.alias("computed_total"),
                      (F.col("total_amount") - computed).cast(money).alias("difference"))


def silent_due_cards(due_cards: DataFrame, txns: DataFrame, start, end) -> DataFrame:
    """Due cards with no counted transaction in [start, end]."""
    active = txns.filter((F.col("amount") > 0)
                         & F.col("txn_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    return due_cards.join(active.select("card_id").distinct(), "card_id", "left_anti")
