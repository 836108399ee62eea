"""Bill servicing: payments, overdue detection, late fees, interest, status.

Every quantity of a bill comes from one aggregate over its counted payments
(status ``SUCCESS`` ignoring case and surrounding blanks, amount > 0): the sum
paid up to the as-of date and the sum paid up to the bill's own deadline
(due date + grace days).  Payments are reduced to one row per bill before
they meet the bills, so a busy bill or card adds one row, not its payments.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, LongType

from cyclebill.functions.money import MONEY, zero_money
from cyclebill.operators.ids import assign_ids
from cyclebill.schema import PAYMENT_STATUSES

DEFAULT_GRACE_DAYS = 2
PAID = DecimalType(20, 2)


def counted_payments(payments: DataFrame) -> DataFrame:
    """Payments that settle bills: ``SUCCESS`` (case/blank-insensitive), amount > 0."""
    return payments.filter((F.upper(F.trim(F.col("payment_status"))) == "SUCCESS")
                           & (F.col("amount") > 0))


def _paid(c: Column) -> Column:
    """Paid sums are wider than bill amounts: an overpaid bill must not overflow."""
    return F.coalesce(c, F.lit(0)).cast(PAID)


def bill_deadlines(bills: DataFrame, cards: DataFrame,
                   default_grace: int = DEFAULT_GRACE_DAYS) -> DataFrame:
    """Bills with ``deadline`` = due date + the card's grace days (default 2)."""
    grace = cards.select("card_id", F.col("grace_days").alias("_grace"))
    return (bills.join(grace, "card_id", "left")
            .withColumn("deadline", F.date_add(
                "due_date", F.coalesce(F.col("_grace"), F.lit(default_grace)).cast("int")))
            .drop("_grace"))


def payment_positions(bills: DataFrame, cards: DataFrame, payments: DataFrame,
                      as_of: dt.date) -> DataFrame:
    """Each bill with ``paid_amount`` (up to as_of) and ``paid_by_deadline``.

    ``bills`` must hold one row per ``bill_id``.
    """
    with_deadline = bill_deadlines(bills, cards)
    pay = counted_payments(payments).select("bill_id", "payment_date", "amount")
    # Pre-aggregate per (bill, payment date) so that the join sees few rows.
    per_day = pay.groupBy("bill_id", "payment_date").agg(F.sum("amount").alias("amt"))
    keyed = per_day.join(with_deadline.select("bill_id", "deadline"), "bill_id")
    sums = keyed.groupBy("bill_id").agg(
        F.sum(F.when(F.col("payment_date") <= F.lit(as_of), F.col("amt"))).alias("_paid"),
        F.sum(F.when(F.col("payment_date") <= F.col("deadline"), F.col("amt"))).alias("_by_dl"))
    return (with_deadline.join(sums, "bill_id", "left")
            .withColumn("paid_amount", _paid(F.col("_paid")))
            .withColumn("paid_by_deadline", _paid(F.col("_by_dl")))
            .drop("_paid", "_by_dl"))


def remaining(total: Column, paid: Column) -> Column:
    return F.greatest(total - paid, F.lit(0)).cast(MONEY)


def apply_payments(bills: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """paid_amount and remaining_amount of each bill at ``as_of``."""
    pay = (counted_payments(payments).filter(F.col("payment_date") <= F.lit(as_of))
           .groupBy("bill_id").agg(F.sum("amount").alias("_paid")))
    return (bills.join(pay, "bill_id", "left")
            .withColumn("paid_amount", _paid(F.col("_paid")))
            .withColumn("remaining_amount", remaining(F.col("total_amount"), F.col("paid_amount")))
            .drop("_paid"))


def _day(as_of: dt.date | Column) -> Column:
    return as_of if isinstance(as_of, Column) else F.lit(as_of)


def is_overdue(as_of: dt.date | Column) -> Column:
    """Past the deadline with less than min(minimum due, total) paid by then."""
    return ((_day(as_of) > F.col("deadline"))
            & (F.col("paid_by_deadline") < F.least("minimum_due", "total_amount")))


def overdue_bills(positions: DataFrame, as_of: dt.date) -> DataFrame:
    return (positions.filter(is_overdue(as_of))
            .withColumn("unpaid_at_deadline",
                        remaining(F.col("total_amount"), F.col("paid_by_deadline"))))


def with_slab_fee(df: DataFrame, amount: Column, slabs: DataFrame, name: str) -> DataFrame:
    """``df`` with the fee of the slab holding ``amount`` (min <= amount < max;
    NULL = no bound), or NULL where no slab does.  Slabs must not overlap."""
    low, high = F.col("_slab.min_amount"), F.col("_slab.max_amount")
    inside = (low.isNull() | (amount >= low)) & (high.isNull() | (amount < high))
    return (df.join(slabs.select(F.struct("min_amount", "max_amount", "fee").alias("_slab")), inside, "left")
            .withColumn(name, F.col("_slab.fee").cast(MONEY)).drop("_slab"))


def interest_on(balance_days: Column, annual_rate: Decimal) -> Column:
    """Interest on a balance times the days it was open, half-up to cents.

    Computed in whole units of the rate's last decimal place, so the only
    rounding is the last step, for a rate of any number of decimals.
    """
    rate = Decimal(annual_rate)
    places = max(0, -rate.as_tuple().exponent)
    year = F.lit(Decimal(2 * 365 * 10 ** places))
    doubled = ((balance_days * 200).cast(DecimalType(24, 0)) * F.lit(Decimal(int(rate.scaleb(places))))
               ).cast(DecimalType(38, 0)) + F.lit(Decimal(365 * 10 ** places))
    return (((doubled - doubled % year) / year).cast(DecimalType(20, 0)) / F.lit(100)).cast(PAID)


def interest(remaining_amount: Column, due_date: Column, as_of: dt.date | Column,
             annual_rate: Decimal) -> tuple[Column, Column]:
    """(days_past_due, interest): remaining x rate x days / 365, half-up to cents."""
    days = F.greatest(F.datediff(_day(as_of), due_date), F.lit(0)).cast("int")
    value = interest_on(remaining_amount * days.cast(DecimalType(6, 0)), annual_rate).cast(MONEY)
    return days, F.when(days > 0, value).otherwise(zero_money())


def daily_interest(bills: DataFrame, payments: DataFrame, as_of: dt.date, annual_rate: Decimal) -> DataFrame:
    """days_charged and interest of each bill, on the balance open on each day after its due date.

    A bill's balance changes only on days with a payment, so each stretch
    between two of them counts as one row with its length.  Payments are summed
    per bill and day first, which bounds a bill's rows by its days.
    """
    late = (bills.filter(F.col("due_date") < F.lit(as_of))
            .select("bill_id", F.date_add("due_date", 1).alias("since"), F.col("total_amount").cast(PAID).alias("total")))
    paid = (counted_payments(payments).filter(F.col("payment_date") <= F.lit(as_of))
            .groupBy("bill_id", "payment_date").agg(F.sum("amount").cast(PAID).alias("paid")).join(late, "bill_id")
            .select("bill_id", F.greatest("payment_date", "since").alias("day"), "total", "paid"))
    changes = (late.select("bill_id", F.col("since").alias("day"), "total", F.lit(0).cast(PAID).alias("paid")).unionByName(paid)
               .groupBy("bill_id", "day", "total").agg(F.sum("paid").alias("paid")))
    order = Window.partitionBy("bill_id").orderBy("day")
    until = F.coalesce(F.lead("day").over(order), F.date_add(F.lit(as_of), 1))
    balance = F.greatest(F.col("total") - F.sum("paid").over(order), F.lit(0)).cast(PAID)
    charged = (changes.select("bill_id", F.datediff(until, "day").alias("days"), balance.alias("balance")).filter("balance > 0")
               .groupBy("bill_id").agg(F.sum("days").cast("int").alias("days_charged"),
                                       F.sum(F.col("balance") * F.col("days").cast(DecimalType(6, 0))).alias("_weighted")))
    return (bills.select("bill_id").join(charged, "bill_id", "left")
            .select("bill_id", F.coalesce("days_charged", F.lit(0)).alias("days_charged"),
                    F.coalesce(interest_on(F.col("_weighted"), annual_rate), F.lit(0)).cast(PAID).alias("interest")))


def classify(paid: Column, overdue: Column) -> Column:
    """First that holds: PAID, OVERDUE, MIN_PAID, PARTIAL, else GENERATED."""
    return (F.when(paid >= F.col("total_amount"), "PAID")
            .when(overdue, "OVERDUE")
            .when(paid >= F.col("minimum_due"), "MIN_PAID")
            .when(paid > 0, "PARTIAL")
            .otherwise("GENERATED"))


def service_bills(bills: DataFrame, cards: DataFrame, payments: DataFrame, slabs: DataFrame,
                  as_of: dt.date, annual_rate: Decimal) -> DataFrame:
    """Every bill brought up to ``as_of``: paid, remaining, late fee, interest, status."""
    pos = payment_positions(bills, cards, payments, as_of)
    overdue = is_overdue(as_of)
    unpaid_dl = remaining(F.col("total_amount"), F.col("paid_by_deadline"))
    rem = remaining(F.col("total_amount"), F.col("paid_amount"))
    days, value = interest(rem, F.col("due_date"), as_of, annual_rate)
    return with_slab_fee(pos, unpaid_dl, slabs, "_fee").select(
        *pos.columns,
        rem.alias("_remaining"),
        F.when(overdue, F.col("_fee")).otherwise(zero_money()).alias("_late_fee"),
        days.alias("days_past_due"),
        value.alias("_interest"),
        classify(F.col("paid_amount"), overdue).alias("_status"))


def charge_amounts(serviced: DataFrame) -> DataFrame:
    """``late_fee`` and ``interest`` of each bill as rows of charge_type and amount, beside the other columns."""
    charge = F.explode(F.array(*(F.struct(F.lit(c).alias("charge_type"), F.col(c).cast(MONEY).alias("amount"))
                                 for c in ("late_fee", "interest"))))
    return serviced.withColumn("c", charge).select(*serviced.drop("late_fee", "interest").columns, "c.charge_type", "c.amount")


def post_charges(serviced: DataFrame, as_of: dt.date, start_after: int | Column = 0,
                 booked: DataFrame | None = None) -> DataFrame:
    """Ledger rows numbered by (bill_id, type) that bring each bill's late fee
    and interest to their amounts at ``as_of``.

    Both amounts are totals since the due date, so only the difference from
    what ``booked`` ledger rows hold is posted; it is negative where a late
    recorded payment lowers a charge.
    """
    rows = charge_amounts(serviced.select("bill_id", "late_fee", "interest"))
    if booked is not None:
        sums = booked.groupBy("bill_id", "charge_type").agg(F.sum("amount").alias("_booked"))
        rows = (rows.join(sums, ["bill_id", "charge_type"], "left")
                .withColumn("amount", (F.col("amount") - F.coalesce("_booked", F.lit(0))).cast(MONEY)).drop("_booked"))
    rows = rows.filter(F.col("amount").isNotNull() & (F.col("amount") != 0))
    rows = rows.withColumn("applied_date", F.lit(as_of))
    return assign_ids(rows, ["bill_id", "charge_type"], "charge_id", start_after).select(
        "charge_id", "bill_id", "charge_type", "amount", "applied_date")


def payment_reconciliation(payments: DataFrame, bills: DataFrame) -> DataFrame:
    """Payments that do not reconcile with stored bills, one row per issue."""
    b = bills.groupBy("bill_id").agg(
        F.collect_set("card_id").alias("_cards"), F.min("bill_date").alias("_bill_date"))
    j = payments.join(b, "bill_id", "left")
    exists = F.col("_cards").isNotNull()
    status = F.upper(F.trim(F.col("payment_status")))
    issues = F.array_compact(F.array(
        F.when(~exists, F.lit("unknown_bill")),
        F.when(exists & ~F.array_contains("_cards", F.col("card_id")), F.lit("card_mismatch")),
        F.when(F.col("amount") <= 0, F.lit("amount_not_positive")),
        F.when(F.col("payment_status").isNull() | ~status.isin(PAYMENT_STATUSES),
               F.lit("unknown_status")),
        F.when(exists & (F.col("payment_date") < F.col("_bill_date")), F.lit("paid_before_bill"))))
    return (j.select("payment_id", F.explode(issues).alias("issue")).distinct())


def duplicate_payments(payments: DataFrame) -> DataFrame:
    """References collected successfully two or more times, with their payments."""
    p = counted_payments(payments).filter(F.col("txn_reference").isNotNull())
    return (p.groupBy("txn_reference")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.sum("amount").cast(DecimalType(20, 2)).alias("total_amount"),
                 F.sort_array(F.collect_list("payment_id")).cast(ArrayType(LongType()))
                 .alias("payment_ids"))
            .filter(F.col("payment_count") >= 2))


def servicing_rollforward(bills: DataFrame, cards: DataFrame, payments: DataFrame,
                          slabs: DataFrame, as_of: dt.date, annual_rate: Decimal) -> DataFrame:
    """Roll each card's account forward bill by bill.

    Each bill issued by ``as_of`` is serviced at the date the card's next bill
    closes (the last one at ``as_of``): the late fee when it is overdue by
    then, and interest on what remains for the days past due.  ``payments``
    are all that the card's bills received since the bill before, whichever
    bill they were for, so a late payment lowers the balance when it arrives.
    closing = opening + purchases + late fee + interest - payments.

    A cycle stored under several bill ids is charged once, under its smallest
    id, and payments for any of them count.  The per-card window holds one row
    per stored bill (about one a month), so even the busiest card is short.
    """
    cycle = Window.partitionBy("card_id", "billing_start_date", "billing_end_date")
    w = Window.partitionBy("card_id").orderBy("bill_date", "bill_id")
    issued = bills.filter(F.col("bill_date") <= F.lit(as_of)).withColumn("kept_id", F.min("bill_id").over(cycle))
    kept = issued.filter("bill_id = kept_id").drop("kept_id")
    period = (kept.withColumn("service_date", F.coalesce(F.lead("bill_date").over(w), F.lit(as_of)))
              .withColumn("previous_date", F.lag("service_date").over(w)))
    with_deadline = bill_deadlines(period, cards)
    pay = (counted_payments(payments).filter(F.col("payment_date") <= F.lit(as_of))
           .groupBy("bill_id", "payment_date").agg(F.sum("amount").alias("amt"))
           .join(issued.select("bill_id", "card_id", "kept_id"), "bill_id")
           .groupBy("card_id", F.col("kept_id").alias("bill_id"), "payment_date").agg(F.sum("amt").alias("amt")))
    keyed = pay.drop("card_id").join(with_deadline.select("bill_id", "deadline", "service_date"), "bill_id")
    sums = keyed.groupBy("bill_id").agg(
        F.sum(F.when(F.col("payment_date") <= F.col("service_date"), F.col("amt"))).alias("_p"),
        F.sum(F.when(F.col("payment_date") <= F.col("deadline"), F.col("amt"))).alias("_d"))
    received = (pay.groupBy("card_id", "payment_date").agg(F.sum("amt").alias("amt"))
                .join(period.select("card_id", F.col("bill_id").alias("_in"), "previous_date", "service_date"), "card_id")
                .filter((F.col("payment_date") <= F.col("service_date"))
                        & (F.col("previous_date").isNull() | (F.col("payment_date") > F.col("previous_date"))))
                .groupBy(F.col("_in").alias("bill_id")).agg(F.sum("amt").alias("_r")))
    pos = (with_deadline.join(sums, "bill_id", "left").join(received, "bill_id", "left")
           .withColumn("paid_amount", _paid(F.col("_p")))
           .withColumn("paid_by_deadline", _paid(F.col("_d"))))
    rem = remaining(F.col("total_amount"), F.col("paid_amount"))
    _, charged = interest(rem, F.col("due_date"), F.col("service_date"), annual_rate)
    pos = with_slab_fee(pos, remaining(F.col("total_amount"), F.col("paid_by_deadline")), slabs, "_fee")
    step = pos.select("card_id", "bill_id", "bill_date", "service_date",
                      F.col("total_amount").alias("purchases"), _paid(F.col("_r")).alias("payments"),
                      F.when(is_overdue(F.col("service_date")), F.coalesce("_fee", zero_money()))
                      .otherwise(zero_money()).alias("late_fee"), charged.alias("interest"))
    change = F.col("purchases") + F.col("late_fee") + F.col("interest") - F.col("payments")
    closing = F.sum(change).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast(PAID)
    return (step.withColumn("closing_balance", closing)
            .withColumn("opening_balance", (F.col("closing_balance") - change).cast(PAID))
            .select("card_id", "bill_id", "bill_date", "service_date", "opening_balance",
                    "purchases", "payments", "late_fee", "interest", "closing_balance"))
