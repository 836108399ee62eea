"""Card accounts over time: the history of one account and what all accounts owe day by day."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclebill.functions.money import MONEY
from cyclebill.operators import servicing as S

#: Order of the entries of one day.
ENTRY_TYPES = ["bill", "payment", "late_fee", "interest"]

#: Width of the ranges of bill ids that a day's entries are split into.
BILL_RANGE = 1 << 16


def account_entries(bills: DataFrame, cards: DataFrame, payments: DataFrame, slabs: DataFrame,
                    as_of: dt.date, annual_rate: Decimal) -> DataFrame:
    """All that changed an account by ``as_of``: card_id, entry_date, entry_type, bill_id, payment_id, amount.

    Bills and charges raise the balance and collected payments lower it, each
    on the card of its bill, whichever card the payment names.
    """
    day, no_payment = F.lit(as_of), F.lit(None).cast("long").alias("payment_id")
    billed = (bills.filter(F.col("bill_date") <= day)
              .select("card_id", F.col("bill_date").alias("entry_date"), F.lit("bill").alias("entry_type"),
                      "bill_id", no_payment, F.col("total_amount").alias("amount")))
    paid = (S.counted_payments(payments).filter(F.col("payment_date") <= day).drop("card_id")
            .join(bills.select("bill_id", "card_id"), "bill_id")
            .select("card_id", F.col("payment_date").alias("entry_date"), F.lit("payment").alias("entry_type"),
                    "bill_id", "payment_id", (-F.col("amount")).cast(MONEY).alias("amount")))
    serviced = S.service_bills(bills, cards, payments, slabs, as_of, annual_rate)
    charged = (S.charge_amounts(serviced.select("card_id", "bill_id", F.col("_late_fee").alias("late_fee"),
                                                F.col("_interest").alias("interest")))
               .filter("amount <> 0")
               .select("card_id", day.alias("entry_date"), F.col("charge_type").alias("entry_type"),
                       "bill_id", no_payment, "amount"))
    return billed.unionByName(paid).unionByName(charged)


def card_ledger(entries: DataFrame) -> DataFrame:
    """``entries`` numbered per card in date order, with the balance after each.

    A card's entries are cut into slices by day, type and range of bill ids.
    Only the slices' counts and sums are added up along the whole card, so a
    card with very many entries is spread over tasks.  ``entries`` are read
    twice; store them first when they are costly.
    """
    place = F.array_position(F.array(*map(F.lit, ENTRY_TYPES)), F.col("entry_type"))
    sliced = entries.withColumn("_slice", F.struct("entry_date", place.alias("type"),
                                                   F.floor(F.col("bill_id") / F.lit(BILL_RANGE)).alias("bills")))
    before = Window.partitionBy("card_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (sliced.groupBy("card_id", "_slice").agg(F.count("*").alias("_n"), F.sum("amount").alias("_sum"))
               .select("card_id", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_entries"),
                       F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_balance")))
    inside = Window.partitionBy("card_id", "_slice").orderBy("bill_id", "payment_id")
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    return (sliced.withColumn("_no", F.row_number().over(inside)).withColumn("_sum", F.sum("amount").over(so_far))
            .join(earlier, ["card_id", "_slice"])
            .select("card_id", (F.col("_entries") + F.col("_no")).cast("long").alias("entry_no"), "entry_date", "entry_type",
                    "bill_id", "payment_id", "amount", (F.col("_balance") + F.col("_sum")).cast(S.PAID).alias("balance")))


def receivables_trend(bills: DataFrame, cards: DataFrame, payments: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Open and overdue bills and amounts on each day from ``first`` to ``last``.

    What a bill owes changes only when it is issued, when its deadline passes
    and on days with a payment.  Each change is added to its day and the days
    are summed up, so the work follows the number of payments and not bills
    times days.
    """
    issued = (S.bill_deadlines(bills.filter(F.col("bill_date") <= F.lit(last)), cards)
              .select("bill_id", "deadline", "total_amount", F.least("minimum_due", "total_amount").alias("required"),
                      F.greatest("bill_date", F.lit(first)).alias("since")))
    nothing = F.lit(0).cast(S.PAID)
    dates = issued.select("*", F.explode(F.array("since", F.greatest("since", F.date_add("deadline", 1)))).alias("day"),
                          nothing.alias("paid"), nothing.alias("in_time"))
    paid = (S.counted_payments(payments).filter(F.col("payment_date") <= F.lit(last))
            .groupBy("bill_id", "payment_date").agg(F.sum("amount").cast(S.PAID).alias("paid")).join(issued, "bill_id")
            .select(*issued.columns, F.greatest("since", "payment_date").alias("day"), "paid",
                    F.when(F.col("payment_date") <= F.col("deadline"), F.col("paid")).otherwise(nothing).alias("in_time")))
    changes = (dates.unionByName(paid).filter(F.col("day") <= F.lit(last)).groupBy(*issued.columns, "day")
               .agg(F.sum("paid").alias("paid"), F.sum("in_time").alias("in_time")))

    order = Window.partitionBy("bill_id").orderBy("day")
    owed = F.greatest(F.col("total_amount") - F.sum("paid").over(order), nothing).cast(S.PAID)
    late = (F.col("day") > F.col("deadline")) & (F.sum("in_time").over(order) < F.col("required"))
    states = changes.select("bill_id", "day", owed.alias("outstanding_amount"), late.alias("_late"))
    states = states.select("bill_id", "day", (F.col("outstanding_amount") > 0).cast("long").alias("open_bills"), "outstanding_amount",
                           (F.col("_late") & (F.col("outstanding_amount") > 0)).cast("long").alias("overdue_bills"),
                           F.when(F.col("_late"), F.col("outstanding_amount")).otherwise(nothing).alias("overdue_amount"))
    figures = ["open_bills", "outstanding_amount", "overdue_bills", "overdue_amount"]
    steps = states.select("day", *((F.col(c) - F.coalesce(F.lag(c).over(order), F.lit(0))).alias(c) for c in figures))
    daily = steps.groupBy("day").agg(*(F.sum(c).alias(c) for c in figures))

    days = bills.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    # One row a day: the sums over all days are a small last step.
    run = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    types = {"open_bills": "long", "overdue_bills": "long"}
    return days.join(daily, "day", "left").select(
        "day", *(F.coalesce(F.sum(c).over(run), F.lit(0)).cast(types.get(c, S.PAID)).alias(c) for c in figures))
