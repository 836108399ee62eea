"""Settling bills with payments, merging repeated bills, and what follows from both:
the dashboard's monthly figures and the risk of late payment."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclebill.functions.money import MONEY
from cyclebill.operators import servicing as S
from cyclebill.schema import CYCLE_KEY

#: Bills of average behaviour that a card's own history is mixed with.
PRIOR_BILLS = 4


def settle_payments(payments: DataFrame, bills: DataFrame) -> DataFrame:
    """Each payment with its outcome, the amount that settles its bill and the surplus.

    Collected payments settle a bill in order of date and id.  What earlier ones
    paid is summed by day first, so that a bill with very many payments is
    spread over its days.
    """
    known = payments.join(bills.select("bill_id", F.lit(True).alias("_known"), "total_amount"), "bill_id", "left")
    status = F.upper(F.trim(F.col("payment_status")))
    outcome = (F.when(F.col("_known").isNull(), "unknown_bill")
               .when(~F.coalesce(F.col("amount") > 0, F.lit(False)), "amount_not_positive")
               .when(~F.coalesce(status == "SUCCESS", F.lit(False)), "not_collected")
               .otherwise("applied"))
    decided = known.withColumn("outcome", outcome)
    days = decided.filter("outcome = 'applied'").groupBy("bill_id", "payment_date").agg(F.sum("amount").alias("_day"))
    before = Window.partitionBy("bill_id").orderBy("payment_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("bill_id", "payment_date", F.coalesce(F.sum("_day").over(before), F.lit(0)).alias("_before"))
    same_day = (Window.partitionBy("bill_id", "payment_date", "outcome").orderBy("payment_id")
                .rowsBetween(Window.unboundedPreceding, -1))
    earlier = F.col("_before") + F.coalesce(F.sum("amount").over(same_day), F.lit(0))
    still_open = F.greatest(F.coalesce("total_amount", F.lit(0)) - earlier, F.lit(0))
    applied = F.when(F.col("outcome") == "applied", F.least("amount", still_open)).otherwise(0).cast(MONEY)
    return (decided.join(days, ["bill_id", "payment_date"], "left")
            .withColumn("applied_amount", applied)
            .withColumn("surplus_amount", F.when(F.col("outcome") == "applied", F.col("amount") - F.col("applied_amount"))
                        .otherwise(0).cast(MONEY))
            .select(*payments.columns, "outcome", "applied_amount", "surplus_amount"))


def settled_bills(bills: DataFrame, settlements: DataFrame) -> DataFrame:
    """``bills`` with the amount that their settlements leave open."""
    paid = settlements.groupBy("bill_id").agg(F.sum("applied_amount").alias("_paid"))
    return (bills.join(paid, "bill_id", "left")
            .withColumn("remaining_amount", S.remaining(F.col("total_amount"), F.coalesce("_paid", F.lit(0))))
            .select(*bills.columns))


def allocate_surplus(settlements: DataFrame, bills: DataFrame) -> DataFrame:
    """Parts of surplus payments and the open bills of the same card that they settle.

    ``bills`` hold what is open in remaining_amount.  A card's surpluses, oldest
    first, and its open bills, oldest first, are laid end to end as two rulers
    of money: where a stretch of the one lies on a stretch of the other, that
    payment settles that bill.  Returns card_id, payment_id, surplus_amount,
    place (order of the parts), bill_id (null: credit) and amount.
    """
    surplus = (settlements.filter("surplus_amount > 0").join(bills.select("bill_id", F.col("card_id").alias("_card")), "bill_id")
               .select(F.col("_card").alias("card_id"), F.struct("payment_date", "payment_id").alias("_order"), "payment_id",
                       F.lit(None).cast("long").alias("bill_id"), F.col("surplus_amount").alias("_size")))
    still_open = (bills.filter("remaining_amount > 0")
                  .select("card_id", F.struct("bill_date", "bill_id").alias("_order"), F.lit(None).cast("long").alias("payment_id"),
                          "bill_id", F.col("remaining_amount").alias("_size")))

    def laid_out(rows: DataFrame) -> DataFrame:
        end = F.sum("_size").over(Window.partitionBy("card_id").orderBy("_order")).cast(S.PAID)
        return rows.withColumn("place", end).drop("_order")

    marks = (laid_out(surplus).unionByName(laid_out(still_open)).groupBy("card_id", "place")
             .agg(F.max("payment_id").alias("payment_id"), F.max("bill_id").alias("bill_id"),
                  F.max(F.when(F.col("payment_id").isNotNull(), F.col("_size"))).alias("surplus_amount")))
    order = Window.partitionBy("card_id").orderBy("place")
    ahead = order.rowsBetween(0, Window.unboundedFollowing)
    here = {c: F.first(c, ignorenulls=True).over(ahead).alias(c) for c in ("payment_id", "surplus_amount", "bill_id")}
    amount = F.col("place") - F.coalesce(F.lag("place").over(order), F.lit(0))
    return marks.select("card_id", "place", *here.values(), amount.cast(MONEY).alias("amount")).filter("payment_id is not null")


def surplus_payments(parts: DataFrame) -> DataFrame:
    """Each surplus payment with the bills it settles, the amounts, and what stays as credit."""
    settled = F.array_sort(F.collect_list(F.when(F.col("bill_id").isNotNull(), F.struct("place", "bill_id", "amount"))))
    credit = F.coalesce(F.sum(F.when(F.col("bill_id").isNull(), F.col("amount"))), F.lit(0)).cast(MONEY)
    return (parts.groupBy("payment_id", "card_id", "surplus_amount").agg(settled.alias("_settled"), credit.alias("credit_amount"))
            .select("payment_id", "card_id", "surplus_amount", F.col("_settled.bill_id").alias("settled_bill_ids"),
                    F.col("_settled.amount").alias("settled_amounts"), "credit_amount"))


def merged_bills(bills: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per billing cycle: the kept (smallest) bill id, the ids merged into
    it, and what all payments for any of them leave open."""
    cycles = bills.groupBy(*CYCLE_KEY).agg(F.sort_array(F.collect_list("bill_id")).alias("_ids"),
                                           F.min_by("total_amount", "bill_id").alias("total_amount"))
    ids = cycles.select(F.col("_ids")[0].alias("_kept"), F.explode("_ids").alias("bill_id"))
    paid = (S.counted_payments(payments).groupBy("bill_id").agg(F.sum("amount").alias("_sum"))
            .join(ids, "bill_id").groupBy(F.col("_kept").alias("bill_id")).agg(F.sum("_sum").alias("_paid")))
    return (cycles.withColumn("bill_id", F.col("_ids")[0]).join(paid, "bill_id", "left")
            .withColumn("paid_amount", F.coalesce("_paid", F.lit(0)).cast(S.PAID))
            .select(*CYCLE_KEY, "bill_id", F.expr("slice(_ids, 2, size(_ids))").alias("merged_bill_ids"),
                    "total_amount", "paid_amount",
                    F.greatest(F.col("total_amount") - F.col("paid_amount"), F.lit(0)).cast(S.PAID).alias("remaining_amount")))


def billing_dashboard(bills: DataFrame, cards: DataFrame, payments: DataFrame, slabs: DataFrame,
                      as_of: dt.date, annual_rate: Decimal) -> DataFrame:
    """Billed, collected, outstanding and overdue amounts per bill month and card status."""
    status = cards.select("card_id", F.upper(F.trim("card_status")).alias("_card_status"))
    serviced = S.service_bills(bills, cards, payments, slabs, as_of, annual_rate).join(status, "card_id", "left")
    overdue = F.col("_status") == "OVERDUE"

    def total(amount):
        return F.coalesce(F.sum(amount), F.lit(0)).cast(S.PAID)

    return (serviced.groupBy(F.trunc("bill_date", "month").alias("bill_month"),
                             F.coalesce("_card_status", F.lit("UNKNOWN")).alias("card_status"))
            .agg(F.count("*").alias("bills"), total("total_amount").alias("billed_amount"),
                 total("paid_amount").alias("collected_amount"), total("_remaining").alias("outstanding_amount"),
                 total("_late_fee").alias("late_fees"), total("_interest").alias("interest"),
                 F.count_if(overdue).alias("bills_overdue"),
                 total(F.when(overdue, F.col("_remaining"))).alias("amount_overdue")))


def late_payment_risk(bills: DataFrame, cards: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Risk (0 to 1) that each open bill becomes overdue, from what is known at ``as_of``.

    Open bills are issued, unsettled and not past their deadline.  The risk is
    the share of the card's finished bills that were overdue, mixed with the
    share over all cards as if that were PRIOR_BILLS more bills; it is 0 once
    the amount required by the deadline has been paid.
    """
    known = S.payment_positions(bills.filter(F.col("bill_date") <= F.lit(as_of)), cards,
                                payments.filter(F.col("payment_date") <= F.lit(as_of)), as_of)
    finished = (known.filter(F.col("deadline") < F.lit(as_of)).groupBy("card_id")
                .agg(F.count("*").alias("earlier_bills"), F.count_if(S.is_overdue(as_of)).alias("earlier_overdue")))
    average = finished.agg(F.coalesce(F.try_divide(F.sum("earlier_overdue"), F.sum("earlier_bills")), F.lit(0.5)).alias("_average"))
    count, late = (F.coalesce(c, F.lit(0)) for c in ("earlier_bills", "earlier_overdue"))
    required = F.least("minimum_due", "total_amount")
    risk = (late + PRIOR_BILLS * F.col("_average")) / (count + PRIOR_BILLS)
    return (known.filter((F.col("deadline") >= F.lit(as_of)) & (F.col("paid_amount") < F.col("total_amount")))
            .join(finished, "card_id", "left").join(F.broadcast(average), F.lit(True), "left")
            .select("bill_id", "card_id", "deadline", count.alias("earlier_bills"), late.alias("earlier_overdue"),
                    F.when(F.col("paid_by_deadline") >= required, 0.0).otherwise(risk).alias("risk")))
