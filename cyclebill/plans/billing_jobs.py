"""Bill computation jobs over the stored billing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclebill.operators import billing as B
from cyclebill.sources.tables import BillingTables

# Example parameters used when a caller gives none.
RUN_DATE = "2025-06-15"
RANGE_FIRST = "2025-05-01"
RANGE_LAST = "2025-06-30"


def cards_due(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Cards whose billing cycle closes on ``run_date``."""
    t = BillingTables(spark, data_dir)
    return B.cards_due(t.cards, run_date).select(
        "card_id", "customer_id", "billing_day", "due_days", "card_status")


def billing_period(spark: SparkSession, data_dir: str,
                   run_date: str = "2025-03-31") -> DataFrame:
    """Billing period of each due card: one calendar month back to the run date."""
    t = BillingTables(spark, data_dir)
    return B.billing_period(t.cards, run_date).select(
        "card_id", "billing_start_date", "billing_end_date")


def cycle_transactions(spark: SparkSession, data_dir: str,
                       run_date: str = RUN_DATE) -> DataFrame:
    """Counted transactions of each due card inside its cycle, with the unrounded cash fee."""
    t = BillingTables(spark, data_dir)
    return B.public_cycle_transactions(B.cycle_transactions(t.cards, t.card_txns, run_date))


def card_totals(spark: SparkSession, data_dir: str, first: str = RANGE_FIRST,
                last: str = RANGE_LAST) -> DataFrame:
    """Exact amount and cash-fee sums per card cycle over a range of run dates."""
    t = BillingTables(spark, data_dir)
    cyc = B.cycle_transactions(t.cards, t.card_txns, first, last)
    return B.public_card_totals(B.card_totals(cyc))


def generate_bills(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Bills of every due card with activity in the cycle closing on ``run_date``."""
    t = BillingTables(spark, data_dir)
    return B.generate_bills(t.cards, t.card_txns, run_date)


def generate_bills_range(spark: SparkSession, data_dir: str, first: str = RANGE_FIRST,
                         last: str = RANGE_LAST) -> DataFrame:
    """Bills for every run date of [first, last] in one job."""
    t = BillingTables(spark, data_dir)
    return B.generate_bills(t.cards, t.card_txns, first, last)


def generate_bills_clamped(spark: SparkSession, data_dir: str, first: str = RANGE_FIRST,
                           last: str = RANGE_LAST) -> DataFrame:
    """Bills over a range with month-end clamping and start-exclusive cycles."""
    t = BillingTables(spark, data_dir)
    policy = B.BillingPolicy(clamp_month_end=True)
    return B.generate_bills(t.cards, t.card_txns, first, last, policy)


def generate_bills_start_exclusive(spark: SparkSession, data_dir: str, first: str = "2025-02-01",
                                   last: str = RANGE_LAST) -> DataFrame:
    """Bills over a range with exact closing days and no transaction billed twice:
    each cycle starts the day after the date one month back."""
    t = BillingTables(spark, data_dir)
    return B.generate_bills(t.cards, t.card_txns, first, last, B.BillingPolicy(include_start=False))


def generate_bills_capped_minimum(spark: SparkSession, data_dir: str, first: str = RANGE_FIRST,
                                  last: str = RANGE_LAST) -> DataFrame:
    """Bills over a range whose minimum due never exceeds the total."""
    t = BillingTables(spark, data_dir)
    return B.generate_bills(t.cards, t.card_txns, first, last, B.BillingPolicy(cap_minimum_at_total=True))


def billing_day_summary(spark: SparkSession, data_dir: str, first: str = "2025-01-01",
                        last: str = "2025-12-31") -> DataFrame:
    """Cards due on each run date of a year, flagging days with none."""
    return B.billing_day_summary(BillingTables(spark, data_dir).cards, first, last)
