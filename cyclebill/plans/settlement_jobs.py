"""Payment processing, repair of repeated bills, dashboard and late-payment risk."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cyclebill.operators import settlement as T
from cyclebill.plans.servicing_jobs import ANNUAL_RATE, AS_OF
from cyclebill.session import fresh_dir
from cyclebill.sources import dated
from cyclebill.sources.tables import BillingTables


def _stored(df: DataFrame, path: str, day: dt.date) -> DataFrame:
    """``df`` as written for ``day``; an earlier run of that day is replaced."""
    dated.write_dated(df, path, day)
    return dated.read_dated(df.sparkSession, path, StructType(df.schema.fields), day).drop(dated.DATE_COLUMN)


def process_payments(spark: SparkSession, data_dir: str, run_date: str = AS_OF,
                     out_root: str | None = None) -> DataFrame:
    """Settle the stored bills with all received payments.

    Writes every payment with its outcome to ``<out_root>/settlements`` (refused
    ones carry the reason) and the bills with their open amounts to
    ``<out_root>/bills``.  Both follow from all payments, so a rerun applies
    none twice.
    """
    root, day = out_root or fresh_dir(spark, "process_payments"), dt.date.fromisoformat(run_date)
    t = BillingTables(spark, data_dir)
    settlements = _stored(T.settle_payments(t.payments, t.bills), f"{root}/settlements", day)
    dated.write_dated(T.settled_bills(t.bills, settlements), f"{root}/bills", day)
    return settlements.select("payment_id", "bill_id", "outcome", "applied_amount", "surplus_amount")


def allocate_surplus_payments(spark: SparkSession, data_dir: str, run_date: str = AS_OF,
                              out_root: str | None = None) -> DataFrame:
    """Settle each card's open bills, oldest first, with what was overpaid on others.

    Writes the bills with what is then open to ``<out_root>/bills`` and the
    credit left per card to ``<out_root>/credits``.  Both follow from all
    payments, so a rerun uses no surplus twice.
    """
    root, day = out_root or fresh_dir(spark, "allocate_surplus_payments"), dt.date.fromisoformat(run_date)
    t = BillingTables(spark, data_dir)
    settlements = _stored(T.settle_payments(t.payments, t.bills), f"{root}/settlements", day)
    bills = T.settled_bills(t.bills, settlements)
    parts = _stored(T.allocate_surplus(settlements, bills), f"{root}/parts", day)
    used = parts.filter("bill_id is not null").select("bill_id", F.col("amount").alias("applied_amount"))
    dated.write_dated(T.settled_bills(t.bills, settlements.select("bill_id", "applied_amount").unionByName(used)), f"{root}/bills", day)
    credits = parts.filter("bill_id is null").groupBy("card_id").agg(F.sum("amount").alias("credit_amount"))
    dated.write_dated(credits, f"{root}/credits", day)
    return T.surplus_payments(parts)


def merge_repeated_bills(spark: SparkSession, data_dir: str, run_date: str = AS_OF,
                         out_root: str | None = None) -> DataFrame:
    """Merge bills stored twice for one cycle.

    Writes the kept bills to ``<out_root>/bills`` and all payments, those of
    merged bills under the kept bill's id, to ``<out_root>/payments``.
    """
    root, day = out_root or fresh_dir(spark, "merge_repeated_bills"), dt.date.fromisoformat(run_date)
    t = BillingTables(spark, data_dir)
    merged = _stored(T.merged_bills(t.bills, t.payments), f"{root}/merged", day)
    moved = merged.select(F.explode("merged_bill_ids").alias("bill_id"), F.col("bill_id").alias("_kept"))
    dated.write_dated(t.bills.join(moved, "bill_id", "left_anti"), f"{root}/bills", day)
    payments = t.payments.join(moved, "bill_id", "left").withColumn("bill_id", F.coalesce("_kept", "bill_id"))
    dated.write_dated(payments.select(*t.payments.columns), f"{root}/payments", day)
    return merged


def billing_dashboard(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                      annual_rate: str = ANNUAL_RATE, out_root: str | None = None) -> DataFrame:
    """The monthly table behind the billing dashboard, written to ``<out_root>/dashboard``."""
    t = BillingTables(spark, data_dir)
    day = dt.date.fromisoformat(as_of)
    figures = T.billing_dashboard(t.bills, t.cards, t.payments, t.late_fee_config, day, Decimal(annual_rate))
    return _stored(figures, f"{out_root or fresh_dir(spark, 'billing_dashboard')}/dashboard", day)


def late_payment_risk(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Risk of each open bill to become overdue, as known at ``as_of``."""
    t = BillingTables(spark, data_dir)
    return T.late_payment_risk(t.bills, t.cards, t.payments, dt.date.fromisoformat(as_of))
