"""Bill servicing jobs: payments applied, overdue bills, late fees, interest,
status, charges, and payment reconciliation."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cyclebill.functions.money import MONEY, fit_money
from cyclebill.operators import servicing as S
from cyclebill.schema import BILLS, CHARGES
from cyclebill.session import fresh_dir
from cyclebill.sources import dated
from cyclebill.sources.tables import BillingTables

# Example parameters used when a caller gives none.
AS_OF = "2025-03-10"
ANNUAL_RATE = "0.36"


def _d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def apply_payments(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each stored bill's successful payments up to ``as_of`` and its remaining amount."""
    t = BillingTables(spark, data_dir)
    return S.apply_payments(t.bills, t.payments, _d(as_of)).select(
        "bill_id", fit_money(F.col("paid_amount")).alias("paid_amount"), "remaining_amount")


def overdue_bills(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Stored bills past due date plus grace days with too little paid by then."""
    t = BillingTables(spark, data_dir)
    pos = S.payment_positions(t.bills, t.cards, t.payments, _d(as_of))
    return S.overdue_bills(pos, _d(as_of)).select(
        "bill_id", "card_id", "deadline", fit_money(F.col("paid_by_deadline")).alias("paid_by_deadline"),
        "unpaid_at_deadline")


def late_fee(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Late fee of each overdue bill from the slab holding its unpaid amount."""
    t = BillingTables(spark, data_dir)
    pos = S.payment_positions(t.bills, t.cards, t.payments, _d(as_of))
    od = S.overdue_bills(pos, _d(as_of))
    return S.with_slab_fee(od, F.col("unpaid_at_deadline"), t.late_fee_config, "late_fee").select(
        "bill_id", "unpaid_at_deadline", "late_fee")


def bill_status(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Status of every stored bill at ``as_of``."""
    t = BillingTables(spark, data_dir)
    pos = S.payment_positions(t.bills, t.cards, t.payments, _d(as_of))
    return pos.select("bill_id", fit_money(F.col("paid_amount")).alias("paid_amount"),
                      S.classify(F.col("paid_amount"), S.is_overdue(_d(as_of))).alias("bill_status"))


def interest(spark: SparkSession, data_dir: str, as_of: str = AS_OF, *,
             annual_rate: str) -> DataFrame:
    """Simple interest on each stored bill's remaining amount for its days past due.

    The rate is a matter of contract with the card holder and must be given."""
    t = BillingTables(spark, data_dir)
    paid = S.apply_payments(t.bills, t.payments, _d(as_of))
    days, value = S.interest(F.col("remaining_amount"), F.col("due_date"), _d(as_of),
                             Decimal(annual_rate))
    return paid.select("bill_id", days.alias("days_past_due"), value.alias("interest"))


def accrue_daily_interest(spark: SparkSession, data_dir: str, as_of: str = AS_OF, *, annual_rate: str,
                          out_root: str | None = None) -> DataFrame:
    """Interest for every day a bill was past due, on the balance open that day.

    The charges ledger at ``<out_root>/charges`` receives what it does not hold
    yet, so a rerun or a later date charges no day twice."""
    t = BillingTables(spark, data_dir)
    charged = S.daily_interest(t.bills, t.payments, _d(as_of), Decimal(annual_rate))
    _append_charges(spark, charged.withColumn("late_fee", F.lit(0).cast(S.PAID)), _d(as_of),
                    f"{out_root or fresh_dir(spark, 'accrue_daily_interest')}/charges")
    return charged


def _serviced(t: BillingTables, as_of: dt.date, annual_rate: Decimal) -> DataFrame:
    s = S.service_bills(t.bills, t.cards, t.payments, t.late_fee_config, as_of, annual_rate)
    return s.select("bill_id", fit_money(F.col("paid_amount")).alias("paid_amount"), F.col("_remaining").alias("remaining_amount"),
                    F.col("_late_fee").alias("late_fee"), F.col("_interest").alias("interest"),
                    F.col("_status").alias("bill_status"))


def _append_charges(spark: SparkSession, serviced: DataFrame, as_of: dt.date,
                    ledger: str) -> None:
    """Bring the ledger to the charges at ``as_of``; a rerun finds them booked and adds nothing."""
    start, stored = 0, None
    if dated.exists(spark, ledger):
        stored = spark.read.schema(CHARGES).parquet(ledger)
        start = stored.agg(F.max("charge_id")).first()[0] or 0
    S.post_charges(serviced, as_of, start, stored).write.mode("append").parquet(ledger)


def service_bills(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                  annual_rate: str = ANNUAL_RATE, out_root: str | None = None) -> DataFrame:
    """Bring every stored bill up to ``as_of`` and store the result.

    Writes the updated bills under ``<out_root>/bills`` for the as-of date
    (replacing an earlier run of that date) and appends the late-fee and
    interest charges to ``<out_root>/charges`` once.  Returns the serviced
    bills as stored.
    """
    root = out_root or fresh_dir(spark, "service_bills")
    t = BillingTables(spark, data_dir)
    d = _d(as_of)
    serviced = _serviced(t, d, Decimal(annual_rate))
    updated = (t.bills.drop("remaining_amount", "late_fee", "interest", "bill_status")
               .join(serviced, "bill_id"))
    bills_path = f"{root}/bills"
    dated.write_dated(updated, bills_path, d, "as_of")
    stored = dated.read_dated(spark, bills_path, StructType(BILLS.fields + [StructField("paid_amount", MONEY, True)]), d, "as_of")
    _append_charges(spark, stored, d, f"{root}/charges")
    return stored.select("bill_id", "paid_amount", "remaining_amount", "late_fee", "interest",
                         "bill_status")


def post_charges(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                 annual_rate: str = ANNUAL_RATE, out_root: str | None = None) -> DataFrame:
    """Ledger rows for non-zero late fees and interest at ``as_of``, appended once."""
    root = out_root or fresh_dir(spark, "post_charges")
    t = BillingTables(spark, data_dir)
    d = _d(as_of)
    ledger = f"{root}/charges"
    _append_charges(spark, _serviced(t, d, Decimal(annual_rate)), d, ledger)
    return (spark.read.schema(CHARGES).parquet(ledger)
            .filter(F.col("applied_date") == F.lit(d)))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that do not reconcile with the stored bills, with the issue."""
    t = BillingTables(spark, data_dir)
    return S.payment_reconciliation(t.payments, t.bills)


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment references collected successfully more than once."""
    return S.duplicate_payments(BillingTables(spark, data_dir).payments)


def monthly_servicing_rollforward(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                                  annual_rate: str = ANNUAL_RATE) -> DataFrame:
    """Each card's account rolled forward bill by bill, carrying the balance."""
    t = BillingTables(spark, data_dir)
    return S.servicing_rollforward(t.bills, t.cards, t.payments, t.late_fee_config, _d(as_of),
                                   Decimal(annual_rate))
