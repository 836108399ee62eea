"""Account history, the trend of what customers owe, and reminders of overdue bills."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebill.operators import accounts as A
from cyclebill.operators import outbox as O
from cyclebill.operators import servicing as S
from cyclebill.plans.servicing_jobs import ANNUAL_RATE, AS_OF
from cyclebill.schema import NOTICES
from cyclebill.session import fresh_dir, stored
from cyclebill.sources import dated
from cyclebill.sources.tables import BillingTables


def card_ledger(spark: SparkSession, data_dir: str, as_of: str = AS_OF, annual_rate: str = ANNUAL_RATE) -> DataFrame:
    """Each card's bills, payments, late fees and interest in date order, with the balance after every entry."""
    t = BillingTables(spark, data_dir)
    entries = A.account_entries(t.bills, t.cards, t.payments, t.late_fee_config, dt.date.fromisoformat(as_of), Decimal(annual_rate))
    return A.card_ledger(stored(entries, "card_ledger"))


def receivables_trend(spark: SparkSession, data_dir: str, first: str = "2024-09-01", last: str = AS_OF,
                      out_root: str | None = None) -> DataFrame:
    """What customers owed on each day and how much of it was overdue.

    Writes the table behind the dashboard's trend line to
    ``<out_root>/receivables``; a rerun replaces it.
    """
    t = BillingTables(spark, data_dir)
    path = f"{out_root or fresh_dir(spark, 'receivables_trend')}/receivables"
    trend = A.receivables_trend(t.bills, t.cards, t.payments, dt.date.fromisoformat(first), dt.date.fromisoformat(last))
    trend.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.schema(trend.schema).parquet(path)


def build_overdue_notices(spark: SparkSession, data_dir: str, as_of: str = AS_OF, annual_rate: str = ANNUAL_RATE,
                          out_root: str | None = None) -> DataFrame:
    """One reminder e-mail per customer with bills overdue at ``as_of``.

    Adds to ``<out_root>/notices`` the customers that have no notice of that
    date yet, and writes the overdue bills that cannot be mailed, with the
    reason, to ``<out_root>/unmailed``.  Returns the date's notices.
    """
    root, day = out_root or fresh_dir(spark, "build_overdue_notices"), dt.date.fromisoformat(as_of)
    t = BillingTables(spark, data_dir)
    owed = F.col("_remaining") + F.coalesce("_late_fee", F.lit(0)) + F.col("_interest")
    overdue = stored(S.service_bills(t.bills, t.cards, t.payments, t.late_fee_config, day, Decimal(annual_rate))
                     .filter("_status = 'OVERDUE'")
                     .select("bill_id", "card_id", "due_date", owed.cast(S.PAID).alias("owed_amount")), "overdue_bills")
    notices, path = O.overdue_notices(overdue, t.cards, t.customers), f"{root}/notices"
    if dated.exists(spark, path):
        notices = notices.join(dated.read_dated(spark, path, NOTICES, day, "as_of").select("customer_id"), "customer_id", "left_anti")
    notices.withColumn("as_of", F.lit(day)).write.mode("append").partitionBy("as_of").parquet(path)
    dated.write_dated(O.undeliverable_bills(overdue, t.cards, t.customers), f"{root}/unmailed", day, "as_of")
    return dated.read_dated(spark, path, NOTICES, day, "as_of").drop("as_of")
