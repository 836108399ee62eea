"""Streaming jobs over a data folder: the table files are consumed as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclebill.session import fresh_dir
from cyclebill.sources.tables import BillingTables
from cyclebill.streaming import jobs as SJ
from cyclebill.streaming import limits, suspicion


def stream_admit_transactions(spark: SparkSession, data_dir: str,
                              out_root: str | None = None) -> DataFrame:
    """Admit the transaction feed as it lands into the transactions table."""
    root = out_root or fresh_dir(spark, "stream_admit_transactions")
    return SJ.stream_admit_transactions(spark, data_dir, BillingTables(spark, data_dir).cards, root)


def stream_cycle_totals(spark: SparkSession, data_dir: str, first: str = "2025-01-01",
                        last: str = "2026-06-30", out_root: str | None = None) -> DataFrame:
    """Running totals per card billing cycle from the streamed transactions."""
    root = out_root or fresh_dir(spark, "stream_cycle_totals")
    return SJ.stream_cycle_totals(spark, data_dir, BillingTables(spark, data_dir).cards, root,
                                  first, last)


def stream_payment_updates(spark: SparkSession, data_dir: str,
                           out_root: str | None = None) -> DataFrame:
    """Paid and remaining amounts of the stored bills from streamed payments."""
    root = out_root or fresh_dir(spark, "stream_payment_updates")
    return SJ.stream_payment_updates(spark, data_dir, BillingTables(spark, data_dir).bills, root)


def stream_limit_alerts(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The transaction of each billing cycle that took its card over the credit limit."""
    root = out_root or fresh_dir(spark, "stream_limit_alerts")
    return limits.stream_limit_alerts(spark, data_dir, BillingTables(spark, data_dir).cards, root)


def fraud_scoring(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Transactions unlike what their card did before, flagged as they arrive."""
    root = out_root or fresh_dir(spark, "fraud_scoring")
    return suspicion.flag_transactions(spark, data_dir, BillingTables(spark, data_dir).cards, root)
