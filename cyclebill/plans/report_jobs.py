"""Coverage checks and reports over the stored billing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclebill.operators import billing as B
from cyclebill.operators import coverage as C
from cyclebill.operators import reports as R
from cyclebill.sources.tables import BillingTables

# Example parameters used when a caller gives none.
SPAN_FIRST = "2025-01-01"
SPAN_LAST = "2026-06-30"
RANGE_FIRST = "2025-05-01"
RANGE_LAST = "2025-06-30"


def unbilled_transactions(spark: SparkSession, data_dir: str, first: str = SPAN_FIRST,
                          last: str = SPAN_LAST, txn_until: str = "2026-05-31") -> DataFrame:
    """Transactions up to ``txn_until`` that no cycle closing in [first, last] covers."""
    t = BillingTables(spark, data_dir)
    return C.unbilled_transactions(t.cards, t.card_txns, first, last, txn_until)


def double_billed_transactions(spark: SparkSession, data_dir: str, first: str = SPAN_FIRST,
                               last: str = SPAN_LAST) -> DataFrame:
    """Transactions that two cycles include because both period ends count."""
    t = BillingTables(spark, data_dir)
    return C.double_billed_transactions(t.cards, t.card_txns, first, last)


def late_arriving_transactions(spark: SparkSession, data_dir: str, first: str = SPAN_FIRST,
                               last: str = SPAN_LAST) -> DataFrame:
    """Transactions recorded after the last bill covering them was produced."""
    t = BillingTables(spark, data_dir)
    return C.late_arriving_transactions(t.cards, t.card_txns, first, last)


def bill_line_reconciliation(spark: SparkSession, data_dir: str, first: str = "2025-01-01",
                             last: str = "2025-02-28") -> DataFrame:
    """Stored bill totals against the transactions inside their stored periods."""
    t = BillingTables(spark, data_dir)
    return C.bill_line_reconciliation(t.bills, t.card_txns, first, last)


def silent_due_cards(spark: SparkSession, data_dir: str, run_date: str = "2025-06-15") -> DataFrame:
    """Due cards that get no bill because the cycle had no activity."""
    t = BillingTables(spark, data_dir)
    r = B.as_date(run_date)
    return (C.silent_due_cards(B.cards_due(t.cards, r), t.card_txns, B.month_before(r), r)
            .select("card_id", "customer_id", "card_status"))


def customer_bill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's stored bills: count, total, first and last bill date."""
    t = BillingTables(spark, data_dir)
    return R.customer_bill_history(t.bills, t.cards, t.customers)


def daily_billing_summary(spark: SparkSession, data_dir: str, first: str = RANGE_FIRST,
                          last: str = RANGE_LAST) -> DataFrame:
    """Per bill date of a range: bills, sums, bills at and below the 200.00 floor."""
    t = BillingTables(spark, data_dir)
    return R.daily_billing_summary(B.generate_bills(t.cards, t.card_txns, first, last))


def top_billed_cards(spark: SparkSession, data_dir: str, first: str = RANGE_FIRST,
                     last: str = RANGE_LAST, k: int = 20) -> DataFrame:
    """The twenty cards with the largest billed totals over a range of run dates."""
    t = BillingTables(spark, data_dir)
    return R.top_billed_cards(B.generate_bills(t.cards, t.card_txns, first, last), k)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded rows of each billing table."""
    t = BillingTables(spark, data_dir)
    names = ["customers", "cards", "card_txns", "bills", "payments", "late_fee_config"]
    return R.table_counts({n: getattr(t, n) for n in names})


def customer_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its card holder."""
    t = BillingTables(spark, data_dir)
    return R.customer_transactions(t.customers, t.cards, t.card_txns)


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions that arrived more than once in the raw feed."""
    return R.duplicate_transactions(BillingTables(spark, data_dir).card_txns)


def bill_lookup(spark: SparkSession, data_dir: str, card_id: int = 10000000001,
                bill_date: str = "2025-02-15") -> DataFrame:
    """One stored bill with its holder and transaction lines, by card and bill date."""
    t = BillingTables(spark, data_dir)
    return R.bill_lookup(t.bills, t.cards, t.customers, t.card_txns, card_id,
                         B.as_date(bill_date))


def approx_active_cards_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct active cards per transaction date."""
    return R.approx_active_cards_per_day(BillingTables(spark, data_dir).card_txns)


def approx_bill_total_quantiles(spark: SparkSession, data_dir: str, first: str = RANGE_FIRST,
                                last: str = RANGE_LAST) -> DataFrame:
    """Approximate median, 90th and 99th percentile of bill totals over a range."""
    t = BillingTables(spark, data_dir)
    return R.approx_bill_total_quantiles(B.generate_bills(t.cards, t.card_txns, first, last))


def approx_heavy_cards(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Cards carrying at least one percent of all transactions."""
    return R.heavy_cards(BillingTables(spark, data_dir).card_txns, min_share)
