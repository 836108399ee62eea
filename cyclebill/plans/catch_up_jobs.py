"""Jobs that make up for what daily runs missed: late transactions and whole billing days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebill.operators import billing as B
from cyclebill.operators import coverage as C
from cyclebill.operators import store as ST
from cyclebill.plans.billing_day import BillStore
from cyclebill.plans.report_jobs import SPAN_FIRST, SPAN_LAST
from cyclebill.schema import BILL_COLUMNS, DECISIONS
from cyclebill.session import fresh_dir
from cyclebill.sources import dated, snapshot
from cyclebill.sources.tables import BillingTables


def bill_missed_transactions(spark: SparkSession, data_dir: str, first: str = SPAN_FIRST, last: str = SPAN_LAST,
                             out_root: str | None = None) -> DataFrame:
    """Put transactions that the daily runs of [first, last] missed on their card's next bill.

    Writes one line per added transaction to ``<out_root>/missed_lines`` and
    returns what they add per card and bill date.  A rerun finds the lines and
    adds only transactions that have none.
    """
    t = BillingTables(spark, data_dir)
    path = f"{out_root or fresh_dir(spark, 'bill_missed_transactions')}/missed_lines"
    missed = C.missed_transactions(t.cards, t.card_txns, first, last)
    new = missed
    if dated.exists(spark, path):
        new = missed.join(spark.read.schema(missed.schema).parquet(path).select("txn_id"), "txn_id", "left_anti")
    new.write.mode("append").parquet(path)
    lines = spark.read.schema(missed.schema).parquet(path)
    return C.missed_totals(lines.filter(F.col("bill_date").between(F.lit(B.as_date(first)), F.lit(B.as_date(last)))))


def run_billing_days(spark: SparkSession, tables: BillingTables, store: BillStore, root: str,
                     first: dt.date, last: dt.date) -> None:
    """Store the bills of each day of [first, last] in date order, from the first day without a record on.

    A day's record is written after its bills.  The candidates of all open days
    are decided in one pass, which is stored; then each day appends its own.  A
    day that was stopped in between is first completed as it was decided, so its
    bills keep their ids wherever the run stops.
    """
    progress, decisions = f"{root}/billing_days", f"{root}/bill_decisions"
    days = [d for d in B.date_range(first, last) if not snapshot.is_complete(spark, progress, d)]
    if not days:
        return

    if dated.exists(spark, decisions):
        decided = spark.read.schema(DECISIONS).parquet(decisions).filter(F.col(dated.DATE_COLUMN) == F.lit(days[0]))
        stored = store.closing(days[0], days[0]).select("bill_id")
        store.append(ST.new_bill_rows(decided).join(stored, "bill_id", "left_anti"))
    candidates = B.generate_bills(tables.cards, tables.card_txns, days[0], days[-1])
    decided = ST.decide_bills(candidates, store.closing(days[0], days[-1]), store.max_id())
    dated.write_dates(decided.withColumn(dated.DATE_COLUMN, F.col("bill_date")), decisions, days)
    new = spark.read.schema(DECISIONS).parquet(decisions).filter("outcome = 'inserted'")
    with_bills = {r[0] for r in new.select(dated.DATE_COLUMN).distinct().collect()}
    for day in days:
        if day in with_bills:
            store.append(ST.new_bill_rows(new.filter(F.col(dated.DATE_COLUMN) == F.lit(day))))
        snapshot.mark_complete(spark, progress, day)


def bill_store_state(spark: SparkSession, data_dir: str, first: str = "2025-02-01", last: str = "2025-05-31",
                     stop_after: str = "2025-03-20", out_root: str | None = None) -> DataFrame:
    """All stored bills after the billing days [first, last], run up to ``stop_after`` and then resumed.

    Where the run stops changes nothing, and running the range again adds nothing."""
    root = out_root or fresh_dir(spark, "bill_store_state")
    tables = BillingTables(spark, data_dir)
    store = BillStore(spark, tables.bills, root)
    for end in (min(stop_after, last), last):
        run_billing_days(spark, tables, store, root, B.as_date(first), B.as_date(end))
    return store.all().select("bill_id", *BILL_COLUMNS)
