"""The billing day: snapshot, bills, ids, validated store, bill lines,
statements and e-mail outbox, driven by one run date.

Every step writes its output so that a restarted day resumes from what is
stored: the snapshot is reused once complete, stored cycles keep their ids,
bills with lines get no more lines, statement files are overwritten by name
and the outbox only receives bills it does not hold yet.  Runs for one store
are expected to be serialised (one writer at a time).

Folder layout below the output root::

    snapshot/<entity>/run_date=<d>/     due cards, their holders, their transactions
    bills/bill_date=<d>/                bills appended by billing runs
    bill_decisions/run_date=<d>/        outcome of every candidate bill of the day
    bill_rejects/run_date=<d>/          rejected bills with reasons
    bill_lines/run_date=<d>/            numbered bill lines
    statements/<d>/pdfs/, manifest/     statement files and their manifest
    outbox/run_date=<d>/                e-mails keyed by bill_id
    missing_statements/run_date=<d>/    mailing rows without a statement file
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebill.operators import billing as B
from cyclebill.operators import outbox as O
from cyclebill.operators import store as ST
from cyclebill.operators.billing import as_date
from cyclebill.plans.statement_jobs import render_bills, write_outbox
from cyclebill.schema import (BILL_COLUMNS, BILLS, CANDIDATES, CYCLE_KEY, DATED_BILL_LINES, DECISIONS,
                              MANIFEST, OUTBOX, REJECTS)
from cyclebill.session import fresh_dir, stored
from cyclebill.sources import dated, snapshot
from cyclebill.sources.statement_files import read_statement_files
from cyclebill.sources.tables import BillingTables

OUTPUTS = ["snapshot_cards", "snapshot_customers", "snapshot_transactions", "bills_inserted",
           "bills_rejected", "bill_lines", "statements", "outbox"]


class BillStore:
    """Stored bills: a given base table plus the bills appended by runs."""

    def __init__(self, spark: SparkSession, base: DataFrame | None, root: str):
        self.spark = spark
        self.base = base
        self.path = f"{root.rstrip('/')}/bills"
        self._base_max: int | None = None

    def appended(self) -> DataFrame | None:
        if not dated.exists(self.spark, self.path):
            return None
        return self.spark.read.schema(BILLS).parquet(self.path)

    def all(self) -> DataFrame:
        parts = [p.select(*BILLS.fieldNames()) for p in (self.base, self.appended())
                 if p is not None]
        if not parts:
            return self.spark.createDataFrame([], BILLS)
        return reduce(DataFrame.unionByName, parts)

    def closing(self, first: dt.date, last: dt.date) -> DataFrame:
        """Stored bills closing in [first, last]; appended bills are read only
        from those bill-date partitions (their bill date is their close)."""
        span = F.col("billing_end_date").between(F.lit(first), F.lit(last))
        parts = []
        if self.base is not None:
            parts.append(self.base.select(*BILLS.fieldNames()).filter(span))
        appended = self.appended()
        if appended is not None:
            parts.append(appended.filter(F.col("bill_date").between(F.lit(first), F.lit(last)))
                         .filter(span).select(*BILLS.fieldNames()))
        if not parts:
            return self.spark.createDataFrame([], BILLS)
        return reduce(DataFrame.unionByName, parts)

    def max_id(self) -> int:
        """Largest stored bill id.  The base table does not change during a
        job, so its maximum is read once; appended bills are scanned each time."""
        if self._base_max is None:
            self._base_max = ST.max_id(self.base, "bill_id") if self.base is not None else 0
        appended = self.appended()
        return max(self._base_max, ST.max_id(appended, "bill_id") if appended is not None else 0)

    def append(self, rows: DataFrame) -> None:
        rows.select(*BILLS.fieldNames()).write.mode("append").partitionBy("bill_date") \
            .parquet(self.path)


def store_bills_for(spark: SparkSession, cards: DataFrame, txns: DataFrame, store: BillStore,
                    root: str, first: dt.date, last: dt.date | None = None,
                    candidates: DataFrame | None = None) -> DataFrame:
    """Decide, number and store the bills of run dates [first, last] (one job).

    Candidates are computed from ``cards`` and ``txns`` unless given.
    Decisions are written first and read back, so the appended rows and the
    returned decisions carry the same ids even if the store changes later.
    Returns the decisions of the run.
    """
    last = last or first
    if candidates is None:
        # Deciding reads them twice: for the new bills and for all others.
        candidates = stored(B.generate_bills(cards, txns, first, last), "candidates")
    decisions = ST.decide_bills(candidates, store.closing(first, last), store.max_id())
    dec_path = f"{root}/bill_decisions"
    dec_df = decisions.withColumn(dated.DATE_COLUMN, F.col("bill_date"))
    days = B.date_range(first, last)
    dated.write_dates(dec_df, dec_path, days)
    decided = (spark.read.schema(DECISIONS).parquet(dec_path)
               .filter(F.col(dated.DATE_COLUMN).between(F.lit(first), F.lit(last))))
    store.append(ST.new_bill_rows(decided))
    rejects = decided.filter(F.col("outcome") == "rejected").drop("bill_id", "outcome")
    dated.write_dates(rejects, f"{root}/bill_rejects", days)
    return decided.drop(dated.DATE_COLUMN)


class BillingDay:
    """One billing day over a source folder, with outputs below ``root``."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str, run_date,
                 base_bills: DataFrame | None = None):
        self.spark = spark
        self.source = BillingTables(spark, data_dir)
        self.root = root.rstrip("/")
        self.run_date = as_date(run_date)
        self.snap_root = f"{self.root}/snapshot"
        self.store = BillStore(spark, base_bills if base_bills is not None else self.source.bills,
                               self.root)
        self.statement_root = f"{self.root}/statements/{self.run_date.isoformat()}"
        self._cycle_txns: DataFrame | None = None

    # -- steps ---------------------------------------------------------------
    def due_cards(self) -> DataFrame:
        return B.cards_due(self.source.cards, self.run_date)

    def has_due_cards(self) -> bool:
        return len(self.due_cards().select("card_id").limit(1).collect()) > 0

    def snapshot(self, replace: bool = False) -> None:
        """Extract due cards, their holders and all their transactions.  A
        complete snapshot of the day is reused unless it is to be replaced."""
        if not replace and snapshot.is_complete(self.spark, self.snap_root, self.run_date):
            return
        self._cycle_txns = None
        due = self.due_cards()
        keys = due.select("card_id", "customer_id")
        customers = self.source.customers.join(keys.select("customer_id").distinct(),
                                               "customer_id", "left_semi")
        txns = self.source.card_txns.join(keys.select("card_id"), "card_id", "left_semi")
        snapshot.write_snapshot(due, self.snap_root, "cards", self.run_date)
        snapshot.write_snapshot(customers, self.snap_root, "customers", self.run_date)
        snapshot.write_snapshot(txns, self.snap_root, "transactions", self.run_date)
        snapshot.mark_complete(self.spark, self.snap_root, self.run_date)

    def snap(self, entity: str) -> DataFrame:
        return snapshot.read_snapshot(self.spark, self.snap_root, entity, self.run_date)

    def cycle_transactions(self) -> DataFrame:
        """The transactions billed today, taken once from the cards' whole history
        in the snapshot; both the bills and their lines follow from them."""
        if self._cycle_txns is None:
            self._cycle_txns = stored(B.cycle_transactions(self.snap("cards"), self.snap("transactions"), self.run_date),
                                      "cycle_transactions")
        return self._cycle_txns

    def bills(self) -> DataFrame:
        """Decide and store the day's bills from the snapshot."""
        candidates = stored(B.bills_from_totals(B.card_totals(self.cycle_transactions())).select(*BILL_COLUMNS), "candidates")
        return store_bills_for(self.spark, self.snap("cards"), self.snap("transactions"),
                               self.store, self.root, self.run_date, candidates=candidates)

    def decisions(self) -> DataFrame:
        return (self.spark.read.schema(DECISIONS).parquet(f"{self.root}/bill_decisions")
                .filter(F.col(dated.DATE_COLUMN) == F.lit(self.run_date))
                .drop(dated.DATE_COLUMN))

    def lines(self) -> None:
        """Append numbered lines for the day's stored bills that have none."""
        path = f"{self.root}/bill_lines"
        day = f"{path}/{dated.DATE_COLUMN}={self.run_date.isoformat()}"
        existing = (self.spark.read.schema(DATED_BILL_LINES).parquet(path)
                    if dated.exists(self.spark, path) else None)
        have = existing.filter(F.col(dated.DATE_COLUMN) == F.lit(self.run_date)) \
            if existing is not None else None
        start = ST.max_id(existing, "bill_txn_id") if existing is not None else 0
        new = ST.bill_lines(self.cycle_transactions(), self.decisions(), have, start)
        new.write.mode("append").parquet(day)

    def day_bills(self) -> DataFrame:
        """Stored bills of the day with outcome inserted or existing."""
        ids = self.decisions().filter(F.col("outcome").isin("inserted", "existing")) \
            .select("bill_id")
        return self.store.closing(self.run_date, self.run_date).join(ids, "bill_id", "left_semi")

    def statements(self) -> DataFrame:
        """Render the day's statements (card and holder must exist)."""
        return render_bills(self.spark, self.day_bills(), self.snap("cards"),
                            self.snap("customers"), self.snap("transactions"),
                            self.statement_root)

    def outbox_rows(self) -> DataFrame:
        mailing = O.mailing_list(self.day_bills(), self.snap("cards"), self.snap("customers"))
        return O.mail_outbox(mailing, read_statement_files(self.spark, self.pdf_folder, mailing))

    @property
    def pdf_folder(self) -> str:
        return f"{self.statement_root}/pdfs"

    @property
    def outbox_path(self) -> str:
        return f"{self.root}/outbox/{dated.DATE_COLUMN}={self.run_date.isoformat()}"

    def outbox(self) -> None:
        """Append e-mails for statements not in the outbox yet; list missing files."""
        write_outbox(self.spark, self.outbox_rows(), self.outbox_path)
        mailing = O.mailing_list(self.day_bills(), self.snap("cards"), self.snap("customers"))
        O.missing_statements(mailing, read_statement_files(self.spark, self.pdf_folder, mailing, content=False)) \
            .write.mode("overwrite").parquet(
                f"{self.root}/missing_statements/{dated.DATE_COLUMN}={self.run_date.isoformat()}")

    # -- whole day -----------------------------------------------------------
    def run(self) -> DataFrame:
        if not self.has_due_cards():
            return self.report()
        self.snapshot()
        self.bills()
        self.lines()
        self.statements()
        self.outbox()
        return self.report()

    def _count(self, path: str, schema=None, date_filter: bool = True) -> DataFrame:
        if not dated.exists(self.spark, path):
            return self.spark.range(1).select(F.lit(0).cast("bigint").alias("row_count"))
        df = self.spark.read.schema(schema).parquet(path)
        if date_filter:
            df = df.filter(F.col(dated.DATE_COLUMN) == F.lit(self.run_date))
        return df.agg(F.count(F.lit(1)).alias("row_count"))

    def _snap_count(self, entity: str) -> DataFrame:
        path = snapshot.entity_path(self.snap_root, entity)
        if not dated.exists(self.spark, path):
            return self._count(path)
        return self.snap(entity).agg(F.count(F.lit(1)).alias("row_count"))

    def report(self) -> DataFrame:
        """Rows each output holds for the run date (zeros when nothing ran)."""
        appended = self.store.appended()
        inserted = (appended.filter(F.col("billing_end_date") == F.lit(self.run_date))
                    .agg(F.count(F.lit(1)).alias("row_count")) if appended is not None
                    else self._count(f"{self.root}/_none"))
        parts = {
            "snapshot_cards": self._snap_count("cards"),
            "snapshot_customers": self._snap_count("customers"),
            "snapshot_transactions": self._snap_count("transactions"),
            "bills_inserted": inserted,
            "bills_rejected": self._count(f"{self.root}/bill_rejects", REJECTS),
            "bill_lines": self._count(f"{self.root}/bill_lines", DATED_BILL_LINES),
            "statements": self._count(f"{self.statement_root}/manifest", MANIFEST, False),
            "outbox": self._count(self.outbox_path, OUTBOX, False),
        }
        return reduce(DataFrame.unionByName,
                      [df.select(F.lit(k).alias("output"), "row_count") for k, df in parts.items()])


# -- jobs --------------------------------------------------------------------

def extract_snapshot(spark: SparkSession, data_dir: str, run_date: str = "2025-06-15",
                     out_root: str | None = None) -> DataFrame:
    """Write the day's snapshot (nothing when no card is due); rows per entity.

    A rerun replaces that day's snapshot and no other."""
    day = BillingDay(spark, data_dir, out_root or fresh_dir(spark, "extract_snapshot"), run_date)
    if day.has_due_cards():
        day.snapshot(replace=True)
    names = {"cards": "snapshot_cards", "customers": "snapshot_customers",
             "transactions": "snapshot_transactions"}
    rep = day.report()
    mapping = F.create_map(*[x for k, v in names.items() for x in (F.lit(v), F.lit(k))])
    return (rep.filter(F.col("output").isin(list(names.values())))
            .select(F.element_at(mapping, F.col("output")).alias("entity"), "row_count"))


def store_bills(spark: SparkSession, data_dir: str, run_date: str = "2025-02-15",
                out_root: str | None = None) -> DataFrame:
    """Decide the run date's computed bills against the stored bills and append
    the new valid ones; returns one decision per candidate."""
    root = out_root or fresh_dir(spark, "store_bills")
    t = BillingTables(spark, data_dir)
    store = BillStore(spark, t.bills, root)
    d = as_date(run_date)
    return store_bills_for(spark, t.cards, t.card_txns, store, root, d).select(
        *ST.DECISION_COLUMNS)


def link_bill_lines(spark: SparkSession, data_dir: str, run_date: str = "2025-02-15",
                    out_root: str | None = None) -> DataFrame:
    """Store the day's bills, then link their transactions as numbered lines."""
    root = out_root or fresh_dir(spark, "link_bill_lines")
    day = BillingDay(spark, data_dir, root, run_date)
    d = day.run_date
    store_bills_for(spark, day.source.cards, day.source.card_txns, day.store, root, d)
    path = f"{root}/bill_lines"
    existing = (spark.read.schema(DATED_BILL_LINES).parquet(path)
                if dated.exists(spark, path) else None)
    have = existing.filter(F.col(dated.DATE_COLUMN) == F.lit(d)) if existing is not None else None
    start = ST.max_id(existing, "bill_txn_id") if existing is not None else 0
    cyc = B.cycle_transactions(day.source.cards, day.source.card_txns, d)
    ST.bill_lines(cyc, day.decisions(), have, start).write.mode("append").parquet(
        f"{path}/{dated.DATE_COLUMN}={d.isoformat()}")
    return (spark.read.schema(DATED_BILL_LINES).parquet(path)
            .filter(F.col(dated.DATE_COLUMN) == F.lit(d))
            .select("bill_txn_id", "bill_id", "txn_id", "amount"))


def catch_up_billing_days(spark: SparkSession, data_dir: str, first: str = "2025-05-01",
                          last: str = "2025-05-31", days_per_run: int = 1,
                          out_root: str | None = None) -> DataFrame:
    """Run the bill store for each day of [first, last] in date order.

    Each run appends its bills before the next one starts; ids continue from
    the largest stored id in (bill_date, card_id) order, so the result does
    not depend on ``days_per_run``.  Returns the bills inserted over the span.
    """
    root = out_root or fresh_dir(spark, "catch_up_billing_days")
    t = BillingTables(spark, data_dir)
    store = BillStore(spark, t.bills, root)
    a, b = as_date(first), as_date(last)
    # The candidate bills of every day come from one pass over the
    # transactions, stored per run date; each daily run reads its partition.
    cand_path = f"{root}/bill_candidates"
    cands = B.generate_bills(t.cards, t.card_txns, a, b)
    dated_cands = cands.withColumn(dated.DATE_COLUMN, F.col("bill_date"))
    dated_cands.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(dated.DATE_COLUMN).parquet(cand_path)
    stored_cands = spark.read.schema(CANDIDATES).parquet(cand_path)
    days = B.date_range(a, b)
    for i in range(0, len(days), days_per_run):
        chunk = days[i:i + days_per_run]
        part = stored_cands.filter(F.col(dated.DATE_COLUMN).between(F.lit(chunk[0]),
                                                                    F.lit(chunk[-1])))
        store_bills_for(spark, t.cards, t.card_txns, store, root, chunk[0], chunk[-1],
                        part.drop(dated.DATE_COLUMN))
    return (store.appended().filter(F.col("bill_date").between(F.lit(a), F.lit(b)))
            .select("bill_id", *CYCLE_KEY[:1], "billing_start_date", "billing_end_date",
                    "bill_date", "due_date", "total_amount", "minimum_due", "total_charges"))


def run_billing_day(spark: SparkSession, data_dir: str, run_date: str = "2025-02-15",
                    out_root: str | None = None) -> DataFrame:
    """Run the whole billing day and report the rows each output holds."""
    root = out_root or fresh_dir(spark, "run_billing_day")
    return BillingDay(spark, data_dir, root, run_date).run()
