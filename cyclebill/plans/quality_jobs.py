"""Integrity checks, type conformance, defaults and transaction admission."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cyclebill.operators import quality as Q
from cyclebill.schema import CARD_TXNS, PRIMARY_KEYS, QUARANTINE, TABLES, TEXT_LIMITS
from cyclebill.session import fresh_dir
from cyclebill.sources import dated
from cyclebill.sources.tables import BillingTables

CHECKED = ["customers", "cards", "card_txns", "bills", "payments"]


def _tables(spark, data_dir, names=CHECKED):
    t = BillingTables(spark, data_dir)
    return {n: getattr(t, n) for n in names}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with NULL in a required column, over all billing tables."""
    return reduce(DataFrame.unionByName,
                  [Q.check_not_null(df, n) for n, df in _tables(spark, data_dir).items()])


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing or repeated primary keys, over all billing tables."""
    return reduce(DataFrame.unionByName,
                  [Q.check_primary_key(df, n) for n, df in _tables(spark, data_dir).items()])


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking the e-mail or bill-cycle alternate key."""
    t = BillingTables(spark, data_dir)
    return Q.check_unique(t.customers, t.bills)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan rows whose reference names no parent row."""
    return Q.check_foreign_keys(_tables(spark, data_dir))


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking a declared row rule."""
    tabs = _tables(spark, data_dir, ["cards", "card_txns", "bills", "payments"])
    return reduce(DataFrame.unionByName, [Q.check_rules(df, n) for n, df in tabs.items()])


def integrity_audit(spark: SparkSession, data_dir: str, audit_date: str = "2025-06-15",
                    out_root: str | None = None) -> DataFrame:
    """Every integrity violation over all billing tables, stored for the audit date.

    The violations are written to ``<out_root>/violations`` under the audit
    date (replacing an earlier audit of that date) and returned as stored.
    """
    root = out_root or fresh_dir(spark, "integrity_audit")
    d = dt.date.fromisoformat(audit_date)
    path = f"{root}/violations"
    dated.write_dated(Q.integrity_audit(_tables(spark, data_dir)), path, d, "audit_date")
    schema = StructType([StructField(c, StringType(), True) for c in Q.VIOLATION_COLUMNS])
    return dated.read_dated(spark, path, schema, d, "audit_date").drop("audit_date")


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values longer than their declared column length."""
    tabs = _tables(spark, data_dir)
    return reduce(DataFrame.unionByName,
                  [Q.conform_types(df, n) for n, df in tabs.items() if n in TEXT_LIMITS])


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards with grace_days and card_status defaults filled in."""
    return Q.apply_defaults(BillingTables(spark, data_dir).cards).select(
        "card_id", "grace_days", "card_status")


ADMISSION = StructType(list(QUARANTINE.fields) + [StructField("outcome", StringType(), True)])


def admission_path(root: str) -> str:
    return f"{root.rstrip('/')}/admission"


def admitted_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The transactions table: admitted rows, once per txn_id."""
    return (spark.read.schema(ADMISSION).parquet(admission_path(root))
            .filter(F.col("outcome") == "admitted").select(*CARD_TXNS.fieldNames()))


def quarantined_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine: rejected rows with their reasons."""
    return (spark.read.schema(ADMISSION).parquet(admission_path(root))
            .filter(F.col("outcome") == "quarantined").drop("outcome"))


def admit_transactions(spark: SparkSession, data_dir: str,
                       out_root: str | None = None) -> DataFrame:
    """Admit the raw transaction feed into the transactions table.

    Repeats are dropped and every distinct transaction is written once to
    ``<out_root>/admission``, partitioned by outcome: ``outcome=admitted`` is
    the transactions table and ``outcome=quarantined`` the quarantine, with
    reasons.  The first run writes both in one pass.

    A rerun skips the txn_ids admitted earlier and decides everything else
    again, the quarantine included: rows whose card has arrived meanwhile are
    admitted, and the quarantine is replaced by what is still refused.
    Returns one decision row per txn_id as stored.
    """
    root = out_root or fresh_dir(spark, "admit_transactions")
    t = BillingTables(spark, data_dir)
    path = admission_path(root)
    columns = [*CARD_TXNS.fieldNames(), "reasons"]
    outcome = F.when(F.col("accepted"), "admitted").otherwise("quarantined").alias("outcome")
    if not dated.exists(spark, path):
        (Q.transaction_reasons(t.card_txns, t.cards).select(*columns, outcome)
         .write.partitionBy("outcome").parquet(path))
    else:
        feed = t.card_txns.unionByName(quarantined_transactions(spark, root).select(*CARD_TXNS.fieldNames()))
        open_rows = feed.join(admitted_transactions(spark, root).select("txn_id"), "txn_id", "left_anti")
        decided_path = fresh_dir(spark, "admission_decisions")
        Q.transaction_reasons(open_rows, t.cards).select(*columns, outcome).write.parquet(decided_path)
        decided = spark.read.schema(ADMISSION).parquet(decided_path)
        decided.filter("outcome = 'admitted'").write.mode("append").partitionBy("outcome").parquet(path)
        (decided.filter("outcome = 'quarantined'").drop("outcome")
         .write.mode("overwrite").parquet(f"{path}/outcome=quarantined"))
    stored = spark.read.schema(ADMISSION).parquet(path)
    return stored.select("txn_id", (F.col("outcome") == "admitted").alias("accepted"),
                         "reasons")


def load_billing_tables(spark: SparkSession, data_dir: str, run_date: str = "2025-06-15",
                        out_root: str | None = None) -> DataFrame:
    """Load all billing tables under the schema's constraints.

    Tables load parents first.  Accepted rows are appended to
    ``<out_root>/<table>``; refused rows go to ``<out_root>/refused/<table>``
    with their reasons, under the run date.  Rows whose key is stored already
    are left alone, so a rerun adds nothing.  Returns one decision per row.
    """
    root, day = out_root or fresh_dir(spark, "load_billing_tables"), dt.date.fromisoformat(run_date)
    loaded: dict[str, DataFrame] = {}
    decisions = []
    for name, table in _tables(spark, data_dir).items():
        path, key, feed, stored = f"{root}/{name}", PRIMARY_KEYS[name], table.distinct(), None
        no_reasons = F.array().cast("array<string>").alias("reasons")
        if dated.exists(spark, path):
            # Listed now: the files that this run appends are not part of it.
            stored = spark.read.schema(TABLES[name]).parquet(path)
            decisions.append(feed.join(stored, key, "left_semi")
                             .select(F.lit(name).alias("table_name"), Q.row_key(feed).alias("row_key"), no_reasons))
            feed = feed.join(stored, key, "left_anti")
        decided_path = fresh_dir(spark, "load_decisions")
        Q.insert_reasons(feed, stored, name, loaded).write.parquet(decided_path)
        decided = spark.read.parquet(decided_path)
        decided.filter(F.size("reasons") == 0).select(*table.columns).write.mode("append").parquet(path)
        dated.write_dated(decided.filter(F.size("reasons") > 0), f"{root}/refused/{name}", day)
        loaded[name] = spark.read.schema(TABLES[name]).parquet(path)
        decisions.append(decided.select(F.lit(name).alias("table_name"), Q.row_key(table).alias("row_key"), "reasons"))
    return (reduce(DataFrame.unionByName, decisions)
            .select("table_name", "row_key", (F.size("reasons") == 0).alias("accepted"), "reasons"))
