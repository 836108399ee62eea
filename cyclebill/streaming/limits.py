"""Credit limits watched as transactions stream in.

Spending is stored by the month in which its cycle closes.  A micro-batch looks
again only at the cycles it touches, and among those only where it can change
something: no alert so far, or a transaction recorded before the one reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from cyclebill.functions import calendar as cal
from cyclebill.functions.money import MONEY
from cyclebill.schema import BILLS, CARD_TXNS, CYCLE_KEY
from cyclebill.streaming.jobs import read_table_stream, run_available
from cyclebill.streaming.ledger import MonthLedger

SPENDING = StructType([StructField("txn_id", LongType())] + [BILLS[c] for c in CYCLE_KEY]
                      + [StructField("amount", MONEY), StructField("credit_limit", MONEY)])
ALERTS = StructType([BILLS[c] for c in CYCLE_KEY]
                    + [StructField("txn_id", LongType()), StructField("spent_amount", DecimalType(20, 2)),
                       StructField("credit_limit", MONEY)])

#: Width of the ranges of transaction ids that a cycle is summed in.
TXN_RANGE = 1 << 20


def limit_crossings(spending: DataFrame) -> DataFrame:
    """The transaction of each cycle, in order of id, that takes its card over the limit.

    Amounts are positive, so the sum passes the limit in exactly one range of
    ids; only that range is put in order, however many transactions a card has.
    """
    ranged = spending.withColumn("_range", F.floor(F.col("txn_id") / F.lit(TXN_RANGE)))
    order = Window.partitionBy(*CYCLE_KEY).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    crossed = (ranged.groupBy(*CYCLE_KEY, "_range", "credit_limit").agg(F.sum("amount").alias("_sum"))
               .withColumn("_before", F.coalesce(F.sum("_sum").over(order), F.lit(0)))
               .filter((F.col("_before") <= F.col("credit_limit")) & (F.col("_before") + F.col("_sum") > F.col("credit_limit")))
               .select(*CYCLE_KEY, "_range", "_before"))
    inside = Window.partitionBy(*CYCLE_KEY, "_range").orderBy("txn_id").rowsBetween(Window.unboundedPreceding, 0)
    spent = F.col("_before") + F.sum("amount").over(inside)
    return (ranged.join(crossed, [*CYCLE_KEY, "_range"]).withColumn("spent_amount", spent.cast(DecimalType(20, 2)))
            .filter((F.col("spent_amount") > F.col("credit_limit")) & (F.col("spent_amount") - F.col("amount") <= F.col("credit_limit")))
            .select(*ALERTS.fieldNames()))


class LimitAlerts:
    """Alerts per card and cycle, fed by micro-batches of transactions."""

    def __init__(self, spark: SparkSession, cards: DataFrame, root: str):
        self.terms = cards.filter("credit_limit is not null").select("card_id", "billing_day", "credit_limit")
        self.spending = MonthLedger(spark, f"{root}/spending", "txn_id", SPENDING, "billing_end_date")
        self.alerts = MonthLedger(spark, f"{root}/alerts", "txn_id", ALERTS, "billing_end_date")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        cycle = cal.clamped_cycle(F.col("txn_date"), F.col("billing_day"))
        counted = (batch.filter("amount > 0").dropDuplicates(["txn_id"]).join(self.terms, "card_id")
                   .withColumn("_cycle", cycle).filter("_cycle is not null")
                   .select("*", "_cycle.*").select(*SPENDING.fieldNames()))
        new = self.spending.unseen(counted, batch_id).persist()
        self.spending.write(new, batch_id)
        touched = new.groupBy(*CYCLE_KEY).agg(F.min("txn_id").alias("_first"))
        known = latest(self.alerts.until(batch_id - 1, new)).select(*CYCLE_KEY, F.col("txn_id").alias("_reported"))
        changed = (touched.join(known, CYCLE_KEY, "left")
                   .filter("_reported is null or _first < _reported").select(*CYCLE_KEY))
        spending = self.spending.until(batch_id, new).join(changed, CYCLE_KEY, "left_semi")
        self.alerts.write(limit_crossings(spending), batch_id)
        new.unpersist()

    def current(self) -> DataFrame:
        """The alert of each card and cycle after all batches so far."""
        stored = self.alerts.stored()
        return self.alerts.rows() if stored is None else latest(stored)


def latest(alerts: DataFrame) -> DataFrame:
    """The last alert of each cycle: transactions that arrive late can move it."""
    last = F.max_by(F.struct("txn_id", "spent_amount", "credit_limit"), "batch_id").alias("_last")
    return alerts.groupBy(*CYCLE_KEY).agg(last).select(*CYCLE_KEY, "_last.*")


def stream_limit_alerts(spark: SparkSession, source_dir: str, cards: DataFrame, root: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Report the transactions that take cards over their limit as they land.

    Each micro-batch adds its new and moved alerts to ``<root>/alerts``;
    returns the current alert of each card and cycle.
    """
    watch = LimitAlerts(spark, cards, root)
    run_available(read_table_stream(spark, source_dir, "card_txns", CARD_TXNS, files_per_trigger),
                  watch.apply, f"{root}/_checkpoints/limits")
    return watch.current()
