"""Streaming billing jobs.

Each job reads a table folder as a file stream (files in arrival order,
``files_per_trigger`` files per micro-batch), applies every micro-batch once
through a ``foreachBatch`` sink and returns the current state of its output
once all available files are processed.  The checkpoint lives below the
output root on shared storage, so a restarted job continues after the last
committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, LongType, StructField, StructType)

from cyclebill.functions import calendar as cal
from cyclebill.functions.money import MONEY
from cyclebill.operators.billing import as_date
from cyclebill.operators.quality import transaction_reasons
from cyclebill.operators.servicing import counted_payments, remaining
from cyclebill.schema import CARD_TXNS, PAYMENTS, QUARANTINE
from cyclebill.sources import dated
from cyclebill.streaming.ledger import KeyedLedger, write_batch_partition


def read_table_stream(spark: SparkSession, folder: str, table: str, schema: StructType,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``folder``, in arrival order.

    When ``<folder>/<table>.parquet`` is a directory (a table written by
    Spark), every Parquet file inside it is streamed; otherwise the files
    named ``<table>.parquet`` or ``<table>-*.parquet`` directly in ``folder``.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    table_dir = f"{folder.rstrip('/')}/{table}.parquet"
    if dated.is_dir(spark, table_dir):
        return reader.option("pathGlobFilter", "*.parquet").parquet(table_dir)
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(folder)


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process every file available now, batch by batch, then stop."""
    q = (stream.writeStream.foreachBatch(handler)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# -- admit transactions --------------------------------------------------------

class TransactionAdmission:
    """Admitted transactions and quarantine, fed by micro-batches."""

    def __init__(self, spark: SparkSession, cards: DataFrame, root: str):
        self.spark = spark
        self.cards = cards
        self.admitted = KeyedLedger(spark, f"{root}/transactions", "txn_id", CARD_TXNS)
        self.quarantine = KeyedLedger(spark, f"{root}/quarantine", "txn_id", QUARANTINE)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        decided = transaction_reasons(batch, self.cards)
        for ledger in (self.admitted, self.quarantine):
            decided = ledger.unseen(decided, batch_id)
        decided = decided.persist()
        self.admitted.write(decided.filter("accepted"), batch_id)
        self.quarantine.write(decided.filter(~F.col("accepted")), batch_id)
        decided.unpersist()


def stream_admit_transactions(spark: SparkSession, source_dir: str, cards: DataFrame, root: str,
                              files_per_trigger: int | None = None) -> DataFrame:
    """Admit the transaction feed as it lands; returns the admitted table."""
    adm = TransactionAdmission(spark, cards, root)
    run_available(read_table_stream(spark, source_dir, "card_txns", CARD_TXNS, files_per_trigger),
                  adm.apply, f"{root}/_checkpoints/admit")
    return adm.admitted.rows()


# -- cycle totals ----------------------------------------------------------------

COUNTED = StructType([StructField("txn_id", LongType()), StructField("card_id", LongType()),
                      StructField("txn_date", CARD_TXNS["txn_date"].dataType),
                      StructField("amount", MONEY)])


class CycleTotals:
    """Running totals per (card, strict cycle closing in [first, last])."""

    def __init__(self, spark: SparkSession, cards: DataFrame, root: str, first, last):
        self.spark = spark
        self.terms = cards.select("card_id", "billing_day")
        self.first, self.last = as_date(first), as_date(last)
        self.ledger = KeyedLedger(spark, f"{root}/counted", "txn_id", COUNTED)
        self.deltas = f"{root}/cycle_deltas"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        counted = (batch.filter(F.col("amount") > 0).select(*COUNTED.fieldNames())
                   .dropDuplicates(["txn_id"]).join(self.terms.select("card_id"), "card_id",
                                                    "left_semi"))
        new = self.ledger.unseen(counted, batch_id).persist()
        self.ledger.write(new, batch_id)
        cycles = cal.explode_cycles(cal.strict_candidates(F.col("txn_date"), F.col("billing_day"),
                                                          self.first, self.last))
        delta = (new.join(self.terms, "card_id").withColumn("c", cycles)
                 .filter(F.col("c").isNotNull())
                 .groupBy("card_id", F.col("c.billing_start_date").alias("billing_start_date"),
                          F.col("c.billing_end_date").alias("billing_end_date"))
                 .agg(F.sum("amount").alias("total_amount"),
                      F.count(F.lit(1)).alias("txn_count")))
        write_batch_partition(delta, self.deltas, batch_id)
        new.unpersist()

    def totals(self) -> DataFrame:
        schema = StructType([StructField("card_id", LongType()),
                             StructField("billing_start_date", COUNTED["txn_date"].dataType),
                             StructField("billing_end_date", COUNTED["txn_date"].dataType),
                             StructField("total_amount", DecimalType(20, 2)),
                             StructField("txn_count", LongType()),
                             StructField("batch_id", LongType())])
        if not dated.exists(self.spark, self.deltas):
            return self.spark.createDataFrame([], schema).drop("batch_id")
        return (self.spark.read.schema(schema).parquet(self.deltas)
                .groupBy("card_id", "billing_start_date", "billing_end_date")
                .agg(F.sum("total_amount").cast(DecimalType(20, 2)).alias("total_amount"),
                     F.sum("txn_count").cast("bigint").alias("txn_count")))


def stream_cycle_totals(spark: SparkSession, source_dir: str, cards: DataFrame, root: str,
                        first, last, files_per_trigger: int | None = None) -> DataFrame:
    """Keep cycle totals current as transactions stream in; returns the totals."""
    ct = CycleTotals(spark, cards, root, first, last)
    run_available(read_table_stream(spark, source_dir, "card_txns", CARD_TXNS, files_per_trigger),
                  ct.apply, f"{root}/_checkpoints/cycle_totals")
    return ct.totals()


# -- payment updates -----------------------------------------------------------

PAID = StructType([StructField("payment_id", LongType()), StructField("bill_id", LongType()),
                   StructField("amount", MONEY)])


class PaymentUpdates:
    """Paid amounts per bill, fed by micro-batches of payments."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.ledger = KeyedLedger(spark, f"{root}/applied_payments", "payment_id", PAID)
        self.deltas = f"{root}/paid_deltas"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        counted = counted_payments(batch).select(*PAID.fieldNames()).dropDuplicates(["payment_id"])
        new = self.ledger.unseen(counted, batch_id).persist()
        self.ledger.write(new, batch_id)
        write_batch_partition(new.groupBy("bill_id").agg(F.sum("amount").alias("paid")),
                              self.deltas, batch_id)
        new.unpersist()

    def positions(self, bills: DataFrame) -> DataFrame:
        schema = StructType([StructField("bill_id", LongType()),
                             StructField("paid", DecimalType(20, 2)),
                             StructField("batch_id", LongType())])
        base = bills.select("bill_id", "total_amount")
        if dated.exists(self.spark, self.deltas):
            paid = (self.spark.read.schema(schema).parquet(self.deltas)
                    .groupBy("bill_id").agg(F.sum("paid").alias("_paid")))
            base = base.join(paid, "bill_id", "left")
        else:
            base = base.withColumn("_paid", F.lit(None).cast(MONEY))
        paid_amount = F.coalesce(F.col("_paid"), F.lit(0)).cast(MONEY)
        return base.select("bill_id", paid_amount.alias("paid_amount"),
                           remaining(F.col("total_amount"), paid_amount).alias("remaining_amount"))


def stream_payment_updates(spark: SparkSession, source_dir: str, bills: DataFrame, root: str,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Apply streamed payments to the stored bills; returns paid and remaining."""
    pu = PaymentUpdates(spark, root)
    run_available(read_table_stream(spark, source_dir, "payments", PAYMENTS, files_per_trigger),
                  pu.apply, f"{root}/_checkpoints/payments")
    return pu.positions(bills)
