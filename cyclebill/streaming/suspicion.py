"""Suspicious transactions, flagged as they arrive.

Each transaction is compared with its own card's earlier days.  What is kept
of a day is one row per card and micro-batch with counts and sums, so a card's
history stays short however busy the card is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, LongType, StringType, StructField, StructType

from cyclebill.schema import CARD_TXNS
from cyclebill.streaming.jobs import read_table_stream, run_available
from cyclebill.streaming.ledger import MonthLedger

#: Days before a transaction that count as its card's history.
HISTORY_DAYS = 90
#: Transactions a history needs before amounts are compared with it.
LEAST_HISTORY = 10
#: Standard deviations above the card's mean (of logarithms) from which an amount is unusual.
UNUSUAL_DEVIATION = 3.0
#: Least standard deviation, for cards that always pay about the same.
LEAST_SPREAD = 0.25
#: The first transaction of a day that can be one too many, and how many times the card's usual day it must be.
BUSY_DAY, BUSY_FACTOR = 5, 4

SEEN = StructType([CARD_TXNS["txn_id"], CARD_TXNS["card_id"], CARD_TXNS["txn_date"], CARD_TXNS["amount"]])
# Decimal sums do not depend on the order of rows, so neither do the flags.
SUMS = {"txns": LongType(), "logs": DecimalType(24, 6), "squares": DecimalType(24, 6)}
DAYS = StructType([CARD_TXNS["card_id"], CARD_TXNS["txn_date"]] + [StructField(n, t) for n, t in SUMS.items()])
FLAGGED = StructType(SEEN.fields + [StructField("deviation", DoubleType()), StructField("nth_of_day", LongType()),
                                    StructField("usual_per_day", DoubleType()), StructField("reasons", ArrayType(StringType()))])


def card_days(txns: DataFrame) -> DataFrame:
    """Number of transactions of each card and day, with sums of the amounts' logarithms and their squares."""
    log = F.ln(F.col("amount").cast("double"))
    return (txns.groupBy("card_id", "txn_date")
            .agg(F.count("*").alias("txns"), F.sum(log.cast(DecimalType(12, 6))).alias("logs"),
                 F.sum((log * log).cast(DecimalType(12, 6))).alias("squares"))
            .select("card_id", "txn_date", *(F.col(n).cast(t).alias(n) for n, t in SUMS.items())))


def card_histories(days: DataFrame) -> DataFrame:
    """For each card and day what the card did on the HISTORY_DAYS days before."""
    merged = days.groupBy("card_id", "txn_date").agg(*(F.sum(n).alias(n) for n in SUMS))
    before = Window.partitionBy("card_id").orderBy(F.unix_date("txn_date")).rangeBetween(-HISTORY_DAYS, -1)
    return merged.select("card_id", "txn_date", F.count("*").over(before).alias("active_days"),
                         *(F.coalesce(F.sum(n).over(before), F.lit(0)).cast("double").alias(n) for n in SUMS))


def suspicion_reasons(deviation: Column, nth: Column, usual: Column) -> Column:
    """Why a transaction with these figures and its card's ``card_status`` is suspicious; empty when it is not."""
    status = F.upper(F.trim(F.coalesce("card_status", F.lit("ACTIVE"))))
    return F.array_compact(F.array(
        F.when(F.col("known").isNull(), "unknown_card"), F.when(status != "ACTIVE", "card_not_active"),
        F.when(deviation >= UNUSUAL_DEVIATION, "unusual_amount"),
        F.when((nth >= BUSY_DAY) & (nth > BUSY_FACTOR * usual), "many_in_a_day")))


def judged(new: DataFrame, days: DataFrame, cards: DataFrame, batch_id: int) -> DataFrame:
    """The transactions ``new`` of a micro-batch with their figures and the reasons against them.

    ``days`` are the card days stored up to this batch.  Cards are met by their
    days, not by their transactions: those of a busy card would all go to one task.
    """
    same_day = (days.filter(F.col("batch_id") < batch_id).groupBy("card_id", "txn_date").agg(F.sum("txns").alias("_earlier")))
    mean = F.col("logs") / F.col("txns")
    spread = F.sqrt(F.greatest(F.col("squares") / F.col("txns") - mean * mean, F.lit(LEAST_SPREAD ** 2)))
    deviation = F.when(F.col("txns") >= LEAST_HISTORY, F.round((F.ln(F.col("amount").cast("double")) - mean) / spread, 3))
    usual = F.when(F.col("active_days") > 0, F.col("txns") / F.col("active_days")).otherwise(1.0)
    nth = F.coalesce("_earlier", F.lit(0)) + F.row_number().over(Window.partitionBy("card_id", "txn_date").orderBy("txn_id"))
    histories = card_histories(days).join(cards, "card_id", "left")
    return (new.join(histories, ["card_id", "txn_date"]).join(same_day, ["card_id", "txn_date"], "left")
            .withColumns({"deviation": deviation, "nth_of_day": nth.cast("long"), "usual_per_day": usual})
            .withColumn("reasons", suspicion_reasons(F.col("deviation"), F.col("nth_of_day"), F.col("usual_per_day"))))


class SuspicionWatch:
    """Flagged transactions, fed by micro-batches.

    A transaction is judged once, by what is known when it arrives.  In a feed
    ordered by date and id the borders of the batches change nothing.  The
    status of a card is the present one: a replay of old transactions also
    flags those from before the card was blocked.
    """

    def __init__(self, spark: SparkSession, cards: DataFrame, root: str):
        self.cards = cards.select("card_id", "card_status", F.lit(True).alias("known"))
        self.seen = MonthLedger(spark, f"{root}/seen", "txn_id", SEEN, "txn_date")
        self.days = MonthLedger(spark, f"{root}/card_days", "card_id", DAYS, "txn_date")
        self.flagged = MonthLedger(spark, f"{root}/flagged", "txn_id", FLAGGED, "txn_date")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        paid = batch.filter("amount > 0").dropDuplicates(["txn_id"]).select(*SEEN.fieldNames())
        new = self.seen.unseen(paid, batch_id).persist()
        self.seen.write(new, batch_id)
        self.days.write(card_days(new), batch_id)

        touched = new.select("card_id").distinct()
        days = self.days.until(batch_id, new, months_before=HISTORY_DAYS // 28 + 1).join(touched, "card_id", "left_semi")
        self.flagged.write(judged(new, days, self.cards, batch_id).filter(F.size("reasons") > 0), batch_id)
        new.unpersist()


def flag_transactions(spark: SparkSession, source_dir: str, cards: DataFrame, root: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Flag suspicious transactions as they land, with the reasons; each micro-batch adds its own to ``<root>/flagged``."""
    watch = SuspicionWatch(spark, cards, root)
    run_available(read_table_stream(spark, source_dir, "card_txns", CARD_TXNS, files_per_trigger),
                  watch.apply, f"{root}/_checkpoints/suspicion")
    return watch.flagged.rows()
