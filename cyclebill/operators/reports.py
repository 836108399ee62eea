"""Reports over bills, cards and transactions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cyclebill.operators.billing import counted_transactions

SUM_MONEY = DecimalType(20, 2)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per loaded table, repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def customer_transactions(customers: DataFrame, cards: DataFrame, txns: DataFrame) -> DataFrame:
    """Every transaction (once per txn_id) with its card holder."""
    t = txns.select("txn_id", "card_id", "amount").distinct()
    return (t.join(cards.select("card_id", "customer_id"), "card_id")
            .join(customers.select("customer_id", "full_name"), "customer_id")
            .select("customer_id", "full_name", "card_id", "txn_id", "amount"))


def customer_bill_history(bills: DataFrame, cards: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer: number of stored bills, their total, first and last bill date.

    Bills are first reduced to one row per card, so the joins with cards and
    customers move one row per card instead of one per bill.
    """
    per_card = bills.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("bills"), F.sum("total_amount").alias("total"),
        F.min("bill_date").alias("first_bill_date"), F.max("bill_date").alias("last_bill_date"))
    return (per_card.join(cards.select("card_id", "customer_id"), "card_id")
            .join(customers.select("customer_id"), "customer_id", "left_semi")
            .groupBy("customer_id")
            .agg(F.sum("bills").alias("bills"),
                 F.sum("total").cast(SUM_MONEY).alias("total_billed"),
                 F.min("first_bill_date").alias("first_bill_date"),
                 F.max("last_bill_date").alias("last_bill_date")))


def daily_billing_summary(bills: DataFrame, floor: Decimal = Decimal("200.00")) -> DataFrame:
    """Per bill date: bills, amount sums, bills at the minimum floor and below it."""
    return (bills.groupBy("bill_date")
            .agg(F.count(F.lit(1)).alias("bills"),
                 F.sum("total_amount").cast(SUM_MONEY).alias("total_amount"),
                 F.sum("minimum_due").cast(SUM_MONEY).alias("minimum_due"),
                 F.sum("total_charges").cast(SUM_MONEY).alias("total_charges"),
                 F.count_if(F.col("minimum_due") == F.lit(floor)).alias("bills_at_floor"),
                 F.count_if(F.col("total_amount") < F.lit(floor)).alias("bills_below_floor")))


def top_billed_cards(bills: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` cards with the largest billed totals (ties: smaller card_id).

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of k rows per partition, so nothing is globally sorted.
    """
    per_card = (bills.filter(F.col("total_amount").isNotNull())
                .groupBy("card_id")
                .agg(F.sum("total_amount").cast(SUM_MONEY).alias("billed_total"),
                     F.count(F.lit(1)).alias("bills")))
    top = per_card.orderBy(F.desc("billed_total"), F.asc("card_id")).limit(k)
    w = Window.orderBy(F.desc("billed_total"), F.asc("card_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "card_id", "billed_total", "bills")


def duplicate_transactions(txns: DataFrame) -> DataFrame:
    """txn_ids that arrived on more than one row, with the number of copies."""
    return (txns.groupBy("txn_id").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def bill_lookup(bills: DataFrame, cards: DataFrame, customers: DataFrame, txns: DataFrame,
                card_id: int, bill_date) -> DataFrame:
    """One stored bill (by card and bill date) with its holder and transaction lines.

    The card id and date filters reach the Parquet scans of bills and
    transactions.
    """
    b = bills.filter((F.col("card_id") == F.lit(card_id)) & (F.col("bill_date") == F.lit(bill_date)))
    holder = (cards.filter(F.col("card_id") == F.lit(card_id)).select("card_id", "customer_id")
              .join(customers.select("customer_id", "full_name"), "customer_id"))
    t = counted_transactions(
        txns.filter(F.col("card_id") == F.lit(card_id))
        .select("txn_id", "card_id", "txn_date", "amount"))
    lines = b.join(t, (b.card_id == t.card_id)
                   & t.txn_date.between(b.billing_start_date, b.billing_end_date))
    return (lines.select(b.bill_id, b.card_id, t.txn_id, t.txn_date, t.amount)
            .join(holder, "card_id", "left")
            .select("bill_id", "card_id", "customer_id", "full_name", "txn_id",
                    "txn_date", "amount"))


def approx_active_cards_per_day(txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active cards per transaction date (HyperLogLog++)."""
    return (txns.filter(F.col("amount") > 0).groupBy("txn_date")
            .agg(F.approx_count_distinct("card_id", rsd).cast("double").alias("active_cards")))


def approx_bill_total_quantiles(bills: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of bill totals (Greenwald-Khanna summaries merged
    across partitions)."""
    qs = [float(q) for q in quantiles]
    vals = (bills.filter(F.col("total_amount").isNotNull())
            .agg(F.percentile_approx(F.col("total_amount").cast("double"), qs, accuracy)
                 .alias("v")))
    return vals.select(F.posexplode("v").alias("i", "total_amount")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("quantile"),
        "total_amount")


def heavy_cards(txns: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Cards holding at least ``min_share`` of all distinct transactions.

    Repeated rows are removed first (a shuffle on the evenly spread ids); the
    per-card count then aggregates partially on each task, so a card holding a
    third of all rows still costs one row per task in the final shuffle.
    """
    per_card = (txns.select("txn_id", "card_id").distinct()
                .groupBy("card_id").agg(F.count(F.lit(1)).alias("n")))
    total = per_card.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return per_card.select("card_id", F.lit(None).cast("double").alias("share")).limit(0)
    return (per_card.select("card_id", (F.col("n") / F.lit(float(total))).alias("share"))
            .filter(F.col("share") >= min_share))
