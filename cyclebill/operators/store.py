"""Validated, rerunnable storage of computed bills and their lines.

A run date's computed bills are decided against the stored bills of the same
cycle key: a stored cycle keeps its (smallest) stored id, an invalid new bill
is rejected with reasons, and a valid new bill gets the next free id in
``card_id`` order.  Only stored bills closing on the run date can share a
cycle key with its candidates, so the lookup reads just that slice of the
store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from cyclebill.operators.ids import assign_ids
from cyclebill.schema import BILL_COLUMNS, CYCLE_KEY

DECISION_COLUMNS = CYCLE_KEY + ["bill_id", "outcome", "reasons"]


def rejection_reasons() -> F.Column:
    return F.array_compact(F.array(
        F.when(F.col("total_amount").isNull(), F.lit("total_does_not_fit")),
        F.when(F.col("total_amount") < F.col("minimum_due"), F.lit("total_below_minimum"))))


def decide_bills(candidates: DataFrame, stored: DataFrame, next_after: int,
                 order_by: list[str] | None = None) -> DataFrame:
    """Each candidate bill with ``bill_id``, ``outcome`` and ``reasons``.

    ``stored`` needs only the stored bills whose cycle could match (for one
    run date: those closing on it).  New valid bills are numbered after
    ``next_after`` in ``order_by`` order (default: bill_date, card_id).
    """
    keys = stored.groupBy(*CYCLE_KEY).agg(F.min("bill_id").alias("_stored_id"))
    j = candidates.join(keys, CYCLE_KEY, "left")
    reasons = rejection_reasons()
    outcome = (F.when(F.col("_stored_id").isNotNull(), F.lit("existing"))
               .when(F.size(reasons) > 0, F.lit("rejected"))
               .otherwise(F.lit("inserted")))
    empty = F.array().cast(ArrayType(StringType()))
    decided = j.withColumn("outcome", outcome).withColumn(
        "reasons", F.when(F.col("outcome") == "rejected", reasons).otherwise(empty))
    order = order_by or ["bill_date", "card_id", "billing_start_date"]
    inserted = assign_ids(decided.filter(F.col("outcome") == "inserted"), order, "bill_id",
                          next_after)
    others = decided.filter(F.col("outcome") != "inserted").withColumn(
        "bill_id", F.when(F.col("outcome") == "existing", F.col("_stored_id")).cast("bigint"))
    return inserted.unionByName(others).drop("_stored_id")


def new_bill_rows(decisions: DataFrame) -> DataFrame:
    """Inserted decisions as stored bill rows (all bill columns, stamped now)."""
    return (decisions.filter(F.col("outcome") == "inserted")
            .select("bill_id", *BILL_COLUMNS,
                    F.localtimestamp().alias("created_ts")))


def bill_lines(cycle_txns: DataFrame, decisions: DataFrame, lines_of_bills: DataFrame | None,
               next_after: int) -> DataFrame:
    """Lines (bill_txn_id, bill_id, txn_id, amount) of stored bills without lines.

    ``cycle_txns`` are the counted transactions per cycle key; bills listed
    in ``lines_of_bills`` (bill_id) already have lines and get none.
    """
    billed = decisions.filter(F.col("outcome").isin("inserted", "existing")).select(
        *CYCLE_KEY, "bill_id")
    lines = cycle_txns.join(billed, CYCLE_KEY).select("bill_id", "txn_id", "amount")
    if lines_of_bills is not None:
        lines = lines.join(lines_of_bills.select("bill_id").distinct(), "bill_id", "left_anti")
    return assign_ids(lines, ["bill_id", "txn_id"], "bill_txn_id", next_after).select(
        "bill_txn_id", "bill_id", "txn_id", "amount")


def max_id(df: DataFrame, col: str) -> int:
    """Largest id in ``df`` (0 when empty) -- one scalar aggregate."""
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0

