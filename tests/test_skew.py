"""Results must not depend on the join strategy Spark picks for the card side."""

import contextlib

import pytest
from pyspark.sql import functions as F

from compare import rows_of_df
from cyclebill.plans import billing_jobs, report_jobs, statement_jobs
from cyclebill.streaming import suspicion


@contextlib.contextmanager
def no_broadcast(spark):
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize("job", [billing_jobs.generate_bills_range,
                                 billing_jobs.generate_bills_clamped,
                                 report_jobs.double_billed_transactions,
                                 report_jobs.bill_line_reconciliation,
                                 statement_jobs.statement_lines])
def test_same_result_with_shuffle_joins(spark, odd, job):
    default = rows_of_df(job(spark, odd))
    with no_broadcast(spark):
        df = job(spark, odd)
        shuffled = rows_of_df(df)
        plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan
    assert shuffled == default


@pytest.mark.parametrize("job", [billing_jobs.generate_bills_range, report_jobs.double_billed_transactions])
def test_a_busy_card_is_split(spark, sf001, tmp_path, job):
    for name in ("cards", "card_txns"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(16).write.parquet(f"{tmp_path}/{name}.parquet")
    with no_broadcast(spark):
        df = job(spark, str(tmp_path))
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in plan


def test_silent_cards_join_one_row_per_card(spark, sf001):
    plan = report_jobs.silent_due_cards(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [card_id" in plan


def test_transactions_of_a_busy_card_are_judged_in_many_tasks(spark):
    new = spark.range(600).select("id", F.expr("if(id = 0, 8L, 7L)").alias("card_id"), F.expr("date_add(date'2025-01-01', int(id % 60))").alias("txn_date"),
                                  F.lit(5).cast("decimal(10,2)").alias("amount")).withColumnRenamed("id", "txn_id")
    cards = spark.createDataFrame([(7, "BLOCKED", True), (8, None, True)], "card_id long, card_status string, known boolean")
    days = suspicion.card_days(new).withColumn("batch_id", F.lit(0).cast("long"))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    with no_broadcast(spark):
        before = spark.conf.get(merging)
        spark.conf.set(merging, "false")
        try:
            rows = suspicion.judged(new, days, cards, 0).withColumn("task", F.spark_partition_id()).collect()
        finally:
            spark.conf.set(merging, before)
    busy = [r for r in rows if r.card_id == 7]
    assert len(rows) == 600 and len(busy) == 599
    assert all(("card_not_active" in r.reasons) == (r.card_id == 7) for r in rows)
    assert len({r.task for r in busy}) > 4
