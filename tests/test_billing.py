import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import  rows_of_df
from cyclebill.operators import billing as B
from cyclebill.plans import billing_jobs as J
from cyclebill.schema import CARD_TXNS, CARDS

D = Decimal


def cards_df(spark, rows):
    full = [(cid, cust, day, due, 2, D("50000.00"), "ACTIVE", None) for cid, cust, day, due in rows]
    return spark.createDataFrame(full, CARDS)


def txns_df(spark, rows):
    full = [(tid, cid, dt.date.fromisoformat(d), amt, typ, None, dt.datetime(2026, 1, 1))
            for tid, cid, d, amt, typ in rows]
    return spark.createDataFrame(full, CARD_TXNS)


# Made up for the test: six cards and their September 2025 transactions, with the
# bills of October derived by hand from the billing rules.
CARD_ROWS = [(7001, 71, 3, 12), (7002, 72, 9, 25), (7003, 73, 17, 14), (7004, 74, 24, 21),
             (7005, 75, 28, 10), (7006, 76, 9, 16)]
TXN_ROWS = [
    (7001, 4, "318.40", "fuel"), (7001, 19, "1260.00", "travel"), (7001, 30, "77.15", "food"),
    (7002, 9, "6400.00", "electronics"), (7002, 21, "915.35", "cash_withdrawal"),
    (7003, 18, "4210.05", "utilities"), (7003, 26, "39.95", "food"),
    (7004, 25, "249.75", "cash_withdrawal"), (7004, 29, "150.25", "grocery"),
    (7005, 28, "12000.10", "travel")]
EXPECTED = {  # card: (start, bill date, due date, total, minimum, charges)
    7001: ("2025-09-03", "2025-10-03", "2025-10-15", "1655.55", "200.00", "0.00"),
    7002: ("2025-09-09", "2025-10-09", "2025-11-03", "7315.35", "365.77", "18.31"),
    7003: ("2025-09-17", "2025-10-17", "2025-10-31", "4250.00", "212.50", "0.00"),
    7004: ("2025-09-24", "2025-10-24", "2025-11-14", "400.00", "200.00", "5.00"),
    7005: ("2025-09-28", "2025-10-28", "2025-11-07", "12000.10", "600.01", "0.00"),
}


@pytest.fixture(scope="module")
def seed(spark):
    cards = cards_df(spark, CARD_ROWS)
    txns = txns_df(spark, [(3300 + i, c, f"2025-09-{d:02d}", D(a), t)
                           for i, (c, d, a, t) in enumerate(TXN_ROWS)])
    return cards, txns


def test_bills_of_one_month(seed):
    cards, txns = seed
    bills = B.generate_bills(cards, txns, "2025-10-01", "2025-10-31").collect()
    assert len(bills) == 5
    for b in bills:
        s, bd, due, tot, mn, ch = EXPECTED[b.card_id]
        assert str(b.billing_start_date) == s and str(b.bill_date) == bd
        assert str(b.billing_end_date) == bd and str(b.due_date) == due
        assert b.total_amount == D(tot) and b.minimum_due == D(mn)
        assert b.total_charges == D(ch) and b.remaining_amount == D(tot)
        assert b.late_fee == D("0.00") and b.interest == D("0.00")
        assert b.bill_status == "GENERATED"
    assert sum(b.total_amount for b in bills) == D("25621.00")


def test_no_card_due(seed):
    cards, txns = seed
    out = B.generate_bills(cards, txns, "2025-10-05")
    assert out.count() == 0
    assert out.columns[0] == "card_id"


def test_money_rules(spark):
    cards = cards_df(spark, [(1, 1, 15, 20), (2, 2, 15, 20), (3, 3, 15, 20), (4, 4, 15, 20),
                             (5, 5, 15, 20), (6, 6, 15, 20)])
    txns = txns_df(spark, [
        (1, 1, "2026-04-01", D("4097.90"), "shopping"),
        (2, 2, "2026-04-01", D("0.25"), "cash_withdrawal"),
        (3, 2, "2026-04-02", D("0.25"), "cash_withdrawal"),
        (4, 2, "2026-04-03", D("0.25"), "cash_withdrawal"),
        (5, 3, "2026-04-01", D("100.00"), "CASH_WITHDRAWAL"),
        (6, 3, "2026-04-01", D("100.00"), None),
        (7, 4, "2026-04-01", D("60000000.00"), "travel"),
        (8, 4, "2026-04-02", D("60000000.00"), "travel"),
        (9, 5, "2026-04-01", D("4000.20"), "food"),
        (10, 6, "2026-04-01", D("-5.00"), "food"),
        (11, 6, "2026-04-01", None, "food"),
        (12, 5, "2026-04-01", D("0.00"), "food"),
    ])
    bills = {b.card_id: b for b in B.generate_bills(cards, txns, "2026-04-15").collect()}
    assert bills[1].minimum_due == D("204.90")
    assert bills[2].total_charges == D("0.02")
    assert bills[3].total_charges == D("0.00") and bills[3].minimum_due == D("200.00")
    assert bills[4].total_amount is None and bills[4].minimum_due is None
    assert bills[4].remaining_amount is None
    assert bills[5].minimum_due == D("200.01")
    assert 6 not in bills


def test_boundaries(spark):
    cards = cards_df(spark, [(15, 1, 15, 20), (31, 2, 31, 20), (40, 3, 40, 20)])
    txns = txns_df(spark, [(1, 15, "2026-03-15", D("10.00"), "food"),
                           (2, 31, "2026-04-10", D("10.00"), "food"),
                           (3, 40, "2026-04-10", D("10.00"), "food"),
                           (4, 15, "2026-03-15", D("10.00"), "food")])
    txns = txns.unionByName(txns)
    bills = B.generate_bills(cards, txns, "2026-03-01", "2026-05-31").collect()
    by_end = {(b.card_id, str(b.bill_date)): b for b in bills}
    assert by_end[(15, "2026-03-15")].total_amount == D("20.00")
    assert by_end[(15, "2026-04-15")].total_amount == D("20.00")
    assert not any(b.card_id in (31, 40) for b in bills)
    clamped = B.generate_bills(cards, txns, "2026-03-01", "2026-05-31",
                               B.BillingPolicy(clamp_month_end=True)).collect()
    got = {(b.card_id, str(b.billing_start_date), str(b.bill_date)) for b in clamped}
    assert got == {(15, "2026-02-16", "2026-03-15"), (31, "2026-04-01", "2026-04-30")}


def test_range_is_union_of_days(spark, odd):
    t_cards = spark.read.parquet(f"{odd}/cards.parquet")
    t_txns = spark.read.parquet(f"{odd}/card_txns.parquet")
    rng = B.generate_bills(t_cards, t_txns, "2025-06-10", "2025-06-16")
    days = None
    for d in B.date_range("2025-06-10", "2025-06-16"):
        one = B.generate_bills(t_cards, t_txns, d)
        days = one if days is None else days.unionByName(one)
    assert rows_of_df(rng) == rows_of_df(days)


def test_clamped_cycles_tile(spark, odd):
    t_cards = spark.read.parquet(f"{odd}/cards.parquet")
    t_txns = spark.read.parquet(f"{odd}/card_txns.parquet")
    pol = B.BillingPolicy(clamp_month_end=True)
    cyc = B.cycle_transactions(t_cards, t_txns, "2025-02-01", "2025-07-31", pol)
    assert cyc.groupBy("txn_id").count().filter("count > 1").count() == 0
    bills = B.generate_bills(t_cards, t_txns, "2025-02-01", "2025-07-31", pol)
    from pyspark.sql import Window
    w = Window.partitionBy("card_id").orderBy("billing_end_date")
    gaps = (bills.withColumn("prev_end", F.lag("billing_end_date").over(w))
            .filter(F.col("prev_end").isNotNull()
                    & (F.months_between("billing_end_date", "prev_end") <= 1.05))
            .filter(F.date_add("prev_end", 1) != F.col("billing_start_date")))
    assert gaps.count() == 0


def test_flagship_plan_pushes_dates_and_has_no_python(spark, sf001):
    plan = J.generate_bills(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "txn_date" in plan
    assert "Python" not in plan and "CartesianProduct" not in plan


def test_minimum_capped_at_total_on_request(spark):
    cards = cards_df(spark, [(1, 1, 15, 20), (2, 2, 15, 20)])
    txns = txns_df(spark, [(1, 1, "2026-04-01", D("150.00"), "food"),
                           (2, 2, "2026-04-01", D("5000.00"), "food")])
    plain = {b.card_id: b.minimum_due for b in B.generate_bills(cards, txns, "2026-04-15").collect()}
    capped = {b.card_id: b.minimum_due for b in B.generate_bills(
        cards, txns, "2026-04-15", policy=B.BillingPolicy(cap_minimum_at_total=True)).collect()}
    assert plain == {1: D("200.00"), 2: D("250.00")}
    assert capped == {1: D("150.00"), 2: D("250.00")}


def test_start_exclusive_cycles_bill_each_transaction_once(spark, odd):
    t_cards = spark.read.parquet(f"{odd}/cards.parquet")
    t_txns = spark.read.parquet(f"{odd}/card_txns.parquet")
    pol = B.BillingPolicy(include_start=False)
    cyc = B.cycle_transactions(t_cards, t_txns, "2025-02-01", "2025-07-31", pol)
    assert cyc.groupBy("txn_id").count().filter("count > 1").count() == 0
    both = B.cycle_transactions(t_cards, t_txns, "2025-02-01", "2025-07-31")
    # The only transactions lost are the ones dated on the day a cycle would start.
    lost = both.join(cyc, ["txn_id", "billing_end_date"], "left_anti")
    assert lost.filter(F.col("txn_date") != F.col("billing_start_date")).count() == 0
    # Each single day still equals the policy's billing period.
    day = B.billing_period(t_cards, "2025-03-15", pol).select("billing_start_date").distinct()
    assert [str(r[0]) for r in day.collect()] == ["2025-02-16"]
