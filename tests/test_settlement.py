import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from cyclebill.operators import servicing as S
from cyclebill.operators import settlement as T
from cyclebill.operators.quality import duplicated_rows
from cyclebill.plans import settlement_jobs as J
from cyclebill.sources.tables import BillingTables, load_rows


def test_payments_settle_a_bill_in_order(spark):
    # Made up for the test: one bill of 100.00, and one that owes nothing.
    bills = load_rows(spark, "bills", [(1, D("100.00")), (2, D("-5.00"))], ["bill_id", "total_amount"])
    day = dt.date(2025, 1, 5)
    payments = load_rows(spark, "payments", [
        (12, 1, day, D("50.00"), "SUCCESS"), (11, 1, day, D("30.00"), " success"),
        (10, 1, dt.date(2025, 1, 9), D("60.00"), "SUCCESS"), (13, 1, day, D("40.00"), "FAILED"),
        (14, 1, dt.date(2025, 1, 10), D("7.00"), "SUCCESS"), (15, 2, day, D("3.00"), "SUCCESS"),
        (16, 3, day, D("3.00"), "SUCCESS"), (17, 1, day, D("0.00"), None)],
        ["payment_id", "bill_id", "payment_date", "amount", "payment_status"])
    got = {r.payment_id: (r.outcome, r.applied_amount, r.surplus_amount) for r in T.settle_payments(payments, bills).collect()}
    none = D("0.00")
    assert got == {11: ("applied", D("30.00"), none), 12: ("applied", D("50.00"), none),
                   10: ("applied", D("20.00"), D("40.00")), 14: ("applied", none, D("7.00")),
                   15: ("applied", none, D("3.00")), 13: ("not_collected", none, none),
                   16: ("unknown_bill", none, none), 17: ("amount_not_positive", none, none)}
    left = {r.bill_id: r.remaining_amount for r in T.settled_bills(bills, T.settle_payments(payments, bills)).collect()}
    assert left == {1: none, 2: none}


def test_merging_leaves_one_bill_per_cycle_and_every_payment(spark, sf0001, tmp_path):
    t = BillingTables(spark, sf0001)
    for _ in range(2):
        J.merge_repeated_bills(spark, sf0001, out_root=str(tmp_path))
        bills, payments = spark.read.parquet(f"{tmp_path}/bills"), spark.read.parquet(f"{tmp_path}/payments")
        cycle = [F.col(c) for c in ("card_id", "billing_start_date", "billing_end_date")]
        assert duplicated_rows(bills, cycle, "bills", "cycle").isEmpty()
        assert payments.count() == t.payments.count()
        lost = t.payments.join(t.bills, "bill_id", "left_anti").count()
        assert payments.join(bills, "bill_id", "left_anti").count() == lost


def test_risk_uses_only_what_is_known_and_ranks_late_bills_higher(spark, sf001):
    t, as_of = BillingTables(spark, sf001), dt.date(2025, 1, 31)
    scores = T.late_payment_risk(t.bills, t.cards, t.payments, as_of)
    known = T.late_payment_risk(t.bills, t.cards, t.payments.filter(F.col("payment_date") <= F.lit(as_of)), as_of)
    rows = {r.bill_id: r.risk for r in scores.collect()}
    assert rows and rows == {r.bill_id: r.risk for r in known.collect()}
    assert all(0 <= risk <= 1 for risk in rows.values())
    later = dt.date(2025, 6, 1)
    late = {r.bill_id for r in S.overdue_bills(S.payment_positions(t.bills, t.cards, t.payments, later), later).collect()}
    bad, good = ([risk for b, risk in rows.items() if (b in late) == is_late] for is_late in (True, False))
    ranked = sum((x > y) + 0.5 * (x == y) for x in bad for y in good) / (len(bad) * len(good))
    assert ranked > 0.55
