import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cyclebill.operators import servicing as S
from cyclebill.operators.store import decide_bills
from cyclebill.plans import servicing_jobs as SV
from cyclebill.schema import BILLS, CARDS, LATE_FEE_CONFIG, PAYMENTS

D = Decimal
AS_OF = dt.date(2026, 6, 1)
# Made up for the test: unpaid-amount ranges and their fees.
SLABS = [(1, D("0"), D("150"), D("15")), (2, D("150"), D("600"), D("60")),
         (3, D("600"), D("2500"), D("240")), (4, D("2500"), D("12000"), D("410")),
         (5, D("12000"), None, D("880"))]


def bill(bill_id, total, minimum, due):
    return (bill_id, 101, dt.date(2026, 3, 1), dt.date(2026, 4, 1), dt.date(2026, 4, 1), due,
            D(total), D(minimum), D(total), D("0"), D("0"), D("0"), "GENERATED", None)


def test_statuses_fees_and_interest(spark):
    due = dt.date(2026, 4, 21)
    late = dt.date(2026, 6, 20)  # not yet due at AS_OF
    bills = spark.createDataFrame([
        bill(1, "1000.00", "200.00", due),      # paid in full
        bill(2, "1000.00", "200.00", due),      # nothing paid, overdue
        bill(3, "1000.00", "200.00", late),     # minimum paid, not yet due
        bill(4, "1000.00", "200.00", late),     # partly paid
        bill(5, "1000.00", "200.00", late),     # nothing paid, not due
        bill(6, "299.99", "200.00", due),       # unpaid 99.99 -> slab 1
        bill(7, "300.00", "200.00", due),       # 200 paid late: unpaid at deadline 300 -> slab 2
        bill(8, "50000.00", "2500.00", due),    # unpaid 50000.00 -> last slab
    ], BILLS)
    cards = spark.createDataFrame([(101, 1, 1, 20, 2, None, "ACTIVE", None)], CARDS)
    pays = spark.createDataFrame([
        (1, 101, 1, dt.date(2026, 4, 10), D("1000.00"), "SUCCESS", "R1", None),
        (2, 101, 3, dt.date(2026, 5, 10), D("200.00"), " success ", "R2", None),
        (3, 101, 4, dt.date(2026, 5, 10), D("50.00"), "SUCCESS", "R3", None),
        (4, 101, 5, dt.date(2026, 5, 10), D("999.00"), "FAILED", "R4", None),
        (5, 101, 6, dt.date(2026, 4, 10), D("200.00"), "SUCCESS", "R5", None),
        (6, 101, 7, dt.date(2026, 5, 20), D("200.00"), "SUCCESS", "R6", None),
    ], PAYMENTS)
    slabs = spark.createDataFrame(SLABS, LATE_FEE_CONFIG)
    out = {r.bill_id: r for r in S.service_bills(bills, cards, pays, slabs, AS_OF,
                                                  D("0.36")).collect()}
    status = {b: r._status for b, r in out.items()}
    assert status == {1: "PAID", 2: "OVERDUE", 3: "MIN_PAID", 4: "PARTIAL", 5: "GENERATED",
                      6: "MIN_PAID", 7: "OVERDUE", 8: "OVERDUE"}
    fees = {b: r._late_fee for b, r in out.items()}
    assert fees[2] == D("240.00") and fees[7] == D("60.00") and fees[8] == D("880.00")
    assert fees[1] == fees[3] == fees[6] == D("0.00")
    # 41 days past due on 1000.00 at 36%: 1000 * 0.36 * 41 / 365 = 40.438... -> 40.44
    assert out[2]._interest == D("40.44") and out[2].days_past_due == 41
    assert out[5]._interest == D("0.00")
    assert all(r._remaining >= 0 for r in out.values())


def slab_fees(spark, slabs, amounts):
    vals = spark.createDataFrame([(D(a),) for a in amounts], "x decimal(10,2)")
    return {str(r.x): r.fee for r in S.with_slab_fee(vals, F.col("x"), slabs, "fee").collect()}


def test_slab_boundaries(spark):
    slabs = spark.createDataFrame(SLABS, LATE_FEE_CONFIG)
    assert slab_fees(spark, slabs, ["0.00", "149.99", "150.00", "11999.99", "12000.00"]) == {
        "0.00": D("15"), "149.99": D("15"), "150.00": D("60"), "11999.99": D("410"), "12000.00": D("880")}


def test_any_number_of_slabs(spark):
    slabs = spark.createDataFrame([(k, D(10 * k), D(10 * k + 10), D(k)) for k in range(1500)], LATE_FEE_CONFIG)
    assert slab_fees(spark, slabs, ["5.00", "14995.00"]) == {"5.00": D(0), "14995.00": D(1499)}


def test_interest_is_rounded_once(spark):
    df = spark.createDataFrame([(D("270.20"), dt.date(2026, 4, 10)), (D("270.20"), dt.date(2026, 6, 9))],
                               "amount decimal(10,2), due date")
    days, value = S.interest(F.col("amount"), F.col("due"), AS_OF, D("0.1999"))
    assert [tuple(r) for r in df.select(days, value).collect()] == [(52, D("7.69")), (0, D("0.00"))]


def test_an_overpaid_bill_does_not_overflow(spark):
    bills = spark.createDataFrame([bill(1, "1000.00", "200.00", dt.date(2026, 4, 21))], BILLS)
    pays = spark.createDataFrame([(k, 101, 1, dt.date(2026, 4, 10), D("99999999.99"), "SUCCESS", None, None)
                                  for k in range(2)], PAYMENTS)
    row = S.apply_payments(bills, pays, AS_OF).first()
    assert (row.paid_amount, row.remaining_amount) == (D("199999999.98"), D("0.00"))


def test_charges_posted_on_two_days_equal_one_posting(spark, sf0001, tmp_path):
    def ledger(root, *days):
        for day in days:
            SV.service_bills(spark, sf0001, day, out_root=str(root))
        sums = spark.read.parquet(f"{root}/charges").groupBy("bill_id", "charge_type").agg(F.sum("amount").alias("s"))
        return {tuple(r) for r in sums.filter("s <> 0").collect()}
    twice = ledger(tmp_path / "a", "2025-03-10", "2025-03-11", "2025-03-11")
    assert twice and twice == ledger(tmp_path / "b", "2025-03-11")


def test_store_rejects_with_reasons(spark):
    cands = spark.createDataFrame([
        (1, dt.date(2026, 3, 15), dt.date(2026, 4, 15), dt.date(2026, 4, 15), dt.date(2026, 5, 5),
         None, None, None, D("0"), D("0"), D("0"), "GENERATED"),
        (2, dt.date(2026, 3, 15), dt.date(2026, 4, 15), dt.date(2026, 4, 15), dt.date(2026, 5, 5),
         D("150.00"), D("200.00"), D("150.00"), D("0"), D("0"), D("0"), "GENERATED"),
        (3, dt.date(2026, 3, 15), dt.date(2026, 4, 15), dt.date(2026, 4, 15), dt.date(2026, 5, 5),
         D("4000.00"), D("200.00"), D("4000.00"), D("0"), D("0"), D("0"), "GENERATED"),
    ], "card_id long, billing_start_date date, billing_end_date date, bill_date date, "
       "due_date date, total_amount decimal(10,2), minimum_due decimal(10,2), "
       "remaining_amount decimal(10,2), late_fee decimal(10,2), interest decimal(10,2), "
       "total_charges decimal(10,2), bill_status string")
    stored = spark.createDataFrame([], BILLS)
    got = {r.card_id: (r.outcome, r.bill_id, r.reasons)
           for r in decide_bills(cands, stored, 41).collect()}
    assert got == {1: ("rejected", None, ["total_does_not_fit"]),
                   2: ("rejected", None, ["total_below_minimum"]),
                   3: ("inserted", 42, [])}
