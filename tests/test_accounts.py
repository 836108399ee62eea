import datetime as dt
from decimal import Decimal as D

from compare import rows_of_df
from cyclebill.operators import accounts as A
from cyclebill.plans import account_jobs as J
from cyclebill.sources.tables import BillingTables


def test_ledger_of_a_busy_card_is_summed_in_slices(spark, monkeypatch):
    monkeypatch.setattr(A, "BILL_RANGE", 3)
    day = dt.date(2025, 1, 1)
    rows = [(1, day + dt.timedelta(k % 4), A.ENTRY_TYPES[k % 3], k % 11, k, D(k)) for k in range(200)]
    entries = spark.createDataFrame(rows, "card_id long, entry_date date, entry_type string, bill_id long, payment_id long, amount decimal(10,2)")
    got = sorted(A.card_ledger(entries.repartition(7)).collect(), key=lambda r: r.entry_no)
    balance = 0
    want = sorted(rows, key=lambda r: (r[1], A.ENTRY_TYPES.index(r[2]), r[3], r[4]))
    for number, (found, row) in enumerate(zip(got, want, strict=True), 1):
        balance += row[5]
        assert (found.entry_no, found.payment_id, found.balance) == (number, row[4], balance)


def test_a_later_payment_changes_no_earlier_day(spark, sf0001):
    t, first, last = BillingTables(spark, sf0001), dt.date(2024, 11, 1), dt.date(2025, 2, 1)
    cut = dt.date(2024, 12, 20)
    whole = A.receivables_trend(t.bills, t.cards, t.payments, first, last).filter(f"day <= '{cut}'")
    known = A.receivables_trend(t.bills, t.cards, t.payments.filter(f"payment_date <= '{cut}'"), first, cut)
    assert rows_of_df(whole) == rows_of_df(known)


def test_trend_without_bills_has_every_day(spark, sf0001):
    t, day = BillingTables(spark, sf0001), dt.date(2024, 11, 1)
    rows = A.receivables_trend(t.bills.limit(0), t.cards, t.payments, day, day + dt.timedelta(2)).collect()
    assert [tuple(r)[1:] for r in rows] == [(0, D("0.00"), 0, D("0.00"))] * 3


def test_notices_are_written_once_a_date(spark, odd, tmp_path):
    root = str(tmp_path)
    first = rows_of_df(J.build_overdue_notices(spark, odd, out_root=root))
    assert first and rows_of_df(J.build_overdue_notices(spark, odd, out_root=root)) == first
    J.build_overdue_notices(spark, odd, as_of="2025-04-10", out_root=root)
    t = BillingTables(spark, odd)
    mailed = {b for r in first for b in r[2]}
    unmailed = {r.bill_id for r in spark.read.parquet(f"{root}/unmailed").filter("as_of = '2025-03-10'").collect()}
    overdue = {r.bill_id for r in J.S.overdue_bills(J.S.payment_positions(t.bills, t.cards, t.payments, dt.date(2025, 3, 10)),
                                                    dt.date(2025, 3, 10)).filter("paid_amount < total_amount").collect()}
    assert not mailed & unmailed and mailed | unmailed == overdue
