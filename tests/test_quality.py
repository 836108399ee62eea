import datetime as dt
from decimal import Decimal

import pytest

from cyclebill.operators import quality as Q
from cyclebill.plans import quality_jobs as QJ
from cyclebill.schema import BILLS
from cyclebill.sources.tables import load_rows, lookup_by_key

D = Decimal


@pytest.fixture(scope="module")
def seed(spark):
    # Made up for the test: two customers, two cards, two transactions.
    customers = load_rows(spark, "customers", [(61, "Ida Voss", "ida@example.com"),
                                                (62, "Raj Oduya", "raj@example.com")],
                          ["customer_id", "full_name", "email"])
    cards = load_rows(spark, "cards", [(3401, 61, 7, 13), (3402, 62, 19, 24)],
                      ["card_id", "customer_id", "billing_day", "due_days"])
    txns = load_rows(spark, "card_txns",
                     [(55001, 3401, dt.date(2025, 11, 8), D("84.30"), "fuel"),
                      (55002, 3402, dt.date(2025, 11, 21), D("412.75"), "travel")],
                     ["txn_id", "card_id", "txn_date", "amount", "txn_type"])
    return customers, cards, txns


def test_defaults_fill_omitted_card_columns(seed):
    _, cards, _ = seed
    rows = cards.collect()
    assert all(r.grace_days == 2 and r.card_status == "ACTIVE" for r in rows)
    assert lookup_by_key(cards, "card_id", 3402).first().billing_day == 19


def test_bad_inserts_are_rejected(spark, seed):
    customers, cards, txns = seed
    new = load_rows(spark, "card_txns",
                    [(56001, 3999, dt.date(2025, 11, 9), D("61.20"), "utilities"),
                     (56002, 3401, dt.date(2025, 11, 12), D("-12.50"), "grocery"),
                     (55001, 3401, dt.date(2025, 11, 8), D("7.10"), "food"),
                     (56003, 3401, dt.date(2025, 11, 14), D("8.95"), "food")],
                    ["txn_id", "card_id", "txn_date", "amount", "txn_type"])
    ok, bad = Q.validated_insert(new, txns, "card_txns", {"cards": cards})
    reasons = {r.txn_id: r.reasons for r in bad.collect()}
    assert reasons == {56001: ["fk:card_id"], 56002: ["amount_positive"],
                       55001: ["primary_key:stored"]}
    assert [r.txn_id for r in ok.collect()] == [56003]
    with pytest.raises(ValueError):
        Q.validated_insert(new, txns, "card_txns", {"cards": cards}, on_error="fail")


def test_bill_without_required_columns(spark, seed):
    _, cards, _ = seed
    bill = load_rows(spark, "bills", [(88, 3401)], ["bill_id", "card_id"])
    _, bad = Q.validated_insert(bill, None, "bills", {"cards": cards})
    got = bad.first().reasons
    assert sorted(r for r in got if r.startswith("not_null:")) == sorted(
        f"not_null:{c}" for c in ["billing_start_date", "billing_end_date", "bill_date",
                                  "due_date", "total_amount", "minimum_due", "bill_status"])


def test_each_rule_catches_one_bad_row(spark):
    good = (10, 101, dt.date(2026, 3, 1), dt.date(2026, 4, 1), dt.date(2026, 4, 1),
            dt.date(2026, 4, 21), D("300.00"), D("200.00"), D("300.00"), D("0.00"), D("0.00"),
            D("0.00"), "GENERATED", None)
    rows = [good,
            good[:0] + (11,) + good[1:8] + (D("-1.00"),) + good[9:],
            good[:0] + (12,) + good[1:12] + ("Generated ",) + good[13:],
            good[:0] + (13,) + good[1:12] + ("UNKNOWN",) + good[13:],
            good[:0] + (14,) + good[1:3] + (dt.date(2026, 3, 1),) + good[4:],
            good[:0] + (15,) + good[1:6] + (D("150.00"),) + good[7:]]
    bills = spark.createDataFrame(rows, BILLS)
    got = {(r.rule, r.row_key) for r in Q.check_rules(bills, "bills").collect()}
    assert got == {("remaining_nonnegative", "11"), ("status_known", "13"),
                   ("start_before_end", "14"), ("total_covers_minimum", "15")}


def test_conform_to_schema_nulls_what_does_not_fit(spark):
    df = spark.createDataFrame([(1, D("123456789.99"))], "bill_id long, total_amount decimal(20,2)")
    out = Q.conform_to_schema(df, BILLS).first()
    assert out.total_amount is None and out.bill_status is None


def test_admission_rerun_writes_nothing(spark, sf0001, tmp_path):
    from cyclebill.plans import quality_jobs as QJ
    root = str(tmp_path)
    first = QJ.admit_transactions(spark, sf0001, root).count()
    again = QJ.admit_transactions(spark, sf0001, root).count()
    admitted = QJ.admitted_transactions(spark, root)
    quarantined = QJ.quarantined_transactions(spark, root)
    assert first == again == admitted.count() + quarantined.count()
    assert admitted.select("txn_id").distinct().count() == admitted.count()
    assert quarantined.filter("size(reasons) = 0").count() == 0
    assert admitted.filter("amount <= 0 or amount is null").count() == 0


def test_load_rows_fills_bill_defaults(spark):
    bill = load_rows(spark, "bills",
                     [(7, 101, dt.date(2026, 3, 1), dt.date(2026, 4, 1), dt.date(2026, 4, 1),
                       dt.date(2026, 4, 21), D("300.00"), D("200.00"), "GENERATED")],
                     ["bill_id", "card_id", "billing_start_date", "billing_end_date",
                      "bill_date", "due_date", "total_amount", "minimum_due", "bill_status"]).first()
    assert bill.late_fee == bill.interest == bill.total_charges == D("0.00")
    assert bill.remaining_amount is None and bill.created_ts is not None


def test_command_line_writes_a_job_result(spark, sf0001, tmp_path):
    from cyclebill.__main__ import main
    out = str(tmp_path / "bills")
    main(["generate_bills", sf0001, "--run-date", "2025-06-15", "--out", out])
    assert spark.read.parquet(out).columns[0] == "card_id"


def test_repeated_bill_line_pairs(spark):
    lines = spark.createDataFrame([(1, 10, 100, D("1.00")), (2, 10, 100, D("1.00")),
                                   (3, 10, 101, D("2.00"))],
                                  "bill_txn_id long, bill_id long, txn_id long, amount decimal(10,2)")
    got = {(r.rule, r.row_key) for r in Q.check_bill_line_pairs(lines).collect()}
    assert got == {("unique:bill_txn", "1"), ("unique:bill_txn", "2")}


def test_audit_covers_bill_lines(spark, seed):
    _, cards, txns = seed
    bills = load_rows(spark, "bills",
                      [(1, 3401, dt.date(2026, 3, 1), dt.date(2026, 4, 1), dt.date(2026, 4, 1),
                        dt.date(2026, 4, 21), D("2500.00"), D("200.00"), "GENERATED")],
                      ["bill_id", "card_id", "billing_start_date", "billing_end_date",
                       "bill_date", "due_date", "total_amount", "minimum_due", "bill_status"])
    lines = spark.createDataFrame([(1, 1, 55001, D("2500.00")), (2, 1, 55001, D("2500.00")),
                                   (3, 9, 55001, D("1.00")), (4, 1, 5555, D("1.00"))],
                                  "bill_txn_id long, bill_id long, txn_id long, amount decimal(10,2)")
    got = {(r.table_name, r.rule, r.row_key) for r in Q.integrity_audit(
        {"cards": cards, "card_txns": txns, "bills": bills, "bill_transactions": lines}).collect()}
    assert ("bill_transactions", "unique:bill_txn", "1") in got
    assert ("bill_transactions", "fk:bill_id", "3") in got
    assert ("bill_transactions", "fk:txn_id", "4") in got
    assert not any(t == "bills" for t, _, _ in got)


def test_a_rerun_admits_what_was_quarantined_for_an_unknown_card(spark, tmp_path):
    # Made up for the test: card 3402 arrives after its transaction.
    cards = [(3401, 61, 7, 13), (3402, 62, 19, 24)]
    names = ["card_id", "customer_id", "billing_day", "due_days"]
    load_rows(spark, "cards", cards[:1], names).write.parquet(f"{tmp_path}/cards.parquet")
    load_rows(spark, "card_txns", [(k, c, dt.date(2025, 11, 8), D(a), "fuel") for k, c, a in
                                   [(1, 3401, "5.00"), (2, 3402, "6.00"), (3, 3401, "-1.00")]],
              ["txn_id", "card_id", "txn_date", "amount", "txn_type"]).write.parquet(f"{tmp_path}/card_txns.parquet")
    out = f"{tmp_path}/out"
    run = lambda: {r.txn_id: r.accepted for r in QJ.admit_transactions(spark, str(tmp_path), out).collect()}
    assert run() == {1: True, 2: False, 3: False}
    load_rows(spark, "cards", cards, names).write.mode("overwrite").parquet(f"{tmp_path}/cards.parquet")
    assert run() == {1: True, 2: True, 3: False}
    assert run() == {1: True, 2: True, 3: False}
    assert QJ.admitted_transactions(spark, out).count() == 2 and QJ.quarantined_transactions(spark, out).count() == 1


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_audit_finds_what_the_single_checks_find(spark, folder, request):
    data = request.getfixturevalue(folder)
    single = [getattr(QJ, f"check_{n}")(spark, data).select(*Q.VIOLATION_COLUMNS)
              for n in ("not_null", "primary_key", "unique", "foreign_keys", "rules")]
    expected = {tuple(r) for df in single for r in df.collect()}
    got = [tuple(r) for r in QJ.integrity_audit(spark, data).collect()]
    assert expected and len(got) == len(set(got)) and set(got) == expected
