"""Late transactions, resumed billing days, daily interest and surpluses, compared with plain Python."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from cyclebill.operators.billing import month_before
from cyclebill.plans import billing_day, catch_up_jobs, quality_jobs, servicing_jobs, settlement_jobs
from cyclebill.sources import dated
from cyclebill.sources.tables import BillingTables

DAY = dt.timedelta(days=1)
CENT = Decimal("0.01")


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_missed_transactions_match_a_walk_over_the_run_dates(spark, folder, tmp_path):
    t = BillingTables(spark, folder)
    first, last = dt.date(2025, 1, 1), dt.date(2026, 6, 30)
    cards = {r.card_id: r.billing_day for r in t.cards.collect()}
    runs = [first + k * DAY for k in range((last - first).days + 1)]
    by_day = {d: [r for r in runs if r.day == d] for d in range(1, 32)}
    want = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for r in {x.txn_id: x for x in t.card_txns.collect()}.values():
        if r.card_id not in cards or r.amount is None or r.amount <= 0:
            continue
        recorded, closes = r.created_ts.date(), by_day.get(cards[r.card_id], [])
        if any(month_before(c) <= r.txn_date <= c and c >= recorded for c in closes):
            continue
        later = [c for c in closes if c >= max(r.txn_date, recorded)]
        if later:
            row = want[r.card_id, later[0]]
            row[0] += 1
            row[1] += r.amount
            row[2] += r.amount * Decimal("0.02") if r.txn_type == "cash_withdrawal" else 0
    want = {k: (n, total, fees.quantize(CENT, ROUND_HALF_UP)) for k, (n, total, fees) in want.items()}
    for _ in range(2):  # a rerun adds nothing
        rows = catch_up_jobs.bill_missed_transactions(spark, folder, out_root=str(tmp_path)).collect()
        assert want and {(r.card_id, r.bill_date): (r.txn_count, r.total_amount, r.total_charges) for r in rows} == want
    lines = spark.read.parquet(f"{tmp_path}/missed_lines")
    assert lines.count() == lines.select("txn_id").distinct().count() == sum(n for n, *_ in want.values())


def test_stored_bills_do_not_depend_on_stops(spark, sf0001, tmp_path):
    span = "2025-02-10", "2025-02-24"
    state = lambda name, stop: sorted(map(tuple, catch_up_jobs.bill_store_state(spark, sf0001, *span, stop, str(tmp_path / name)).collect()))
    whole = state("whole", span[1])
    given = BillingTables(spark, sf0001).bills
    most = given.agg(F.max("bill_id")).first()[0]
    added = [r for r in whole if r[0] > most]
    assert len(whole) == given.count() + len(added) and [r[0] for r in added] == list(range(most + 1, most + 1 + len(added)))
    assert [(r[4], r[1]) for r in added] == sorted((r[4], r[1]) for r in added)
    assert state("stopped", "2025-02-13") == whole and state("stopped", "2025-02-20") == whole
    daily = {r.bill_id for r in billing_day.catch_up_billing_days(spark, sf0001, *span, 15, str(tmp_path / "daily")).collect()}
    assert daily == {r[0] for r in added}


def test_a_day_stopped_while_storing_is_completed_with_the_same_ids(spark, sf0001, tmp_path, monkeypatch):
    span = "2025-02-10", "2025-02-16"
    whole = sorted(map(tuple, catch_up_jobs.bill_store_state(spark, sf0001, *span, span[1], str(tmp_path / "a")).collect()))
    append = billing_day.BillStore.append

    def stops(store, rows):
        append(store, rows.orderBy(F.desc("bill_id")).limit(1))
        raise RuntimeError("stopped")

    monkeypatch.setattr(billing_day.BillStore, "append", stops)
    with pytest.raises(RuntimeError):
        catch_up_jobs.bill_store_state(spark, sf0001, *span, span[1], str(tmp_path / "b"))
    monkeypatch.setattr(billing_day.BillStore, "append", append)
    assert sorted(map(tuple, catch_up_jobs.bill_store_state(spark, sf0001, *span, span[1], str(tmp_path / "b")).collect())) == whole


def test_daily_interest_matches_a_walk_over_the_days(spark, folder, tmp_path):
    t = BillingTables(spark, folder)
    paid = defaultdict(list)
    for p in t.payments.collect():
        if (p.payment_status or "").strip().upper() == "SUCCESS" and p.amount > 0:
            paid[p.bill_id].append((p.payment_date, p.amount))
    totals = {}
    for as_of in ("2025-02-10", "2025-03-10", "2025-03-10"):
        want, end = {}, dt.date.fromisoformat(as_of)
        for b in t.bills.collect():
            balances, day = [], b.due_date + DAY
            while day <= end:
                balances.append(max(b.total_amount - sum(a for d, a in paid[b.bill_id] if d <= day), Decimal(0)))
                day += DAY
            value = (sum(balances, Decimal(0)) * 36 / 36500).quantize(CENT, ROUND_HALF_UP)
            want[b.bill_id] = (sum(x > 0 for x in balances), value)
        rows = servicing_jobs.accrue_daily_interest(spark, folder, as_of, annual_rate="0.36", out_root=str(tmp_path)).collect()
        assert {r.bill_id: (r.days_charged, r.interest) for r in rows} == want
        totals = {k: v for k, (_, v) in want.items() if v}
    ledger = spark.read.parquet(f"{tmp_path}/charges").groupBy("bill_id").agg(F.sum("amount").alias("amount")).collect()
    assert {r.bill_id: r.amount for r in ledger if r.amount} == totals


def test_surpluses_settle_the_oldest_open_bills(spark, folder, tmp_path):
    bills = {b.bill_id: b for b in BillingTables(spark, folder).bills.collect()}
    payments = settlement_jobs.process_payments(spark, folder).join(
        BillingTables(spark, folder).payments.select("payment_id", "payment_date"), "payment_id").collect()
    still_open = {k: b.total_amount for k, b in bills.items()}
    for p in payments:
        if p.bill_id in still_open:
            still_open[p.bill_id] = max(still_open[p.bill_id] - p.applied_amount, Decimal(0))
    want = {}
    for p in sorted((p for p in payments if p.surplus_amount > 0), key=lambda p: (p.payment_date, p.payment_id)):
        card, left, settled = bills[p.bill_id].card_id, p.surplus_amount, []
        for k in sorted((k for k, b in bills.items() if b.card_id == card and still_open[k] > 0), key=lambda k: (bills[k].bill_date, k)):
            part = min(left, still_open[k])
            if part:
                settled.append((k, part))
                still_open[k] -= part
                left -= part
        want[p.payment_id] = (card, p.surplus_amount, [k for k, _ in settled], [a for _, a in settled], left)
    for _ in range(2):
        rows = settlement_jobs.allocate_surplus_payments(spark, folder, out_root=str(tmp_path)).collect()
        assert want and {r[0]: tuple(r)[1:] for r in rows} == want
    stored = spark.read.parquet(f"{tmp_path}/bills")
    assert {r.bill_id: r.remaining_amount for r in stored.collect()} == still_open


def test_a_rerun_without_rows_replaces_old_results(spark, sf0001, tmp_path):
    root, day = str(tmp_path / "dated"), dt.date(2025, 6, 15)
    rows = spark.createDataFrame([(1,), (2,)], "id long")
    for df, other in ((rows, rows), (rows.limit(0), rows)):
        dated.write_dated(df, root, day)
        dated.write_dated(other, root, day + DAY)
        assert dated.read_dated(spark, root, rows.schema, day).count() == df.count()
        assert dated.read_dated(spark, root, rows.schema, day + DAY).count() == 2
    # The same tables, then without transactions.
    source = tmp_path / "source"
    for name in ("customers", "cards", "card_txns", "bills", "payments", "late_fee_config"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        (table.limit(0) if name != "cards" else table).write.parquet(str(source / f"{name}.parquet"))
    for data, some in ((sf0001, True), (str(source), False)):
        counts = {r.entity: r.row_count for r in billing_day.extract_snapshot(spark, data, out_root=str(tmp_path / "snap")).collect()}
        assert counts["cards"] > 0 and (counts["transactions"] > 0) == some
        store = billing_day.store_bills(spark, data, out_root=str(tmp_path / "store"))
        assert (store.count() > 0) == some
