"""The rollforward against a plain-Python walk over the same rows."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from cyclebill.plans import servicing_jobs as SV
from cyclebill.sources.tables import BillingTables


def brute_force(t, as_of, rate):
    cards = {r.card_id: r.grace_days for r in t.cards.collect()}
    slabs = [(r.min_amount, r.max_amount, r.fee) for r in t.late_fee_config.collect()]
    pays = defaultdict(list)
    for p in t.payments.collect():
        if (p.payment_status or "").strip().upper() == "SUCCESS" and p.amount is not None \
                and p.amount > 0:
            pays[p.bill_id].append((p.payment_date, p.amount))
    kept, by_card = {}, defaultdict(dict)
    for b in sorted(t.bills.collect(), key=lambda b: b.bill_id):
        if b.bill_date <= as_of:
            first = by_card[b.card_id].setdefault((b.billing_start_date, b.billing_end_date), b)
            kept[b.bill_id] = first.bill_id
    by_bill = defaultdict(list)
    for bill_id, rows in pays.items():
        if bill_id in kept:
            by_bill[kept[bill_id]] += [r for r in rows if r[0] <= as_of]
    out = {}
    for card, cycles in by_card.items():
        bills = sorted(cycles.values(), key=lambda b: (b.bill_date, b.bill_id))
        received = [r for b in bills for r in by_bill[b.bill_id]]
        balance, before = Decimal("0"), dt.date.min
        for i, b in enumerate(bills):
            service = bills[i + 1].bill_date if i + 1 < len(bills) else as_of
            grace = cards.get(card)
            deadline = b.due_date + dt.timedelta(days=grace if grace is not None else 2)
            paid = sum((a for d, a in by_bill[b.bill_id] if d <= service), Decimal("0"))
            by_dl = sum((a for d, a in by_bill[b.bill_id] if d <= deadline), Decimal("0"))
            fee = Decimal("0")
            if service > deadline and by_dl < min(b.minimum_due, b.total_amount):
                unpaid = max(b.total_amount - by_dl, Decimal("0"))
                fee = next((f for lo, hi, f in slabs if unpaid >= lo and (hi is None or unpaid < hi)), fee)
            rem = max(b.total_amount - paid, Decimal("0"))
            days = max((service - b.due_date).days, 0)
            interest = (rem * rate * days / Decimal(365)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            arrived = sum((a for d, a in received if before < d <= service), Decimal("0"))
            opening, before = balance, service
            balance = opening + b.total_amount + fee + interest - arrived
            out[b.bill_id] = (opening, arrived, fee, interest, balance)
        # Nothing paid by the as-of date is lost, whenever it arrived.
        assert sum(out[b.bill_id][1] for b in bills) == sum((a for _, a in received), Decimal("0"))
    return out


def test_rollforward_matches_walk(spark, sf0001):
    t = BillingTables(spark, sf0001)
    got = {r.bill_id: (r.opening_balance, r.payments, r.late_fee, r.interest, r.closing_balance)
           for r in SV.monthly_servicing_rollforward(spark, sf0001).collect()}
    want = brute_force(t, dt.date(2025, 3, 10), Decimal("0.36"))
    assert got == want
