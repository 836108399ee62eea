import datetime as dt
import os
import shutil
from decimal import Decimal as D

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import rows_of_df
from cyclebill.operators.billing import cycle_transactions, card_totals
from cyclebill.plans import quality_jobs, servicing_jobs, stream_jobs
from cyclebill.schema import CARD_TXNS
from cyclebill.sources.tables import BillingTables
from cyclebill.streaming import jobs as SJ
from cyclebill.streaming import limits, suspicion


def split_feed(src: str, table: str, dst: str, parts: int, repeat_rows: int = 50) -> list[str]:
    """Write ``table`` as ``parts`` files in file order; each later file starts
    with a copy of rows from the previous one, so repeats cross batches."""
    t = pq.read_table(f"{src}/{table}.parquet")
    n = t.num_rows
    size = (n + parts - 1) // parts
    names = []
    for i in range(parts):
        lo = max(0, i * size - (repeat_rows if i else 0))
        chunk = t.slice(lo, min(n, (i + 1) * size) - lo)
        name = f"{table}-{i:03d}.parquet"
        pq.write_table(chunk, os.path.join(dst, name))
        names.append(name)
    return names


def staged(src, table, tmp_path, parts=5):
    all_dir = tmp_path / "all"
    feed = tmp_path / "feed"
    all_dir.mkdir()
    feed.mkdir()
    names = split_feed(src, table, str(all_dir), parts)
    return all_dir, feed, names


def test_admit_stream_survives_restart(spark, odd, tmp_path):
    all_dir, feed, names = staged(odd, "card_txns", tmp_path)
    cards = BillingTables(spark, odd).cards
    root = str(tmp_path / "out")
    for name in names[:2]:
        shutil.copy(all_dir / name, feed / name)
    SJ.stream_admit_transactions(spark, str(feed), cards, root, files_per_trigger=1)
    for name in names[2:]:
        shutil.copy(all_dir / name, feed / name)
    got = SJ.stream_admit_transactions(spark, str(feed), cards, root, files_per_trigger=1)
    # Running again with nothing new changes nothing.
    again = SJ.stream_admit_transactions(spark, str(feed), cards, root, files_per_trigger=2)
    batch = quality_jobs.admit_transactions(spark, odd, str(tmp_path / "batch"))
    accepted = {r.txn_id for r in batch.filter("accepted").collect()}
    rows = rows_of_df(got)
    assert len(rows) == len(accepted) == len({r[0] for r in rows})
    assert {r[0] for r in rows} == accepted
    assert rows_of_df(again) == rows


def test_cycle_totals_stream_equals_batch(spark, odd, tmp_path):
    all_dir, feed, names = staged(odd, "card_txns", tmp_path, parts=4)
    t = BillingTables(spark, odd)
    root = str(tmp_path / "out")
    shutil.copy(all_dir / names[0], feed / names[0])
    SJ.stream_cycle_totals(spark, str(feed), t.cards, root, "2025-01-01", "2026-06-30", 1)
    for name in names[1:]:
        shutil.copy(all_dir / name, feed / name)
    got = SJ.stream_cycle_totals(spark, str(feed), t.cards, root, "2025-01-01", "2026-06-30", 1)
    want = card_totals(cycle_transactions(t.cards, t.card_txns, "2025-01-01", "2026-06-30"))
    assert rows_of_df(got) == rows_of_df(
        want.select("card_id", "billing_start_date", "billing_end_date", "total_amount",
                    "txn_count"))


def test_payment_stream_equals_batch(spark, odd, tmp_path):
    all_dir, feed, names = staged(odd, "payments", tmp_path, parts=3)
    t = BillingTables(spark, odd)
    root = str(tmp_path / "out")
    shutil.copy(all_dir / names[0], feed / names[0])
    SJ.stream_payment_updates(spark, str(feed), t.bills, root, 1)
    for name in names[1:]:
        shutil.copy(all_dir / name, feed / name)
    got = SJ.stream_payment_updates(spark, str(feed), t.bills, root, 1)
    want = servicing_jobs.apply_payments(spark, odd, as_of="2100-01-01")
    assert rows_of_df(got) == rows_of_df(want)


def test_limit_alerts_do_not_depend_on_arrival(spark, odd, tmp_path):
    all_dir, feed, names = staged(odd, "card_txns", tmp_path, parts=4)
    cards, root = BillingTables(spark, odd).cards, str(tmp_path / "out")
    # The last file arrives first, so later batches bring transactions recorded before those reported.
    shutil.copy(all_dir / names[-1], feed / names[-1])
    first = rows_of_df(limits.stream_limit_alerts(spark, str(feed), cards, root, 1))
    for name in names[:-1]:
        shutil.copy(all_dir / name, feed / name)
    got = rows_of_df(limits.stream_limit_alerts(spark, str(feed), cards, root, 1))
    want = rows_of_df(stream_jobs.stream_limit_alerts(spark, odd, str(tmp_path / "whole")))
    assert got == want and got and first != got


def test_a_repeated_batch_changes_no_alert(spark, sf0001, tmp_path):
    t = BillingTables(spark, sf0001)
    watch = limits.LimitAlerts(spark, t.cards.withColumn("credit_limit", F.lit(500).cast("decimal(10,2)")), str(tmp_path))
    halves = [t.card_txns.filter(f"txn_id % 2 = {k}") for k in range(2)]
    for batch_id in (0, 1):
        watch.apply(halves[batch_id], batch_id)
    once = rows_of_df(watch.current())
    watch.apply(halves[1], 1)
    assert once and rows_of_df(watch.current()) == once


def transactions(spark, rows):
    return spark.createDataFrame([(k, card, day, D(amount), "purchase", None, None) for k, card, day, amount in rows], CARD_TXNS)


def test_transactions_unlike_the_card_are_flagged(spark, tmp_path):
    # Made up for the test: card 1 pays about 20.00 every other day, card 2 is blocked and card 3 unknown.
    cards = spark.createDataFrame([(1, " active"), (2, "BLOCKED")], "card_id long, card_status string")
    start = dt.date(2025, 1, 1)
    habit = [(k, 1, start + dt.timedelta(2 * k), f"{18 + k % 5}.00") for k in range(30)]
    day = start + dt.timedelta(61)
    new = [(100, 1, day, "21.00"), (101, 1, day, "900.00"), (102, 2, day, "5.00"), (103, 3, day, "5.00"), (104, 1, day, "-900.00")]
    burst = [(200 + k, 1, day + dt.timedelta(1), "20.00") for k in range(6)]
    watch = suspicion.SuspicionWatch(spark, cards, str(tmp_path))
    for batch_id, rows in enumerate([habit[:15], habit[10:], new, new + burst[:3], burst]):
        watch.apply(transactions(spark, rows), batch_id)
    want = {101: ["unusual_amount"], 102: ["card_not_active"], 103: ["unknown_card"], 204: ["many_in_a_day"], 205: ["many_in_a_day"]}
    assert {r.txn_id: r.reasons for r in watch.flagged.rows().collect()} == want
    watch.apply(transactions(spark, burst), 4)
    assert {r.txn_id: r.reasons for r in watch.flagged.rows().collect()} == want


def test_flags_do_not_depend_on_batch_borders(spark, sf0001, tmp_path):
    t = BillingTables(spark, sf0001)
    # In order of date, as a feed without late rows would bring them.
    txns = t.card_txns.dropDuplicates(["txn_id"]).filter("txn_date < '2025-07-01'")
    found = []
    for name, borders in (("one", ["2025-07-01"]), ("three", ["2025-02-11", "2025-05-03", "2025-07-01"])):
        watch, since = suspicion.SuspicionWatch(spark, t.cards, str(tmp_path / name)), "2000-01-01"
        for batch_id, until in enumerate(borders):
            watch.apply(txns.filter(f"txn_date >= '{since}' and txn_date < '{until}'"), batch_id)
            since = until
        found.append(rows_of_df(watch.flagged.rows()))
    assert found[0] and found[0] == found[1]
