from pyspark.sql import functions as F

from compare import rows_of_df
from cyclebill.operators.ids import assign_ids, number_within_groups
from cyclebill.plans import billing_day as BD
from cyclebill.schema import DATED_BILL_LINES


def test_ids_equal_row_number_whatever_the_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id"))
    a = assign_ids(df.repartition(13), ["k", "id"], "n", 100, partitions=5)
    b = assign_ids(df.coalesce(1), ["k", "id"], "n", 100, partitions=3)
    rows_a = {(r.k, r.id): r.n for r in a.collect()}
    rows_b = {(r.k, r.id): r.n for r in b.collect()}
    assert rows_a == rows_b
    expected = {key: 101 + i for i, key in enumerate(sorted(rows_a))}
    assert rows_a == expected


def test_store_rerun_adds_nothing_and_keeps_ids(spark, sf001, tmp_path):
    root = str(tmp_path)
    first = {(r.card_id, r.outcome): r.bill_id for r in BD.store_bills(spark, sf001, out_root=root).collect()}
    second = BD.store_bills(spark, sf001, out_root=root).collect()
    inserted = {k[0]: v for k, v in first.items() if k[1] == "inserted"}
    assert inserted
    for r in second:
        assert r.outcome in ("existing", "rejected")
        if r.card_id in inserted:
            assert r.outcome == "existing" and r.bill_id == inserted[r.card_id]
    store = BD.BillStore(spark, None, root)
    assert store.appended().count() == len(inserted)
    rejected = [r for r in second if r.outcome == "rejected"]
    assert all(r.bill_id is None and r.reasons for r in rejected)


def test_lines_sum_to_inserted_totals(spark, sf001, tmp_path):
    root = str(tmp_path)
    lines = BD.link_bill_lines(spark, sf001, out_root=root)
    store = BD.BillStore(spark, None, root).appended()
    sums = lines.groupBy("bill_id").agg(F.sum("amount").alias("s"))
    bad = store.join(sums, "bill_id", "left").filter(
        F.coalesce(F.col("s"), F.lit(0)) != F.col("total_amount"))
    assert bad.count() == 0
    assert lines.groupBy("bill_id", "txn_id").count().filter("count > 1").count() == 0
    again = BD.link_bill_lines(spark, sf001, out_root=root)
    assert again.count() == lines.count()


def test_catch_up_does_not_depend_on_split(spark, sf0001, tmp_path):
    daily = BD.catch_up_billing_days(spark, sf0001, "2025-05-01", "2025-05-10", 1,
                                     str(tmp_path / "a"))
    whole = BD.catch_up_billing_days(spark, sf0001, "2025-05-01", "2025-05-10", 10,
                                     str(tmp_path / "b"))
    assert rows_of_df(daily) == rows_of_df(whole)
    ids = [r.bill_id for r in daily.orderBy("bill_date", "card_id").collect()]
    assert ids == sorted(ids) and len(set(ids)) == len(ids)


def test_billing_day_rerun_and_empty_day(spark, sf0001, tmp_path):
    root = str(tmp_path)
    first = {r.output: r.row_count for r in BD.run_billing_day(spark, sf0001, out_root=root).collect()}
    again = {r.output: r.row_count for r in BD.run_billing_day(spark, sf0001, out_root=root).collect()}
    assert first == again and set(first) == set(BD.OUTPUTS)
    lines = spark.read.schema(DATED_BILL_LINES).parquet(f"{root}/bill_lines")
    assert lines.count() == first["bill_lines"]
    days = {r[0] for r in spark.read.parquet(f"{sf0001}/cards.parquet")
            .select("billing_day").distinct().collect()}
    free = [d for d in range(1, 29) if d not in days]
    if free:
        empty = BD.run_billing_day(spark, sf0001, f"2025-06-{free[0]:02d}",
                                   out_root=str(tmp_path / "e"))
        counts = {r.output: r.row_count for r in empty.collect()}
        assert counts == {k: 0 for k in BD.OUTPUTS}
        assert not (tmp_path / "e" / "snapshot").exists()


def test_grouped_ids_restart_per_group(spark):
    # One group holds a third of the rows, as a hot card would.
    df = spark.range(0, 6000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 97 + 2).alias("g"),
        (F.col("id") * 7919 % 6007).alias("k"))
    got = number_within_groups(df.repartition(11), "g", "k", "n", bucket_width=64)
    rows = {(r.g, r.k): r.n for r in got.collect()}
    expected = {}
    by_group = {}
    for g, k in sorted(rows):
        by_group[g] = by_group.get(g, 0) + 1
        expected[(g, k)] = by_group[g]
    assert rows == expected
