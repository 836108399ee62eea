import pytest

from cyclebill.operators import quality as Q
from cyclebill.plans.quality_jobs import load_billing_tables
from cyclebill.sources.tables import load_rows


def test_alternate_keys_are_refused_within_the_batch_and_against_stored_rows(spark):
    # Made up for the test: three addresses, two of them in use already or twice.
    columns = ["customer_id", "full_name", "email"]
    stored = load_rows(spark, "customers", [(1, "Ana Roth", "ana@example.com")], columns)
    new = load_rows(spark, "customers", [(2, "Ana Roth", "ANA@example.com "), (3, "Bo Lind", "bo@example.com"),
                                         (4, "Bo Lind", "Bo@example.com"), (5, None, "cy@example.com"),
                                         (6, "Cy Marsh", "cy@example.com")], columns)
    reasons = {r.customer_id: r.reasons for r in Q.insert_reasons(new, stored, "customers").collect()}
    assert reasons == {2: ["unique:email"], 3: [], 4: ["unique:email"], 5: ["not_null:full_name"], 6: []}
    lines = spark.createDataFrame([(1, 7, 70), (2, 7, 70), (3, 7, 71)], "bill_txn_id long, bill_id long, txn_id long")
    _, refused = Q.validated_insert(lines, None, "bill_transactions")
    assert [(r.bill_txn_id, r.reasons) for r in refused.collect()] == [(2, ["unique:bill_txn"])]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_loaded_tables_keep_every_rule_and_a_rerun_adds_nothing(spark, folder, request, tmp_path):
    data_dir = request.getfixturevalue(folder)
    first = {(r.table_name, r.row_key): r.reasons for r in load_billing_tables(spark, data_dir, out_root=str(tmp_path)).collect()}
    names = ["customers", "cards", "card_txns", "bills", "payments"]
    tables = {n: spark.read.parquet(f"{tmp_path}/{n}") for n in names}
    assert Q.integrity_audit(tables).isEmpty()
    sizes = {n: t.count() for n, t in tables.items()}
    assert sizes == {n: sum(t == n and not why for (t, _), why in first.items()) for n in names}
    again = {(r.table_name, r.row_key): r.reasons for r in load_billing_tables(spark, data_dir, out_root=str(tmp_path)).collect()}
    assert again == first
    assert sizes == {n: spark.read.parquet(f"{tmp_path}/{n}").count() for n in names}
