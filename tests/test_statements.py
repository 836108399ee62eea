import base64
import datetime as dt
import json
import os
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import functions as F
from cyclebill.operators import statements as ST
from cyclebill.plans import statement_jobs as SJ
from cyclebill.schema import BILLS, CARD_TXNS, CARDS, CUSTOMERS
from pdf_reader import check_structure, page_texts

D = Decimal


def _bills(spark, n_lines_by_bill):
    bills, txns = [], []
    tid = 1
    for bill_id, n in n_lines_by_bill.items():
        card = 100 + bill_id
        bills.append((bill_id, card, dt.date(2026, 3, 1), dt.date(2026, 4, 1), dt.date(2026, 4, 1),
                      dt.date(2026, 4, 21), D("10.00"), D("200.00"), D("10.00"), D("0.00"),
                      D("0.00"), D("0.00"), "GENERATED", None))
        for i in range(n):
            txns.append((tid, card, dt.date(2026, 3, 2), D("1.50"), "food" if i % 2 else None,
                         None, None))
            tid += 1
    cards = [(100 + b, 100 + b, 1, 20, 2, None, "ACTIVE", None) for b in n_lines_by_bill]
    # Made-up holder names with characters that need escaping in PDF, JSON and HTML.
    customers = [(100 + b, f"Ann (\"O'Neil\") <b> & \\ {b} Zoë €", None if b == 3 else f"a{b}@example.com", None)
                 for b in n_lines_by_bill]
    return (spark.createDataFrame(bills, BILLS), spark.createDataFrame(cards, CARDS),
            spark.createDataFrame(customers, CUSTOMERS), spark.createDataFrame(txns, CARD_TXNS))


def test_pages_and_text(spark, tmp_path):
    counts = {1: 0, 2: 28, 3: 29, 4: 73, 5: 74}
    bills, cards, customers, txns = _bills(spark, counts)
    out = SJ.render_bills(spark, bills, cards, customers, txns, str(tmp_path))
    rows = {r.bill_id: r for r in out.collect()}
    assert {b: rows[b].pages for b in counts} == {1: 1, 2: 1, 3: 2, 4: 2, 5: 3}
    for b, n in counts.items():
        pdf = bytes(rows[b].content)
        assert check_structure(pdf) == rows[b].pages
        texts = [t for page in page_texts(pdf) for t in page]
        assert texts[0] == "CREDIT CARD STATEMENT"
        assert texts[1] == "CUSTOMER DETAILS" and texts[2].startswith("Name: Ann (\"O'Neil\") <b> & \\")
        assert texts[2].endswith("Zoë €")
        assert "CARD DETAILS" in texts and "BILL SUMMARY" in texts
        i = texts.index("TRANSACTIONS")
        assert len(texts) - i - 1 == n
        assert texts[-1].endswith("| 1.50") if n else texts[-1] == "TRANSACTIONS"
        assert os.path.exists(tmp_path / "pdfs" / rows[b].file_name)
    again = {r.bill_id: bytes(r.content)
             for r in SJ.render_bills(spark, bills, cards, customers, txns, str(tmp_path)).collect()}
    assert again == {b: bytes(r.content) for b, r in rows.items()}
    assert len(os.listdir(tmp_path / "pdfs")) == len(counts)


def test_render_sf0001(spark, sf0001, tmp_path):
    out = SJ.render_statements(spark, sf0001, str(tmp_path))
    rows = out.collect()
    header = SJ.statement_header(spark, sf0001).count()
    assert len(rows) == header
    for r in rows:
        assert check_structure(bytes(r.content)) == r.pages


def test_statement_pages_match_layout(spark, sf0001):
    pages = SJ.statement_pages(spark, sf0001).collect()
    layout = SJ.statement_layout(spark, sf0001).collect()
    headers = SJ.statement_header(spark, sf0001).count()
    per_bill = {}
    for p in pages:
        per_bill.setdefault(p.bill_id, set()).add(p.page_no)
        assert [e.seq for e in p.elements] == sorted(e.seq for e in p.elements)
        assert 1 <= p.page_no <= p.pages
    assert len(per_bill) == headers
    for bill, nums in per_bill.items():
        assert nums == set(range(1, len(nums) + 1))
    lines_per_page = {}
    for r in layout:
        lines_per_page[(r.bill_id, r.page_no)] = lines_per_page.get((r.bill_id, r.page_no), 0) + 1
    for p in pages:
        texts = [e.text for e in p.elements]
        header = 17 if p.page_no == 1 else 0
        assert len(texts) == header + lines_per_page.get((p.bill_id, p.page_no), 0)


def test_lines_of_periods_of_any_length(spark):
    day = dt.date(2025, 1, 1)
    days = [day + dt.timedelta(days=k) for k in range(0, 150, 3)]
    txns = spark.createDataFrame([(k, 1, d, "POS", D("1.00")) for k, d in enumerate(days)],
                                 "txn_id long, card_id long, txn_date date, txn_type string, amount decimal(10,2)")
    periods = {1: (1, 1), 2: (20, 50), 3: (31, 58), 4: (5, 140), 5: (60, 59)}
    bills = spark.createDataFrame([(b, 1, day + dt.timedelta(days=s), day + dt.timedelta(days=e)) for b, (s, e) in periods.items()]
                                  + [(6, 1, None, None)],
                                  "bill_id long, card_id long, billing_start_date date, billing_end_date date")
    got = sorted((r.bill_id, r.txn_id) for r in ST.bill_lines(bills, txns).collect())
    assert got == [(b, k) for b, (s, e) in periods.items() for k in range(50) if s <= 3 * k <= e]


def test_pages_read_the_transactions_once(spark, sf0001):
    """Numbering lines and counting pages read the stored lines, not the transactions again."""
    files = SJ.statement_pages(spark, sf0001).inputFiles()
    assert any("/statement_lines/" in f for f in files) and not any("card_txns" in f for f in files)


def test_many_tasks_write_small_statements(spark, tmp_path):
    """Statements hold little text, but writing their files is work for every core."""
    bills, cards, customers, txns = _bills(spark, {b: 1 for b in range(1, 65)})
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    for name, limit in (("small", before), ("large", "-1")):  # large tables are not broadcast
        spark.conf.set(threshold, limit)
        try:
            SJ.render_bills(spark, bills, cards, customers, txns, str(tmp_path / name))
        finally:
            spark.conf.set(threshold, before)
        written = spark.read.parquet(str(tmp_path / name / "manifest"))
        assert written.count() == 64
        assert written.select(F.input_file_name()).distinct().count() > 4


def test_whole_tables_never_pass_through_the_driver(spark, sf0001):
    for job in (SJ.statement_header, SJ.mailing_list, SJ.statement_lines):
        df = job(spark, sf0001)
        df.collect()
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()
