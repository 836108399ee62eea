"""Statement content: header, items, line layout, line text and labelled fields.

A statement is one A4 page of header fields followed by the bill's
transaction lines in ``txn_id`` order, 28 lines on page one and 45 on each
later page.  Everything here is plain DataFrame work; only the final byte
serialisation (``operators.pdf``) runs in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, LongType, StringType, StructField, StructType

from cyclebill.functions.text import digits, money_text, or_na, statement_file_name
from cyclebill.operators.billing import counted_transactions
from cyclebill.operators.ids import number_within_groups
from cyclebill.session import stored

FIRST_PAGE_LINES = 28
LATER_PAGE_LINES = 45
FIRST_LINE_Y = 490
LATER_PAGE_TOP_Y = 750
LINE_STEP = 15

ITEM = StructType([StructField("txn_id", LongType()), StructField("txn_type", StringType()),
                   StructField("amount", DecimalType(10, 2))])

HEADER_COLUMNS = ["bill_id", "card_id", "customer_id", "full_name", "email", "bill_date",
                  "due_date", "total_amount", "minimum_due", "late_fee", "total_charges",
                  "remaining_amount"]


def statement_header(bills: DataFrame, cards: DataFrame, customers: DataFrame) -> DataFrame:
    """Each bill with its card and card holder (bills without both are left out).

    Cards and customers grow with the business and take many times their file
    size in memory, so they are not to be broadcast.
    """
    return (bills.join(cards.select("card_id", "customer_id").hint("merge"), "card_id")
            .join(customers.select("customer_id", "full_name", "email").hint("merge"), "customer_id")
            .select(*HEADER_COLUMNS))


def bill_lines(bills: DataFrame, txns: DataFrame) -> DataFrame:
    """(bill_id, txn_id, txn_type, amount): counted transactions inside each
    bill's stored period.

    Transactions are limited to the overall date span of the bills (one
    scalar aggregate over the bills) before deduplication, so the scan skips
    the rest of the history.  Each bill is spread over the months its period
    touches and meets only its card's transactions of these months, however
    many bills the card has; AQE splits the partition of a dominant card.
    """
    b = bills.select("bill_id", "card_id", "billing_start_date", "billing_end_date")
    lo, hi = b.agg(F.min("billing_start_date"), F.max("billing_end_date")).first()
    t = counted_transactions(txns.select("txn_id", "card_id", "txn_date", "txn_type", "amount"),
                             lo, hi).withColumn("month", F.trunc("txn_date", "month"))
    months = F.sequence(F.trunc("billing_start_date", "month"), F.trunc("billing_end_date", "month"),
                        F.expr("interval 1 month"))
    b = b.filter("billing_start_date <= billing_end_date").withColumn("month", F.explode(months))
    # Bills are small as files but not in memory: they are not to be broadcast.
    j = b.hint("merge").join(t, (b.card_id == t.card_id) & (b.month == t.month)
                             & t.txn_date.between(b.billing_start_date, b.billing_end_date))
    return j.select(b.bill_id, t.txn_id, t.txn_type, t.amount)


def statement_items(bills: DataFrame, lines: DataFrame) -> DataFrame:
    """Each bill with its ordered list of items; an empty list when it has none."""
    items = lines.groupBy("bill_id").agg(
        F.sort_array(F.collect_list(F.struct("txn_id", "txn_type", "amount"))).alias("items"))
    return (bills.select("bill_id").join(items, "bill_id", "left")
            .select("bill_id", F.coalesce("items", F.array().cast(ArrayType(ITEM))).alias("items")))


def page_of(n):
    """Page number of line ``n`` (1-based)."""
    return F.when(n <= FIRST_PAGE_LINES, F.lit(1)).otherwise(
        F.lit(2) + F.floor((n - FIRST_PAGE_LINES - 1) / LATER_PAGE_LINES).cast("int"))


def y_of(n):
    """Vertical position of line ``n`` in points from the page bottom."""
    return F.when(n <= FIRST_PAGE_LINES, F.lit(FIRST_LINE_Y) - (n - 1) * LINE_STEP).otherwise(
        F.lit(LATER_PAGE_TOP_Y) - F.pmod(n - FIRST_PAGE_LINES - 1, F.lit(LATER_PAGE_LINES))
        * LINE_STEP)


def page_count(lines):
    """Pages of a statement with ``lines`` transaction lines."""
    return F.when(lines <= FIRST_PAGE_LINES, F.lit(1)).otherwise(
        F.lit(2) + F.floor((lines - FIRST_PAGE_LINES - 1) / LATER_PAGE_LINES).cast("int"))


def statement_layout(lines: DataFrame) -> DataFrame:
    """Line number, page and vertical position of each statement line.

    Lines are numbered per bill with ``number_within_groups``, which spreads a
    very long bill (a busy card's cycle) over many small slices.
    """
    numbered = number_within_groups(lines, "bill_id", "txn_id", "line_no")
    return (numbered.withColumn("line_no", F.col("line_no").cast("int"))
            .withColumn("page_no", page_of(F.col("line_no")).cast("int"))
            .withColumn("y", y_of(F.col("line_no")).cast("int")))


def statement_lines(lines: DataFrame) -> DataFrame:
    """``<txn_id> | <txn_type or NA> | <amount>`` per line."""
    text = F.concat_ws(" | ", digits(F.col("txn_id")), F.coalesce("txn_type", F.lit("NA")),
                       money_text(F.col("amount")))
    return lines.withColumn("text", text)


SECTIONS = [("CUSTOMER DETAILS", [("Name: ", "full_name"), ("Email: ", "email"),
                                  ("Customer ID: ", "customer_id"), ("Mobile: ", None)]),
            ("CARD DETAILS", [("Card ID: ", "card_id"), ("Bill Date: ", "bill_date"),
                              ("Due Date: ", "due_date")]),
            ("BILL SUMMARY", [("Total Amount: ", "total_amount"),
                              ("Minimum Due: ", "minimum_due"), ("Late Fee: ", "late_fee"),
                              ("Total Charges: ", "total_charges"),
                              ("Remaining: ", "remaining_amount")])]

_MONEY_FIELDS = {"total_amount", "minimum_due", "late_fee", "total_charges", "remaining_amount"}
_ID_FIELDS = {"customer_id", "card_id"}


def _field_value(col: str | None):
    if col is None:
        return F.lit(None).cast("string")
    c = F.col(col)
    if col in _MONEY_FIELDS:
        return money_text(c)
    if col in _ID_FIELDS:
        return digits(c)
    if col in ("bill_date", "due_date"):
        return F.date_format(c, "yyyy-MM-dd")
    return c


def statement_fields(headers: DataFrame) -> DataFrame:
    """The twelve labelled lines of each statement: (bill_id, position, section, text)."""
    entries = []
    pos = 0
    for section, fields in SECTIONS:
        for label, col in fields:
            pos += 1
            entries.append(F.struct(F.lit(pos).alias("position"), F.lit(section).alias("section"),
                                    F.concat(F.lit(label), or_na(_field_value(col))).alias("text")))
    return (headers.select("bill_id", F.explode(F.array(*entries)).alias("f"))
            .select("bill_id", "f.position", "f.section", "f.text"))


def header_layout() -> list[tuple[int, bool, int, int, str | None, int | None]]:
    """Page-one header as (seq, bold, size, y, fixed text, field position)."""
    out = [(0, True, 16, 800, "CREDIT CARD STATEMENT", None)]
    y, seq, pos = 770, 1, 0
    for section, fields in SECTIONS:
        out.append((seq, True, 12, y, section, None))
        seq, y = seq + 1, y - 20
        for _ in fields:
            pos += 1
            out.append((seq, False, 10, y, None, pos))
            seq, y = seq + 1, y - 15
        y -= 10
    out.append((seq, True, 12, FIRST_LINE_Y + 20, "TRANSACTIONS", None))
    return out


def page_elements(headers: DataFrame, laid_out_lines: DataFrame) -> DataFrame:
    """Text elements of every page: (bill_id, page_no, seq, bold, size, y, text).

    Page one carries the title, the three labelled sections and the
    ``TRANSACTIONS`` heading; every page carries its transaction lines.  Each
    (bill, page) holds at most 45 lines plus the fixed header, so grouping by
    page keeps every group small whatever the size of the bill.
    """
    layout = header_layout()
    fixed = F.array(*[F.struct(F.lit(s).alias("seq"), F.lit(b).alias("bold"),
                               F.lit(z).alias("size"), F.lit(y).alias("y"),
                               F.lit(t).alias("text"))
                      for s, b, z, y, t, p in layout if t is not None])
    slots = F.create_map(*[x for s, b, z, y, t, p in layout if p is not None
                           for x in (F.lit(p), F.struct(F.lit(s).alias("seq"),
                                                        F.lit(y).alias("y")))])
    fixed_rows = (headers.select("bill_id", F.explode(fixed).alias("e"))
                  .select("bill_id", F.lit(1).alias("page_no"), "e.seq", "e.bold", "e.size",
                          "e.y", "e.text"))
    slot = F.element_at(slots, F.col("position"))
    field_rows = statement_fields(headers).select(
        "bill_id", F.lit(1).alias("page_no"), slot["seq"].alias("seq"),
        F.lit(False).alias("bold"), F.lit(10).alias("size"), slot["y"].alias("y"), "text")
    line_rows = laid_out_lines.select(
        "bill_id", "page_no", (F.col("line_no") + F.lit(100)).alias("seq"),
        F.lit(False).alias("bold"), F.lit(10).alias("size"), "y", "text")
    return fixed_rows.unionByName(field_rows).unionByName(line_rows)


def statement_pages(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per (bill, page) with its ordered elements, the file name and the
    bill's page count.

    The lines are stored once: numbering them and counting pages reads them
    again, not the transactions.
    """
    lines = stored(lines, "statement_lines")
    laid = statement_lines(statement_layout(lines))
    elements = page_elements(headers, laid)
    pages = (elements.groupBy("bill_id", "page_no")
             .agg(F.sort_array(F.collect_list(F.struct("seq", "bold", "size", "y", "text")))
                  .alias("elements")))
    counts = lines.groupBy("bill_id").agg(F.count("*").alias("_lines"))
    meta = (headers.select("bill_id", "card_id").join(counts, "bill_id", "left")
            .select("bill_id", statement_file_name(F.col("bill_id"), F.col("card_id"))
                    .alias("file_name"),
                    page_count(F.coalesce(F.col("_lines"), F.lit(0))).cast("int").alias("pages")))
    return pages.join(meta, "bill_id")
