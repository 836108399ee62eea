"""Statement and delivery jobs: content, PDF files, mailing list and outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclebill.operators import outbox as O
from cyclebill.operators import pdf
from cyclebill.operators import statements as ST
from cyclebill.schema import MANIFEST, OUTBOX
from cyclebill.session import fresh_dir
from cyclebill.sources import dated
from cyclebill.sources.statement_files import read_statement_files
from cyclebill.sources.tables import BillingTables


def statement_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored bill with its card and card holder."""
    t = BillingTables(spark, data_dir)
    return ST.statement_header(t.bills, t.cards, t.customers)


def statement_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored bill's ordered transaction list."""
    t = BillingTables(spark, data_dir)
    return ST.statement_items(t.bills, ST.bill_lines(t.bills, t.card_txns))


def statement_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page and vertical position of every statement line."""
    t = BillingTables(spark, data_dir)
    return ST.statement_layout(ST.bill_lines(t.bills, t.card_txns)).select(
        "bill_id", "txn_id", "line_no", "page_no", "y")


def statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every statement line."""
    t = BillingTables(spark, data_dir)
    return ST.statement_lines(ST.bill_lines(t.bills, t.card_txns)).select(
        "bill_id", "txn_id", "text")


def statement_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve labelled header lines of every statement."""
    t = BillingTables(spark, data_dir)
    return ST.statement_fields(ST.statement_header(t.bills, t.cards, t.customers))


def statement_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every statement page with its text elements in reading order, the
    input of the PDF writer: (bill_id, page_no, file_name, pages, elements)."""
    t = BillingTables(spark, data_dir)
    headers = ST.statement_header(t.bills, t.cards, t.customers)
    billed = t.bills.join(headers.select("bill_id"), "bill_id", "left_semi")
    return ST.statement_pages(headers, ST.bill_lines(billed, t.card_txns)).select(
        "bill_id", "page_no", "file_name", "pages", "elements")


def mailing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """One recipient row per stored bill."""
    t = BillingTables(spark, data_dir)
    return O.mailing_list(t.bills, t.cards, t.customers)


def notification_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON notification per mailing-list row."""
    t = BillingTables(spark, data_dir)
    return O.notification_payload(O.mailing_list(t.bills, t.cards, t.customers))


def undeliverable_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bills whose statement cannot be e-mailed, with the reason."""
    t = BillingTables(spark, data_dir)
    return O.undeliverable_bills(t.bills, t.cards, t.customers)


def render_bills(spark: SparkSession, bills: DataFrame, cards: DataFrame,
                 customers: DataFrame, txns: DataFrame, root: str) -> DataFrame:
    """Write one PDF per bill (with card and holder) to ``<root>/pdfs`` and return
    (bill_id, file_name, pages, content).

    The manifest is stored as ``<root>/manifest`` first, which forces the
    files to be written before they are read back by name.
    """
    headers = ST.statement_header(bills, cards, customers)
    billed = bills.join(headers.select("bill_id"), "bill_id", "left_semi")
    pages = ST.statement_pages(headers, ST.bill_lines(billed, txns))
    folder = f"{root}/pdfs"
    pdf.write_statement_pdfs(pages, folder).write.mode("overwrite").parquet(f"{root}/manifest")
    manifest = spark.read.schema(MANIFEST).parquet(f"{root}/manifest")
    files = read_statement_files(spark, folder, manifest)
    return manifest.join(files.select("file_name", "content"), "file_name").select(
        "bill_id", "file_name", "pages", "content")


def render_statements(spark: SparkSession, data_dir: str,
                      out_root: str | None = None) -> DataFrame:
    """Render every stored bill's PDF statement into ``<out_root>/pdfs``."""
    root = out_root or fresh_dir(spark, "render_statements")
    t = BillingTables(spark, data_dir)
    return render_bills(spark, t.bills, t.cards, t.customers, t.card_txns, root)


def attachments_from_folder(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Attachments for every mailing-list row whose statement is in ``folder``."""
    t = BillingTables(spark, data_dir)
    mailing = O.mailing_list(t.bills, t.cards, t.customers)
    return O.email_attachments(mailing, read_statement_files(spark, folder, mailing))


def missing_from_folder(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Mailing-list rows whose statement file is not in ``folder``."""
    t = BillingTables(spark, data_dir)
    mailing = O.mailing_list(t.bills, t.cards, t.customers)
    return O.missing_statements(mailing, read_statement_files(spark, folder, mailing, content=False))


# Outbox rows carry whole attachments; smaller Parquet row groups keep the
# writer's per-task buffer small.
OUTBOX_ROW_GROUP_BYTES = 16 * 1024 * 1024


def write_outbox(spark: SparkSession, outbox: DataFrame, path: str) -> None:
    """Append e-mails whose bill_id is not in the outbox yet."""
    if dated.exists(spark, path):
        stored = spark.read.schema(OUTBOX).parquet(path).select("bill_id")
        outbox = outbox.join(stored, "bill_id", "left_anti")
    (outbox.write.mode("append").option("parquet.block.size", OUTBOX_ROW_GROUP_BYTES)
     .parquet(path))


def build_outbox_from_folder(spark: SparkSession, data_dir: str, folder: str,
                             out_root: str) -> DataFrame:
    """Prepare one e-mail per stored statement in ``folder``.

    Writes the outbox keyed by bill_id to ``<out_root>/outbox`` (a rerun adds
    nothing) and the mailing rows whose file is missing to
    ``<out_root>/missing_statements``; returns the outbox as stored.
    """
    t = BillingTables(spark, data_dir)
    mailing = O.mailing_list(t.bills, t.cards, t.customers)
    write_outbox(spark, O.mail_outbox(mailing, read_statement_files(spark, folder, mailing)), f"{out_root}/outbox")
    O.missing_statements(mailing, read_statement_files(spark, folder, mailing, content=False)) \
        .write.mode("overwrite").parquet(f"{out_root}/missing_statements")
    return spark.read.schema(OUTBOX).parquet(f"{out_root}/outbox")
