"""Declared schemas of the billing tables and the rules attached to them.

Ids are ``bigint``, money is ``decimal(10,2)`` and audit stamps are
``timestamp_ntz``.  The declared text lengths, required columns, keys and
defaults come from the billing database design and are enforced by
``cyclebill.operators.quality`` because Parquet does not enforce them.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DateType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

MONEY = DecimalType(10, 2)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CUSTOMERS = _s(("customer_id", LongType()), ("full_name", StringType()),
               ("email", StringType()), ("created_at", TimestampNTZType()))

CARDS = _s(("card_id", LongType()), ("customer_id", LongType()),
           ("billing_day", IntegerType()), ("due_days", IntegerType()),
           ("grace_days", IntegerType()), ("credit_limit", MONEY),
           ("card_status", StringType()), ("created_at", TimestampNTZType()))

CARD_TXNS = _s(("txn_id", LongType()), ("card_id", LongType()),
               ("txn_date", DateType()), ("amount", MONEY),
               ("txn_type", StringType()), ("description", StringType()),
               ("created_ts", TimestampNTZType()))

BILLS = _s(("bill_id", LongType()), ("card_id", LongType()),
           ("billing_start_date", DateType()), ("billing_end_date", DateType()),
           ("bill_date", DateType()), ("due_date", DateType()),
           ("total_amount", MONEY), ("minimum_due", MONEY),
           ("remaining_amount", MONEY), ("late_fee", MONEY),
           ("interest", MONEY), ("total_charges", MONEY),
           ("bill_status", StringType()), ("created_ts", TimestampNTZType()))

BILL_LINES = _s(("bill_txn_id", LongType()), ("bill_id", LongType()),
                ("txn_id", LongType()), ("amount", MONEY))

PAYMENTS = _s(("payment_id", LongType()), ("card_id", LongType()),
              ("bill_id", LongType()), ("payment_date", DateType()),
              ("amount", MONEY), ("payment_status", StringType()),
              ("txn_reference", StringType()), ("created_ts", TimestampNTZType()))

CHARGES = _s(("charge_id", LongType()), ("bill_id", LongType()),
             ("charge_type", StringType()), ("amount", MONEY),
             ("applied_date", DateType()))

LATE_FEE_CONFIG = _s(("id", IntegerType()), ("min_amount", MONEY),
                     ("max_amount", MONEY), ("fee", MONEY))

TABLES: dict[str, StructType] = {
    "customers": CUSTOMERS,
    "cards": CARDS,
    "card_txns": CARD_TXNS,
    "bills": BILLS,
    "payments": PAYMENTS,
    "late_fee_config": LATE_FEE_CONFIG,
}

# Columns of a computed bill, in output order.
BILL_COLUMNS = ["card_id", "billing_start_date", "billing_end_date", "bill_date",
                "due_date", "total_amount", "minimum_due", "remaining_amount",
                "late_fee", "interest", "total_charges", "bill_status"]

CYCLE_KEY = ["card_id", "billing_start_date", "billing_end_date"]

# Primary key of each table (always its first column).
PRIMARY_KEYS = {
    "customers": "customer_id",
    "cards": "card_id",
    "card_txns": "txn_id",
    "bills": "bill_id",
    "payments": "payment_id",
    "bill_transactions": "bill_txn_id",
    "charges": "charge_id",
}

# Columns declared NOT NULL, besides each table's primary key.
REQUIRED_COLUMNS = {
    "customers": ["customer_id", "full_name"],
    "cards": ["card_id", "customer_id", "billing_day", "due_days"],
    "card_txns": ["txn_id", "card_id", "txn_date", "amount"],
    "bills": ["bill_id", "card_id", "billing_start_date", "billing_end_date",
              "bill_date", "due_date", "total_amount", "minimum_due", "bill_status"],
    "payments": ["payment_id", "card_id", "bill_id", "payment_date", "amount"],
    "bill_transactions": ["bill_txn_id", "bill_id", "txn_id"],
    "charges": ["charge_id", "bill_id"],
}

# Declared maximum text lengths in characters (VARCHAR(n) of the billing schema).
TEXT_LIMITS = {
    "customers": {"full_name": 100, "email": 100},
    "cards": {"card_status": 20},
    "card_txns": {"txn_type": 50, "description": 255},
    "bills": {"bill_status": 20},
    "payments": {"payment_status": 20, "txn_reference": 100},
    "charges": {"charge_type": 50},
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("cards", "customer_id", "customers", "customer_id"),
    ("card_txns", "card_id", "cards", "card_id"),
    ("bills", "card_id", "cards", "card_id"),
    ("payments", "card_id", "cards", "card_id"),
    ("payments", "bill_id", "bills", "bill_id"),
    ("bill_transactions", "bill_id", "bills", "bill_id"),
    ("bill_transactions", "txn_id", "card_txns", "txn_id"),
    ("charges", "bill_id", "bills", "bill_id"),
]

# Bill statuses the billing schema accepts.
BILL_STATUSES = ["GENERATED", "PAID", "MIN_PAID", "PARTIAL", "OVERDUE"]

# Payment statuses the payment feed uses.
PAYMENT_STATUSES = ["SUCCESS", "FAILED", "PENDING"]

# Column defaults of the billing schema, applied when a column is not given.
CARD_DEFAULTS = {"grace_days": 2, "card_status": "ACTIVE"}
BILL_DEFAULTS = {"late_fee": "0.00", "interest": "0.00", "total_charges": "0.00"}
# Audit stamps filled with the load time when not given.
AUDIT_STAMPS = {"customers": "created_at", "cards": "created_at", "card_txns": "created_ts",
                "bills": "created_ts", "payments": "created_ts"}


def _with(base: StructType, names: list[str], *extra: tuple[str, object]) -> StructType:
    fields = [base[n] for n in names] + [StructField(n, t, True) for n, t in extra]
    return StructType([StructField(f.name, f.dataType, True) for f in fields])


# Outputs of the billing day, read back with these schemas.
DECISIONS = _with(BILLS, BILL_COLUMNS, ("bill_id", LongType()), ("outcome", StringType()),
                  ("reasons", ArrayType(StringType())), ("run_date", DateType()))
REJECTS = _with(BILLS, BILL_COLUMNS, ("reasons", ArrayType(StringType())),
                ("run_date", DateType()))
DATED_BILL_LINES = _with(BILL_LINES, BILL_LINES.fieldNames(), ("run_date", DateType()))
MANIFEST = _s(("bill_id", LongType()), ("file_name", StringType()), ("pages", IntegerType()),
              ("path", StringType()))
OUTBOX = _s(("bill_id", LongType()), ("recipient", StringType()), ("subject", StringType()),
            ("body", StringType()), ("importance", StringType()),
            ("attachment_name", StringType()), ("attachment_base64", StringType()))
NOTICES = _s(("customer_id", LongType()), ("recipient", StringType()), ("bill_ids", ArrayType(LongType())),
             ("amount_owed", DecimalType(20, 2)), ("body", StringType()))
QUARANTINE = _with(CARD_TXNS, CARD_TXNS.fieldNames(), ("reasons", ArrayType(StringType())))
CANDIDATES = _with(BILLS, BILL_COLUMNS, ("run_date", DateType()))
