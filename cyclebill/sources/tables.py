"""Read the billing tables with their declared schemas.

Reading with a declared schema (instead of trusting each file footer) keeps
column types stable across snapshots and lets Spark prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cyclebill.schema import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One billing table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


class BillingTables:
    """Lazily bound billing tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


def load_rows(spark: SparkSession, name: str, rows: list[tuple], columns: list[str]) -> DataFrame:
    """Literal rows of table ``name`` given for ``columns``, typed by the
    declared schema; columns not given get the schema defaults or NULL."""
    from cyclebill.operators.quality import apply_defaults
    from cyclebill.schema import AUDIT_STAMPS, BILL_DEFAULTS, CARD_DEFAULTS
    schema = TABLES[name]
    given = StructType([schema[c] for c in columns])
    df = spark.createDataFrame(rows, given)
    defaults = {"cards": CARD_DEFAULTS, "bills": BILL_DEFAULTS}.get(name, {})
    df = apply_defaults(df, {k: v for k, v in defaults.items() if k not in columns})
    stamp = AUDIT_STAMPS.get(name)
    if stamp and stamp not in columns:
        df = df.withColumn(stamp, F.localtimestamp())
    return df.select(*[F.col(f.name).cast(f.dataType) if f.name in df.columns
                       else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def lookup_by_key(df: DataFrame, key: str, value) -> DataFrame:
    """Rows whose ``key`` equals ``value``; the filter reaches the scan."""
    return df.filter(F.col(key) == F.lit(value))
