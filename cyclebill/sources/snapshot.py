"""Dated snapshots of the billing source tables.

A snapshot holds, per run date, the entities one billing day needs: the due
cards, their holders and all their transactions.  Each entity is a Parquet
folder partitioned by ``run_date``; rewriting a date replaces only that
date.  A marker file, written after all entities, tells a restarted run that
the day's snapshot is complete and must be reused rather than re-extracted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cyclebill.schema import CARD_TXNS, CARDS, CUSTOMERS
from cyclebill.sources import dated

ENTITIES = {"cards": CARDS, "customers": CUSTOMERS, "transactions": CARD_TXNS}


def entity_path(root: str, entity: str) -> str:
    return f"{root.rstrip('/')}/{entity}"


def write_snapshot(df: DataFrame, root: str, entity: str, run_date: dt.date) -> None:
    """Replace ``entity``'s rows of ``run_date`` in the snapshot at ``root``."""
    dated.write_dated(df, entity_path(root, entity), run_date)


def read_snapshot(spark: SparkSession, root: str, entity: str, run_date: dt.date,
                  schema=None) -> DataFrame:
    """One entity of one day, read with its declared schema."""
    s = schema or ENTITIES[entity]
    return dated.read_dated(spark, entity_path(root, entity), s, run_date).drop(dated.DATE_COLUMN)


def _marker(spark: SparkSession, root: str, run_date: dt.date):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/_complete/{run_date.isoformat()}")
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def mark_complete(spark: SparkSession, root: str, run_date: dt.date) -> None:
    p, fs = _marker(spark, root, run_date)
    fs.create(p, True).close()


def is_complete(spark: SparkSession, root: str, run_date: dt.date) -> bool:
    p, fs = _marker(spark, root, run_date)
    return bool(fs.exists(p))
