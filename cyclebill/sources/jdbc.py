"""Relational database edges: parallel table scans, pushed-down queries, appends.

These wrap Spark's JDBC source and sink.  Connection details (URL, user,
password, driver) come from the caller as a properties dict; nothing is
stored here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest key, evaluated inside the database."""
    q = f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}"
    row = read_query(spark, url, q, properties).first()
    return (int(row["lo"] or 0), int(row["hi"] or 0))


def read_table(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str], partitions: int = 8) -> DataFrame:
    """Scan ``table`` in ``partitions`` parallel ranges of the integer ``key``.

    The bounds only shape the ranges: Spark's first and last ranges are open
    ended, so every row is read exactly once, including rows outside the
    bounds and rows with a NULL key.
    """
    lo, hi = key_bounds(spark, url, table, key, properties)
    return spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=max(hi, lo + 1),
                           numPartitions=max(1, partitions), properties=properties)


def read_query(spark: SparkSession, url: str, query: str,
               properties: dict[str, str]) -> DataFrame:
    """Rows of a query evaluated inside the database."""
    return (spark.read.format("jdbc").options(url=url, query=query, **properties).load())


def due_cards_query(run_date: dt.date, table: str = "cards") -> str:
    """The due-card filter as the database evaluates it."""
    return f"SELECT * FROM {table} WHERE billing_day = {int(run_date.day)}"


def append_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                 omit: tuple[str, ...] = ("created_ts",)) -> None:
    """Append rows, leaving ``omit`` columns to the database's defaults."""
    cols = [c for c in df.columns if c not in omit]
    df.select(*cols).write.jdbc(url, table, mode="append", properties=properties)

