"""Intermediate tables that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cyclebill.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the cluster's shared folder and read
    back: later steps neither recompute it nor depend on the executors that
    made it."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
