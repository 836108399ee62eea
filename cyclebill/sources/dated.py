"""Dated Parquet folders: one partition per run date, rewritten per date.

Rewriting a date replaces only that date's files, also when it has no rows any
more, and leaves every other date in the folder untouched.
Reading a date filters on the partition column, which Spark turns into
partition pruning (only that date's folder is listed and scanned).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

DATE_COLUMN = "run_date"


def _date_folder(path: str, date_col: str, day: dt.date) -> str:
    return f"{path.rstrip('/')}/{date_col}={day.isoformat()}"


def write_dated(df: DataFrame, path: str, run_date: dt.date, date_col: str = DATE_COLUMN) -> None:
    """Replace the ``run_date`` partition of the folder at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(_date_folder(path, date_col, run_date))


def write_dates(df: DataFrame, path: str, days: list[dt.date], date_col: str = DATE_COLUMN) -> None:
    """Replace the partitions of all ``days``; ``df`` holds their rows with ``date_col``.

    Spark replaces only partitions that receive rows, so those that exist are emptied first.
    """
    spark = df.sparkSession
    nothing = spark.createDataFrame([], StructType([f for f in df.schema.fields if f.name != date_col]))
    for day in days:
        if exists(spark, _date_folder(path, date_col, day)):
            write_dated(nothing, path, day, date_col)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(date_col).parquet(path)


def read_dated(spark: SparkSession, path: str, schema: StructType,
               run_date: dt.date | None = None, date_col: str = DATE_COLUMN) -> DataFrame:
    """Rows of one date (or all dates) with the declared schema plus the date."""
    full = StructType(list(schema.fields) + [StructField(date_col, DateType(), True)])
    df = spark.read.schema(full).parquet(path)
    if run_date is not None:
        df = df.filter(F.col(date_col) == F.lit(run_date))
    return df


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jsc = spark.sparkContext._jsc
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(jsc.hadoopConfiguration()).exists(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
