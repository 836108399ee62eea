"""Keyed, batch-stamped ledgers that make ``foreachBatch`` sinks exactly-once.

A ledger is a Parquet folder partitioned by ``(id_block, batch_id)`` where
``id_block = key div block_size``.  For micro-batch N:

* rows whose key already sits in the ledger from an earlier batch (< N) are
  dropped -- repeats across batches and restarts add nothing;
* the remaining rows are written with dynamic partition overwrite, replacing
  exactly the partitions of batch N, so a retried batch (same offsets, same
  rows) rewrites its own output instead of adding to it.

The lookup reads only the id blocks present in the batch (partition pruning);
keys that grow with arrival order, like transaction and payment ids, keep that
to a few recent blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cyclebill.sources import dated

BLOCK_SIZE = 1 << 24


class KeyedLedger:
    def __init__(self, spark: SparkSession, path: str, key: str, schema: StructType,
                 block_size: int = BLOCK_SIZE):
        self.spark = spark
        self.path = path
        self.key = key
        self.schema = schema
        self.block_size = block_size

    def _block(self) -> F.Column:
        return F.floor(F.col(self.key) / F.lit(self.block_size)).cast("long")

    def stored(self) -> DataFrame | None:
        if not dated.exists(self.spark, self.path):
            return None
        full = StructType(list(self.schema.fields)
                          + [StructField("id_block", LongType()), StructField("batch_id", LongType())])
        return self.spark.read.schema(full).parquet(self.path)

    def seen_before(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """Keys of ``batch`` stored by earlier batches."""
        stored = self.stored()
        if stored is None:
            return None
        blocks = [r[0] for r in batch.select(self._block().alias("b")).distinct().collect()]
        if not blocks:
            return None
        return (stored.filter(F.col("id_block").isin(blocks) & (F.col("batch_id") < batch_id))
                .select(self.key))

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        seen = self.seen_before(batch, batch_id)
        return batch if seen is None else batch.join(seen, self.key, "left_anti")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        (rows.select(*self.schema.fieldNames())
         .withColumn("id_block", self._block())
         .withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("id_block", "batch_id").parquet(self.path))

    def rows(self) -> DataFrame:
        stored = self.stored()
        if stored is None:
            return self.spark.createDataFrame([], self.schema)
        return stored.select(*self.schema.fieldNames())


class MonthLedger(KeyedLedger):
    """A ledger whose blocks are the months of ``date_column``.

    A key must always come with the same date, as copies of a transaction do.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema: StructType, date_column: str):
        super().__init__(spark, path, key, schema)
        self.date_column = date_column

    def _block(self) -> F.Column:
        day = F.col(self.date_column)
        return (F.year(day) * 12 + F.month(day)).cast("long")

    def until(self, batch_id: int, near: DataFrame, months_before: int = 0) -> DataFrame:
        """Rows stored up to ``batch_id`` in the months of ``near`` and as many before each."""
        stored = self.stored()
        if stored is None:
            return self.rows().withColumn("batch_id", F.lit(batch_id).cast("long"))
        months = {r[0] - k for r in near.select(self._block().alias("b")).distinct().collect() for k in range(months_before + 1)}
        return stored.filter(F.col("id_block").isin(sorted(months)) & (F.col("batch_id") <= batch_id)).drop("id_block")


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the output of ``batch_id`` in a folder partitioned by batch."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))
