"""Surrogate keys without a database sequence.

``assign_ids`` numbers rows 1, 2, ... (plus an offset) in a total order, the
way an identity column would, without funnelling all rows through one task:

1. range-partition the rows on the ordering columns into ``partitions``
   ranges (partition i holds only keys smaller than partition i+1's);
2. sort within each partition and take each row's position inside it from
   ``monotonically_increasing_id`` (its low 33 bits are the record index
   within the partition);
3. count rows per partition -- a table with at most ``partitions`` rows --
   and turn the counts into running offsets;
4. join the offsets back (broadcast; its size is bounded by ``partitions``).

The range-partitioned rows are checkpointed to the shared checkpoint folder
before they are counted, so the counts and the positions come from the same
materialised partitions even if an executor is lost and work is recomputed.

The ordering columns must identify a row uniquely so the numbering is
deterministic; then the result equals a global ``row_number`` over that order
and does not depend on how the input was partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclebill.session import shared_dir

_LOW_BITS = (1 << 33) - 1


def assign_ids(df: DataFrame, order_by: list[str | Column], id_col: str,
               start_after: int | Column = 0, partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = ``start_after`` + global row number in ``order_by`` order."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    shared_dir(df.sparkSession)
    ranged = (df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
              .checkpoint(eager=True))
    base = start_after if isinstance(start_after, Column) else F.lit(int(start_after))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")
                          .rowsBetween(Window.unboundedPreceding, -1))).alias("_before"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (base + F.coalesce(F.col("_before"), F.lit(0))
                                 + F.col("_pos") + 1).cast("bigint"))
            .drop("_part", "_pos", "_before"))


def number_within_groups(df: DataFrame, group: str, order_key: str, id_col: str,
                         bucket_width: int = 1 << 20) -> DataFrame:
    """Add ``id_col`` = 1, 2, ... per ``group`` in ascending ``order_key``.

    Equal to ``row_number() over (partition by group order by order_key)``
    for an integer key unique within each group, without one task ever
    holding a whole group: rows are ranked inside (group, key bucket) slices
    of at most ``bucket_width`` rows, and each slice is offset by the row
    counts of the group's earlier slices (one row per slice).  Everything is
    hash-partitioned and deterministic, so recomputation after a lost
    executor reproduces the same numbers.
    """
    bucket = F.floor(F.col(order_key) / F.lit(bucket_width)).cast("long")
    sliced = df.withColumn("_bucket", bucket)
    ranked = sliced.withColumn("_rank", F.row_number().over(
        Window.partitionBy(group, "_bucket").orderBy(order_key)))
    counts = sliced.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(group).orderBy("_bucket")
                              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(group, "_bucket", F.coalesce(before, F.lit(0)).alias("_before"))
    return (ranked.join(offsets, [group, "_bucket"])
            .withColumn(id_col, (F.col("_before") + F.col("_rank")).cast("bigint"))
            .drop("_bucket", "_rank", "_before"))
