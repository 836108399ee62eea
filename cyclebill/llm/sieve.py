"""Tell rows that may have a key among many from those that surely have not, with a table of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a sieve.  Its table has at most BITS / 64 rows, whatever the number of keys.
BITS = 1 << 24


def _bit(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS))


def sieve(keys: DataFrame, key: str) -> DataFrame:
    """A Bloom filter with one hash function over the values of ``key``, as rows of 64 bits."""
    return (keys.select(_bit(F.col(key)).alias("bit")).groupBy(F.shiftright("bit", 6).alias("_word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("_bits")))


def sifted(rows: DataFrame, key: str, sieve: DataFrame) -> DataFrame:
    """``rows`` with _likely: false if ``key`` is surely none of the sieve's keys.  Nothing is shuffled but the sieve."""
    marked = rows.withColumn("_bit", _bit(F.col(key))).withColumn("_word", F.shiftright("_bit", 6))
    likely = F.expr("coalesce((_bits & shiftleft(1L, cast(_bit & 63 as int))) <> 0, false)")
    return marked.join(F.broadcast(sieve), "_word", "left").withColumn("_likely", likely).drop("_word", "_bit", "_bits")
