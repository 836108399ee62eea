"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclebill.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (columns a and b, longs), where
    component is the smallest id reachable.

    Alternating star contraction: each node first hands its larger neighbours,
    then its smaller ones, to the smallest id it knows, until every node hangs
    directly on its component's smallest id.  Minima are aggregated before the
    shuffle and no node's neighbour list is ever gathered.  Every second step
    is stored in the shared folder, which also cuts lineage.
    """
    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        joined = large.join(least, "a")
        small = (joined.filter("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .unionByName(least.select("a", F.col("root").alias("b"))).distinct())
        small = stored(small, "edges")
        # Done when nothing hangs on a node that itself hangs on another, and nothing hangs twice.
        parents = small.select(F.col("b").alias("a")).distinct()
        chained = small.join(parents, "a", "left_semi").limit(1)
        twice = small.groupBy("a").count().filter("count > 1").select("a").limit(1)
        if chained.unionByName(twice.select("a", F.lit(0).cast("long").alias("b"))).isEmpty():
            roots = small.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return small.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
        edges = small
