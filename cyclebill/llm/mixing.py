"""Mix overlapping sources to target weights with a min-cost flow."""

from __future__ import annotations

import heapq
import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from cyclebill.llm.storage import stored

#: A document is taken at most this often.
MOST_REPEATS = 3
#: Cost of taking a word for the first, second and third time: repeats only once fresh text is used up.
REPEAT_COSTS = (0, 1, 3)


def text_words(text: str = "text") -> Column:
    """Words of a text (runs without space, tab or line breaks); null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_targets(sizes: dict, weights: dict, most: int = MOST_REPEATS) -> dict:
    """Share the total size by weight; no source gets more than ``most`` times
    its size, and what exceeds that is shared again among the others."""
    targets, open_sources, left = {}, dict(weights), float(sum(sizes.values()))
    while open_sources:
        total = sum(open_sources.values())
        full = [s for s, w in open_sources.items() if left * w / total > most * sizes[s]]
        if not full:
            return targets | {s: left * w / total for s, w in open_sources.items()}
        for s in full:
            targets[s] = float(most * sizes[s])
            del open_sources[s]
        left = float(sum(sizes.values())) - sum(targets.values())
    return targets


def route_capacity(patterns: dict[tuple, int], quotas: dict, costs: tuple = REPEAT_COSTS) -> dict[tuple, int]:
    """Words taken from each pattern of sources, by successive cheapest paths.

    A pattern (the sources that hold the same documents) offers its words once
    per entry of ``costs``; each may go to any of its sources, up to that
    source's quota.  Increasing costs make the flow spread repeats evenly.
    """
    start, end = ("start",), ("end",)
    room, cost, near = defaultdict(int), {}, defaultdict(dict)

    def add(a, b, capacity, price):
        room[a, b] += capacity
        cost[a, b], cost[b, a] = price, -price
        near[a][b] = near[b][a] = None

    for sources, words in patterns.items():
        for k, price in enumerate(costs):
            add(start, ("copy", sources, k), words, price)
            add(("copy", sources, k), ("pattern", sources), words, 0)
        for s in sources:
            add(("pattern", sources), ("source", s), words * len(costs), 0)
    for s, quota in quotas.items():
        add(("source", s), end, round(quota), 0)
    height = defaultdict(int)
    while True:
        far, back, heap, tick = {start: 0}, {}, [(0, 0, start)], 0
        while heap:
            d, _, a = heapq.heappop(heap)
            if d > far[a]:
                continue
            for b in near[a]:
                if room[a, b] > 0:
                    through = d + cost[a, b] + height[a] - height[b]
                    if through < far.get(b, float("inf")):
                        tick += 1
                        far[b], back[b] = through, a
                        heapq.heappush(heap, (through, tick, b))
        if end not in far:
            break
        for node in near:
            height[node] += min(far.get(node, far[end]), far[end])
        path, b = [], end
        while b != start:
            path.append((back[b], b))
            b = back[b]
        flow = min(room[e] for e in path)
        for a, b in path:
            room[a, b] -= flow
            room[b, a] += flow
    return {sources: sum(room[("copy", sources, k), start] for k in range(len(costs))) for sources in patterns}


def mix_sources(documents: DataFrame, quotas, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: ``documents`` with a column ``copies``, new or replaced.

    ``documents`` holds doc_id, sources (the array of sources a document
    belongs to) and words.  ``quotas`` maps a dictionary of source sizes to the
    words wanted per source.  Documents are summed by their set of sources, the
    flow decides how many words each set gives, and documents are taken in a
    seeded order until that many words are reached, to within one document.
    No document is taken more than three times, and reruns agree.

    Only sums per set of sources reach the driver.  The place where the order
    is cut is first found between slices of it and then inside one slice.  A
    null in ``sources`` is a source of its own; an empty table gives an empty
    result.
    """
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12)  # 52 bits
    placed = (documents.drop("copies").withColumn("_pattern", F.to_json(F.sort_array(F.array_distinct("sources"))))
              .withColumn("_place", order).withColumn("_slice", F.shiftright("_place", 40)))
    slices = stored(placed.groupBy("_pattern", "_slice").agg(F.sum("words").alias("words")), "slices")
    sizes = {r._pattern: r.words for r in slices.groupBy("_pattern").agg(F.sum("words").alias("words")).collect()}
    members = {p: tuple(json.loads(p)) for p in sizes}
    source_sizes = defaultdict(int)
    for p, words in sizes.items():
        for source in members[p]:
            source_sizes[source] += words
    taken = route_capacity({members[p]: words for p, words in sorted(sizes.items())}, quotas(dict(source_sizes)))
    cuts = [(p, taken[members[p]] // words, taken[members[p]] % words) if words else (p, 1, 0)
            for p, words in sizes.items()]
    cuts = documents.sparkSession.createDataFrame(cuts, "_pattern string, whole long, rest long")

    earlier = Window.partitionBy("_pattern").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    at = (slices.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).join(cuts, "_pattern")
          .filter("before <= rest and rest < before + words").select("_pattern", "_slice", "before", "rest"))
    running = Window.partitionBy("_pattern", "_slice").orderBy("_place").rangeBetween(Window.unboundedPreceding, 0)
    last = (placed.join(at, ["_pattern", "_slice"]).select("_pattern", "_slice", "_place", "before", "rest", "words")
            .withColumn("until", F.col("before") + F.sum("words").over(running))
            .groupBy("_pattern").agg(F.max(F.when(F.col("until") - F.col("words") / 2 <= F.col("rest"), F.col("_place"))).alias("inside"),
                                    (F.min("_slice") * F.lit(1 << 40) - 1).alias("outside"))
            .select("_pattern", F.coalesce("inside", "outside").alias("last")))
    cuts = stored(cuts.join(last, "_pattern", "left"), "cuts")
    return (placed.join(cuts, "_pattern")
            .withColumn("copies", F.col("whole") + F.when((F.col("rest") > 0) & (F.col("_place") <= F.col("last")), 1).otherwise(0))
            .select(*(c for c in documents.columns if c.lower() != "copies"), "copies"))


def target_quotas(sizes: dict) -> dict:
    """Words per source: sources in code-point order, null last, weigh 1, 2, 3 and so on again."""
    ranked = sorted(sizes, key=lambda s: (s is None, s or ""))
    return share_targets(sizes, {s: 1 + k % 3 for k, s in enumerate(ranked)})


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document: doc_id, size,
    source_size, target (of the document's source) and taken."""
    documents = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    sized = stored(documents.select("doc_id", "source", text_words().alias("words")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("words").alias("source_size"))
    sizes = {r.source: r.source_size for r in totals.collect()}
    targets = target_quotas(sizes)
    targets = spark.createDataFrame([(s, n, targets[s]) for s, n in sizes.items()],
                                    "of string, source_size long, target double")
    mixed = mix_sources(sized.withColumn("sources", F.array("source")), target_quotas)
    return (mixed.join(targets, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", F.col("words").alias("size"), "source_size", "target",
                    (F.col("copies") * F.col("words")).alias("taken")))
