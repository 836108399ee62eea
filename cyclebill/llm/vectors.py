"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebill.llm.components import connected_components
from cyclebill.llm.storage import stored

#: Vectors per cell, most cells per vector length, most vectors the cells are fitted on (about), and fitting rounds.
CELL_ROWS, MOST_CELLS, SAMPLE_ROWS, ROUNDS = 200, 4096, 32_768, 10
#: Width of the border in standard deviations of the step between linked vectors.
BORDER = 3
#: Rows of one side of a block, and rows compared with all centres at once.
BLOCK_ROWS, PART_ROWS = 4096, 1024


def unit_rows(vectors) -> np.ndarray:
    """Rows of length one in double precision."""
    rows = np.array([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def spherical_kmeans(rows: np.ndarray, cells: int) -> np.ndarray:
    """Unit centres of at most ``cells`` groups of directions."""
    centres = rows[np.linspace(0, len(rows) - 1, min(cells, len(rows))).astype(int)]
    for _ in range(ROUNDS):
        nearest = np.concatenate([(rows[k:k + PART_ROWS] @ centres.T).argmax(axis=1) for k in range(0, len(rows), PART_ROWS)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        length = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def cells_of(rows: np.ndarray, centres: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The home cell of each row, and all cells in which it is compared.

    Rows x and y with cosine t or more are at most d = sqrt(2 - 2t) apart.  If
    their home cells i and j differ, the border between i and j lies between
    them, so one of the two is within half of their step across it.  A row that
    near to a border is also sent across it.  Of a step of length d in n
    dimensions, the part across a given border is at most d, and has standard
    deviation d / sqrt(n) over all directions.  Up to BORDER of these are
    allowed for: with up to BORDER ** 2 dimensions no link can be lost, with
    more, only one whose step is nearly square to a border.
    """
    scores = rows @ centres.T
    home = scores.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres[home] @ centres.T))
    gap = scores[np.arange(len(rows)), home][:, None] - scores
    step = np.sqrt(2 - 2 * threshold) * min(1, BORDER / np.sqrt(rows.shape[1]))
    reach = gap <= step * apart / 2 + 1e-9
    reach[np.arange(len(rows)), home] = True
    return home, reach


def reached(cells: pd.Series, homes: np.ndarray) -> np.ndarray:
    """Whether each list of ``cells`` holds each of the sorted ``homes``."""
    row, cell = np.repeat(np.arange(len(cells)), cells.map(len)), np.concatenate(cells.to_numpy())
    at = np.searchsorted(homes, cell).clip(max=len(homes) - 1)
    out = np.zeros((len(cells), len(homes)), bool)
    out[row[homes[at] == cell], at[homes[at] == cell]] = True
    return out


def compare_block(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between the visitors and the residents of one block.

    Returns partial link counts (id, n, null) and edges (id, 0, other) that
    connect what the block links: per row only one edge, not every pair.
    """
    residents, visitors = group[group.resident], group[~group.resident]
    if not len(residents) or not len(visitors):
        return pd.DataFrame({"id": [], "n": [], "other": []})
    cell = int(group.cell.iloc[0])
    right, left = unit_rows(residents.embedding), unit_rows(visitors.embedding)
    right_ids, left_ids = residents.vec_id.to_numpy(), visitors.vec_id.to_numpy()
    right_n, left_n = residents.copies.to_numpy(), visitors.copies.to_numpy()
    home = visitors.home.to_numpy()
    homes, home_at = np.unique(home, return_inverse=True)
    reach = reached(residents.reach, homes)
    counts = {"left": np.zeros(len(left), np.int64), "right": np.zeros(len(right), np.int64)}
    root = right_ids.copy()
    edges = []
    for start in range(0, len(left), 512):
        part = slice(start, start + 512)
        linked = (left[part] @ right.T >= threshold) & (left_ids[part, None] != right_ids[None, :])
        # A pair from two cells may meet in both: only the smaller one counts it then.
        linked &= ~(reach[:, home_at[part]].T & (home[part, None] < cell))
        counts["left"][part] = linked @ right_n
        counts["right"] += np.where(home[part] != cell, left_n[part], 0) @ linked
        some = np.flatnonzero(linked.any(axis=1))
        for k in some:
            at = linked[k]
            low = min(left_ids[start + k], root[at].min())
            edges.extend((r, low) for r in np.unique(root[at]) if r != low)
            edges.append((left_ids[start + k], low))
            root[at] = low
    edges = [e for e in dict.fromkeys(edges) if e[0] != e[1]]
    return pd.concat([
        pd.DataFrame({"id": left_ids, "n": counts["left"]}), pd.DataFrame({"id": right_ids, "n": counts["right"]}),
        pd.DataFrame(edges, columns=["id", "other"]).assign(n=0)]).query("n > 0 or other == other")


def link_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link rows of ``vectors`` (vec_id, embedding, label) with equal labels and a cosine of at least ``threshold``.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable) and kept (whether it is that vector).  Vectors
    without a label, and those that are null, empty, zero or hold a null or
    non-finite component, link with nothing; so do vectors of unequal length.

    Equal vectors are compared once and counted as often as they occur.  The
    cells are fitted on a bounded sample; all vectors are assigned and compared.
    There is a cell for every CELL_ROWS vectors, up to MOST_CELLS.
    """
    usable = vectors.filter(F.col("label").isNotNull() & (F.size("embedding") > 0)
                            & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
                            & F.exists("embedding", lambda x: x != 0))
    same = ["label", "embedding"]
    classes = stored(usable.groupBy(*same).agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    lengths = {r.n: r["count"] for r in classes.groupBy(F.size("embedding").alias("n")).count().collect()}
    place = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000))
    sample = (classes.filter(place * sum(lengths.values()) < SAMPLE_ROWS * 1_000_000).select("vec_id", "embedding")
              .toPandas().sort_values("vec_id").embedding)
    centres = {}
    for n, size in lengths.items():
        rows = [v for v in sample if len(v) == n]
        centres[n] = spherical_kmeans(unit_rows(rows), min(-(-size // CELL_ROWS), MOST_CELLS)) if rows else np.eye(1, n)

    def place(batches):
        for batch in batches:
            for (n, _), rows in batch.groupby([batch.embedding.map(len), np.arange(len(batch)) // PART_ROWS]):
                home, reach = cells_of(unit_rows(rows.embedding), centres[n], threshold)
                at, cell = np.nonzero(reach)
                lists = np.split(cell, np.cumsum(reach.sum(axis=1))[:-1])
                yield rows.iloc[at].assign(cell=cell, home=home[at], reach=[lists[k] for k in at])

    schema = "vec_id long, embedding array<double>, label string, copies long, cell int, home int, reach array<int>"
    placed = stored(classes.select("vec_id", F.col("embedding").cast("array<double>"), F.concat_ws(":", F.size("embedding"), "label").alias("label"), "copies")
                    .mapInPandas(place, schema).withColumn("embedding", F.col("embedding").cast(vectors.schema["embedding"].dataType)), "cells")
    blocks = placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    sides = placed.join(blocks, ["label", "cell"]).withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    compared = (sides.withColumn("visited", others).withColumn("visiting", F.col("own")).withColumn("resident", F.lit(False))
                .unionByName(sides.filter("cell = home").withColumn("visiting", others).withColumn("visited", F.col("own"))
                             .withColumn("resident", F.lit(True))))
    found = stored(compared.groupBy("label", "cell", "visiting", "visited")
                   .applyInPandas(lambda group: compare_block(group, threshold), "id long, n long, other long"), "links")
    counts = found.groupBy("id").agg(F.sum("n").alias("linked"))
    components = connected_components(found.filter("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
    groups = (classes.select(F.col("vec_id").alias("id"), "copies", *same).join(counts, "id", "left").join(components, "id", "left")
              .select(*same, (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    linked = usable.join(groups, same).select("vec_id", "n_links", "component_id")
    alone = vectors.select("vec_id").exceptAll(usable.select("vec_id")).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return link_vectors(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
