"""Near-duplicate documents by MinHash sketches, banding and exact verification."""

from __future__ import annotations

from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from cyclebill.llm.components import connected_components
from cyclebill.llm.hashing import mix, shingles
from cyclebill.llm.sieve import sieve, sifted
from cyclebill.llm.storage import stored

#: Similarity (percent) from which two documents are near-duplicates.
SIMILARITY = 75
#: Bands of 4 of the coordinates: a pair at 0.75 is missed with probability 5e-6.
COORDINATES, BANDS, BAND_WIDTH = 512, 32, 4
#: Pairs whose sketches agree less are not compared: five standard deviations below 0.75.
LEAST_AGREEMENT = int(COORDINATES * 0.654)
#: The last comparison of documents still apart uses more coordinates at two bits each, a quarter of which agree by
#: chance.  Its bound, again five standard deviations below 0.75, leaves out pairs up to a similarity of about 0.7.
LONG_COORDINATES = 4096
LEAST_LONG_AGREEMENT = int(LONG_COORDINATES * 0.8125 - 5 * (LONG_COORDINATES * 0.8125 * 0.1875) ** 0.5)
#: Texts compared with one other text in one task, and rows of a block of sketches (half a kilobyte each).
GROUP_ROWS, BLOCK_ROWS = 256, 2048

SKETCH_SCHEMA = ("doc_id long, n_shingles long, set_a long, set_b long, "
                 "bands array<long>, sketch binary")


def sketch(items: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """Similarity sketch of a non-empty set of hashes.

    Round after round, every item is hashed to one coordinate and a value; a
    coordinate keeps the smallest value of the first round that reaches it.
    From round ``size`` on, round r sends every item to coordinate r - size, so
    each coordinate is filled after 2 * size rounds at the latest.  Two sets
    agree at a coordinate with a probability equal to their similarity, and the
    share of agreements concentrates as with sampling without replacement.
    Large sets need one or two rounds, not one per coordinate.
    """
    empty = np.uint64(2**64 - 1)
    filled = np.full(size, empty)
    done = 0
    while done < 2 * size and (filled == empty).any():
        rounds = np.arange(done, min(2 * size, done + max(1, 4 * size // len(items))), dtype=np.uint64)[:, None]
        hashes = mix(items[None, :] ^ mix(rounds))
        spots = np.where(rounds < size, hashes % np.uint64(size), rounds - np.uint64(size))
        np.minimum.at(filled, spots.astype(np.int64).ravel(),
                      ((rounds << np.uint64(48)) | (hashes >> np.uint64(16))).ravel())
        done += len(rounds)
    return filled


def band_keys(filled: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One key per band of neighbouring coordinates."""
    keys = np.arange(bands, dtype=np.uint64)
    for column in filled[:bands * BAND_WIDTH].reshape(bands, -1).T:
        keys = mix(keys ^ column)
    return keys.view(np.int64)


def _sketch_rows(batches):
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            items = shingles(text.as_buffer() if text.is_valid else None)
            row = [doc_id.as_py(), len(items), 0, 0, None, None]
            if len(items):
                filled = sketch(items)
                row[2:] = [int(items.sum().view(np.int64)), int(mix(items).sum().view(np.int64)),
                           band_keys(filled), mix(filled).astype(np.uint8).tobytes()]
            rows.append(row)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(),) * 4 + (pa.list_(pa.int64()), pa.binary()))],
            ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"]) if rows else _no_sketches()


def two_bits(filled: np.ndarray) -> np.ndarray:
    """Two bits per coordinate: the packed low bits of all, then their high bits."""
    bits = mix(filled).astype(np.uint8)
    return np.packbits([bits & 1, bits >> 1 & 1], axis=1).view(np.uint64).ravel()


def two_bit_agreement(sketches: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Coordinates at which each row of ``sketches`` agrees with ``one``."""
    low, high = np.split(sketches ^ one, 2, axis=1)
    return LONG_COORDINATES - np.bitwise_count(low | high).sum(axis=1, dtype=np.int64)


def _long_sketch_rows(batches):
    for batch in batches:
        sets = [shingles(t.as_buffer() if t.is_valid else None) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([two_bits(sketch(s, LONG_COORDINATES)).tobytes() if len(s) else bytes(LONG_COORDINATES // 4)
                                        for s in sets], pa.binary())], ["doc_id", "sketch"])


def _no_sketches():
    return pa.RecordBatch.from_pylist([], pa.schema(
        [(n, pa.int64()) for n in ("doc_id", "n_shingles", "set_a", "set_b")]
        + [("bands", pa.list_(pa.int64())), ("sketch", pa.binary())]))


@F.pandas_udf(IntegerType())
def agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """Coordinates at which two sketches agree."""
    if not len(a):
        return pd.Series([], dtype="int32")
    left, right = (np.frombuffer(b"".join(s), np.uint8).reshape(len(s), -1) for s in (a, b))
    return pd.Series((left == right).sum(axis=1, dtype=np.int32))


def _similar_rows(batches):
    """Compare each text with the hub text that precedes it in (hub, part) order."""
    hub, hub_set = None, None
    for batch in batches:
        found = []
        for h, doc_id, text in zip(batch.column("hub").to_pylist(), batch.column("doc_id").to_pylist(),
                                   batch.column("text")):
            items = shingles(text.as_buffer() if text.is_valid else None)
            if h == doc_id:
                hub, hub_set = h, items
                continue
            assert h == hub
            common = len(np.intersect1d(items, hub_set, assume_unique=True))
            if 100 * common >= SIMILARITY * (len(items) + len(hub_set) - common):
                found.append((doc_id, h))
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def verified(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """The (hub, doc_id) ``pairs`` whose full shingle sets are similar enough, as edges (a, b).

    Each text travels to its hub's group; a hub with many partners is sent to
    several groups of bounded size.
    """
    parts = pairs.groupBy("hub").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("parts"))
    places = (pairs.join(parts, "hub").select("doc_id", "hub", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"))
              .unionByName(parts.select(F.col("hub").alias("doc_id"), "hub",
                                        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))))
    # Nothing bounds the number of pairs, so they are not to be broadcast.
    return (documents.select("doc_id", "text").join(places.hint("merge"), "doc_id")
            .repartition("hub", "part").sortWithinPartitions("hub", "part", F.col("doc_id") != F.col("hub"))
            .mapInArrow(_similar_rows, "a long, b long"))


def _across_blocks(batches, nearest_only: bool):
    """Likely pairs of different components within each pair of blocks of a band's
    bucket: all of them, or only each document's most similar partner.

    Rows come sorted by (band, low, high).  Most buckets are tiny, so a batch
    holds many of them; only the last one waits for the next batch.
    """
    waiting = None
    for batch in chain(batches, [None]):
        rows = batch if waiting is None else waiting if batch is None else pd.concat([waiting, batch])
        if rows is None or not len(rows):
            continue
        keys = rows[["band", "low", "high"]].to_numpy()
        borders = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1), batch is None])
        waiting = None if batch is None else rows.iloc[borders[-1]:]
        rows = rows.iloc[:borders[-1]]
        sketches = np.frombuffer(b"".join(rows.sketch), np.uint8 if nearest_only else np.uint64)
        sketches = sketches.reshape(len(rows), -1 if len(rows) else COORDINATES)
        ids, comps, blocks = (rows[c].to_numpy() for c in ("doc_id", "component", "block"))
        found = [np.empty((0, 2), np.int64)]
        bands = None if nearest_only or not len(rows) else np.stack(rows.bands)
        for begin, end in zip(borders[:-1], borders[1:]):
            band, low, high = keys[begin]
            pairs = _likely_partners(sketches[begin:end], ids[begin:end], comps[begin:end], blocks[begin:end],
                                     low, high, nearest_only)
            for i, at in pairs:
                if bands is not None:
                    # A pair is named in the first band it shares only.
                    shared = (bands[begin + at] == bands[begin + i]).argmax(axis=1)
                    at = at[bands[begin + i][shared] == band]
                one, others = ids[begin + i], ids[begin + at]
                found.append(np.column_stack([np.maximum(one, others), np.minimum(one, others)]))
        yield pd.DataFrame(np.concatenate(found), columns=["doc_id", "hub"]).drop_duplicates()


def _likely_partners(sketches, ids, comps, blocks, low, high, nearest_only):
    """Row of each document with partners in one pair of blocks, and the rows of its partners."""
    for i in np.arange(len(ids)) if nearest_only else np.flatnonzero(blocks == low):
        other = blocks == (high if blocks[i] == low else low)
        other &= comps != comps[i] if nearest_only or low != high else comps > comps[i]
        at = np.flatnonzero(other)
        if not len(at):
            continue
        if nearest_only:
            agreed = (sketches[at] == sketches[i]).sum(axis=1)
            at = at[[agreed.argmax()]] if agreed.max() >= LEAST_AGREEMENT else at[:0]
        else:
            at = at[two_bit_agreement(sketches[at], sketches[i]) >= LEAST_LONG_AGREEMENT]
        if len(at):
            yield i, at


def split_buckets(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Members of the buckets that hold several components, dealt to blocks of bounded size."""
    members = (buckets.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
               .withColumn("component", F.coalesce("component", "doc_id")))
    split = (members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
             .filter("low < high").select("band", "blocks"))
    return members.join(split, "band").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))


def unlinked_pairs(placed: DataFrame, sketches: DataFrame, nearest_only: bool) -> DataFrame:
    """Likely pairs (hub, doc_id) that share a split bucket but not yet a component.

    ``sketches`` are those of one byte per coordinate for the nearest partners, else the long ones.
    """
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (paired.select("band", "doc_id", "component", "block", F.least("block", "other").alias("low"),
                          F.greatest("block", "other").alias("high"))
            .join(sketches.select("doc_id", "sketch", *([] if nearest_only else ["bands"])), "doc_id")
            .repartition("band", "low", "high").sortWithinPartitions("band", "low", "high")
            .mapInPandas(partial(_across_blocks, nearest_only=nearest_only), "doc_id long, hub long").distinct())


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group ``documents`` (doc_id, text) whose five-word shingle sets have a
    similarity of at least 0.75.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable over
    links, itself included) and kept (whether it is that smallest document).

    Texts with equal sets are grouped first and one of them stands for all.
    In every bucket of every band, each document is then compared with the
    bucket's smallest one; next, again and again, with the most similar one of
    another component, until that joins nothing more.  Documents still apart get
    longer sketches, which tell texts that share a long passage from
    near-duplicates, and all their likely pairs are then compared.  So a large
    group of copies costs a few comparisons per member.  Null, empty and blank texts have no shingles and
    link with nothing; repeated doc_ids give one row each.
    """
    sketches = stored(documents.select("doc_id", "text").mapInArrow(_sketch_rows, SKETCH_SCHEMA), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = sketches.filter("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first_id"))
    first = stored(sketches.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
                   .dropDuplicates(["doc_id"]), "sketches")
    buckets = first.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    hubs = buckets.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).filter("n > 1").drop("n")
    buckets = stored(buckets.join(hubs, "band"), "buckets")
    # Only texts that share a bucket are ever compared; the others are read once more but not moved.
    documents = stored(sifted(documents.select("doc_id", "text"), "doc_id", sieve(buckets, "doc_id")).filter("_likely")
                       .select("doc_id", "text"), "candidates")

    one, other = first.select("doc_id", "sketch"), first.select(F.col("doc_id").alias("hub"), F.col("sketch").alias("hub_sketch"))
    pairs = (buckets.filter("doc_id <> hub").select("doc_id", "hub").distinct().join(one, "doc_id").join(other, "hub")
             .filter(agreement("sketch", "hub_sketch") >= LEAST_AGREEMENT).select("doc_id", "hub"))
    compared = stored(pairs, "pairs")
    edges = stored(verified(documents, compared), "links")
    while True:
        components = connected_components(edges)
        nearest = unlinked_pairs(split_buckets(buckets, components), first, nearest_only=True)
        nearest = stored(nearest.join(compared, ["doc_id", "hub"], "left_anti"), "pairs")
        more = stored(verified(documents, nearest), "links")
        edges, compared = edges.unionByName(more), compared.unionByName(nearest)
        if more.isEmpty():
            break
    apart = stored(split_buckets(buckets, components), "apart")
    longer = (documents.select("doc_id", "text").join(apart.select("doc_id").distinct(), "doc_id", "left_semi")
              .mapInArrow(_long_sketch_rows, "doc_id long, sketch binary").join(first.select("doc_id", "bands"), "doc_id"))
    rest = unlinked_pairs(apart, longer, nearest_only=False).join(compared, ["doc_id", "hub"], "left_anti")
    edges = edges.unionByName(verified(documents, stored(rest, "pairs")))
    components = connected_components(edges).withColumnRenamed("id", "first_id")

    groups = classes.join(components, "first_id", "left").withColumn("component", F.coalesce("component", "first_id"))
    return (sketches.select("doc_id", *same_set).join(groups, same_set, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document of the corpus."""
    return near_duplicates(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
