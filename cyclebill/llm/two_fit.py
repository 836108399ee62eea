"""Pack token sequences by best two fit, over counts of equal lengths."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cyclebill.llm.bpe import BYTE_SYMBOLS, Remembered
from cyclebill.llm.storage import stored

#: Words of these characters are the same in composed form, hold no special string, and are cut as below.
PLAIN = re.compile(r"[\n!-;=-~À-ÖØ-öø-ÿ]+")
#: How vocabularies of this kind cut lower-case text before merging.
PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")

PIECES_SCHEMA = "doc_id long, piece int, start long, length int, token_ids binary, ids_crc32 long, slice int, place long"


class WordIds:
    """Little-endian 32-bit token ids of texts, for a vocabulary that drops white space, so that words are independent."""

    def __init__(self, vocabulary: str):
        self.library = Tokenizer.from_file(vocabulary)
        self.model = self.library.model
        self.words = Remembered(self.encode_word)

    def encode_word(self, word: str) -> bytes:
        """Ids of a word; most words go straight to the merges, which takes half the time."""
        if not PLAIN.fullmatch(word):
            return array("I", self.library.encode(word, add_special_tokens=False).ids).tobytes()
        parts = (part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_SYMBOLS) for part in PARTS.findall(word.lower()))
        return array("I", [token.id for part in parts for token in self.model.tokenize(part)]).tobytes()

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.words.__getitem__, (text or "").split(" ")))


@cache
def word_ids(vocabulary: str) -> WordIds:
    """The worker's encoder for a vocabulary, kept from task to task."""
    return WordIds(vocabulary)


def fill_bin(left: np.ndarray, room: int) -> dict[int, int]:
    """How many pieces of each length go into one bin; ``left[n]`` pieces of length n are unpacked.

    The bin is filled with the longest piece that fits, again and again.  Then
    its shortest piece gives way to two unpacked ones if those fill the gap
    that it leaves more tightly.
    """
    taken: dict[int, int] = {}
    free = left[:room + 1].copy()
    gap = room
    while len(fitting := np.flatnonzero(free[:gap + 1])):
        longest = int(fitting[-1])
        taken[longest] = min(int(free[longest]), gap // longest)
        free[longest] -= taken[longest]
        gap -= taken[longest] * longest
    if gap and taken:
        shortest = min(taken)
        gap += shortest
        first = np.flatnonzero(free[:gap + 1])
        # The longest unpacked piece up to each length, to find the best partner of every first piece.
        upto = np.maximum.accumulate(np.where(free[:gap + 1] > 0, np.arange(gap + 1), 0))
        second = upto[gap - first]
        alone = (second == first) & (free[first] < 2)
        second[alone] = upto[np.maximum(first[alone] - 1, 0)]
        both = np.where(second > 0, first + second, 0)
        if len(both) and both.max() > shortest:
            best = int(both.argmax())
            taken[shortest] -= 1
            for n in (int(first[best]), int(second[best])):
                taken[n] = taken.get(n, 0) + 1
    return {n: times for n, times in sorted(taken.items(), reverse=True) if times}


def pack_lengths(counts: np.ndarray, room: int) -> list[tuple[dict[int, int], int]]:
    """Fillings of bins and how many bins get each, for ``counts[n]`` pieces of length n (1 to ``room``).

    Pieces of one length are alike, so a filling is repeated while there are
    pieces for it.  The work depends on the number of lengths, not of pieces.
    """
    left, packed = counts.astype(np.int64), []
    while left.any():
        filling = fill_bin(left, room)
        bins = min(int(left[n]) // times for n, times in filling.items())
        for n, times in filling.items():
            left[n] -= bins * times
        packed.append((filling, bins))
    return packed


def places(packed: list[tuple[dict[int, int], int]]) -> pd.DataFrame:
    """For runs of pieces of one length: the first piece's number, pieces per bin, and where the first one goes."""
    rows, first_bin, used = [], 0, {}
    for filling, bins in packed:
        offset = 0
        for n, times in filling.items():
            rows.append((n, used.get(n, 0), times, first_bin, offset))
            used[n] = used.get(n, 0) + bins * times
            offset += n * times
        first_bin += bins
    return pd.DataFrame(rows, columns=["length", "first", "times", "bin", "offset"]).sort_values(["length", "first"], ignore_index=True)


def cut_documents(documents: DataFrame, vocabulary: str, room: int, end_id: int) -> DataFrame:
    """Token ids of all documents in pieces of at most ``room``, numbered per task and length."""
    def pieces(batches):
        encoder, task = word_ids(vocabulary), TaskContext.get().partitionId()
        seen = np.zeros(room + 1, np.int64)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * room)):
                    part = ids[at:at + 4 * room]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part, zlib.crc32(part), task, int(seen[len(part) // 4])))
                    seen[len(part) // 4] += 1
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int32(), pa.int64())
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             [c.split()[0] for c in PIECES_SCHEMA.split(", ")])

    return documents.select("doc_id", "text").mapInArrow(pieces, PIECES_SCHEMA)


def pack_two_fit(documents: DataFrame, vocabulary: str, room: int = 2048, end_id: int = 0) -> DataFrame:
    """Place the token ids of all ``documents`` (doc_id, text) in sequences of at most ``room`` tokens.

    ``vocabulary`` is a file of the tokenizers library, on every worker, whose
    words are independent.  Each document ends with ``end_id``; null and empty
    texts consist of it alone.  Only documents longer than ``room`` are cut.
    Returns per piece: doc_id, piece (from 0), start (the document's tokens
    before it), length, token_ids (little-endian 32 bits), ids_crc32 (of
    token_ids), sequence_id and offset (its place there, without gaps).

    Lengths are packed as counts, at most ``room`` numbers for any amount of
    text.  Pieces then take the places of their length in the order of their
    numbers; token ids are not shuffled for that.
    """
    cut = stored(cut_documents(documents, vocabulary, room, end_id), "pieces")
    slices = stored(cut.groupBy("length", "slice").agg(F.count("*").alias("n")), "slices")
    counts = np.zeros(room + 1, np.int64)
    for r in slices.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[r["length"]] = r.n
    table = places(pack_lengths(counts, room))
    shared = documents.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        runs = shared.value
        keys = (runs.length.to_numpy(np.int64) << 48) + runs["first"].to_numpy()
        run = runs.iloc[np.searchsorted(keys, (length.to_numpy(np.int64) << 48) + number.to_numpy(), side="right") - 1]
        before = number.to_numpy() - run["first"].to_numpy()
        times = run.times.to_numpy()
        return pd.DataFrame({"sequence_id": run.bin.to_numpy() + before // times,
                             "offset": run.offset.to_numpy() + before % times * length.to_numpy()})

    earlier = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.select("length", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (cut.join(before, ["length", "slice"]).withColumn("_at", placed("length", F.col("before") + F.col("place")))
            .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "token_ids", "ids_crc32",
                    "_at.sequence_id", "_at.offset"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document of the corpus is packed."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_two_fit(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"),
                        os.path.join(folder, "word_bpe_49k.json")).drop("token_ids")
