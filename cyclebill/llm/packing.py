"""Token ids packed into fixed-length training rows."""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from cyclebill.llm.bpe import Remembered

#: How byte-level rank files of this kind cut text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens packed together; a task holds no more than this and one batch of texts.
WINDOW_TOKENS = 4_000_000

PACKED_SCHEMA = ("token_ids binary, n_tokens int, segment_ends array<int>, position_resets array<int>, "
                 "doc_ids array<long>, parts array<int>")
PACKED_TYPES = pa.schema([("token_ids", pa.binary()), ("n_tokens", pa.int32()), ("segment_ends", pa.list_(pa.int32())),
                          ("position_resets", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64())), ("parts", pa.list_(pa.int32()))])


class TokenIds:
    """Little-endian 32-bit token ids of texts, from a file of byte-level BPE ranks."""

    def __init__(self, vocabulary: str):
        with open(vocabulary, "rb") as f:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.words = Remembered(lambda word: self.encode_whole(" " + word))

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<i4").tobytes()

    def encode(self, text: str) -> bytes:
        """A blank before a word starts a new piece unless other white space meets it, so words are looked up one by one."""
        first, *words = text.split(" ")
        if any(not w or w[0].isspace() or w[-1].isspace() for w in words) or first[-1:].isspace():
            return self.encode_whole(text)
        return self.encode_whole(first) + b"".join(map(self.words.__getitem__, words))


@cache
def token_ids(vocabulary: str) -> TokenIds:
    """The worker's encoder for a vocabulary, kept from task to task."""
    return TokenIds(vocabulary)


class OpenRows:
    """Rows with room left, found by best fit.

    A segment tree over all capacities counts the open rows with each; going
    up and down it finds the smallest capacity that holds a segment.
    """

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows = defaultdict(list)

    def _count(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, row: int, capacity: int) -> None:
        self.rows[capacity].append(row)
        self._count(capacity, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the fullest row with room for ``size``, and its capacity."""
        node = size + self.leaves
        while not self.counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._count(capacity, -1)
        return self.rows[capacity].pop(), capacity


def pack(sizes: list[int], length: int) -> list[list[int]]:
    """Indices of ``sizes`` (1 to ``length``) per row, by best fit in decreasing order."""
    packed, free = [], OpenRows(length)
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        found = free.take(sizes[k])
        row, capacity = found or (len(packed), length)
        if not found:
            packed.append([])
        packed[row].append(k)
        free.put(row, capacity - sizes[k])
    return packed


def pack_documents(documents: DataFrame, vocabulary: str, length: int = 2048, padding: int = 0) -> DataFrame:
    """Rows of exactly ``length`` token ids made of whole texts or, for longer ones, of their parts.

    ``vocabulary`` is the path of a file of byte-level BPE ranks on every
    worker.  Per row: token_ids (32-bit little-endian, ``padding`` at the end),
    n_tokens (without padding), segment_ends (cumulative lengths, from 0),
    position_resets (where positions start again at 0), and doc_ids and parts
    (of each segment).  A text's parts in order are its tokens; null and empty
    texts have none.  A text without an id is packed too; its doc_id stays null.  Packing takes place within each input partition, so
    nothing is shuffled.
    """
    def rows(segments: list[tuple[int | None, int, bytes]]) -> pa.RecordBatch:
        out = []
        for row in pack([len(ids) // 4 for _, _, ids in segments], length):
            chosen = [segments[k] for k in row]
            ends = np.cumsum([0] + [len(ids) // 4 for _, _, ids in chosen]).tolist()
            ids = b"".join(ids for _, _, ids in chosen) + np.full(length - ends[-1], padding, "<i4").tobytes()
            out.append((ids, ends[-1], ends, ends[:-1], [d for d, _, _ in chosen], [p for _, p, _ in chosen]))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), PACKED_TYPES.types)], schema=PACKED_TYPES)

    def packed(batches):
        encoder = token_ids(vocabulary)
        segments, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encoder.encode(text) if text else b""
                segments.extend((doc_id, k, ids[at:at + 4 * length]) for k, at in enumerate(range(0, len(ids), 4 * length)))
                held += len(ids) // 4
                if held >= WINDOW_TOKENS:
                    yield rows(segments)
                    segments, held = [], 0
        if segments:
            yield rows(segments)

    return documents.select("doc_id", "text").mapInArrow(packed, PACKED_SCHEMA)


def packed_corpus(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The whole corpus as packed training rows."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"),
                          os.path.join(folder, "byte_bpe_50k.tiktoken"))
