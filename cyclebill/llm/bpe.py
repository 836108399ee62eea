"""Token counts of a byte-level BPE vocabulary, without producing token ids."""

from __future__ import annotations

import heapq
import json
import math
import os
from collections.abc import Callable
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level vocabularies of this kind cut text before merging.
PIECES = regex.compile(r" ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                       r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Vocabulary files write bytes without a visible Latin-1 character as code points from 256 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SYMBOLS = {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in VISIBLE)}
#: Distinct words or pieces whose counts a worker remembers before it starts anew.
REMEMBERED = 1_000_000


def merge_pairs(symbols: list[str | None], rank: Callable[[tuple[str, str]], float | None]) -> int:
    """Merge adjacent symbols, lowest rank first and leftmost among equals, and return the number of merges.

    ``symbols`` is changed in place: a merge leaves the joined symbol at the
    left place and None at the right one.  Neighbours are linked, and a heap
    holds the ranked pairs; an entry whose pair has changed meanwhile is skipped.
    """
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (r := rank(pair)) is not None]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if j >= n or (symbols[i], symbols[j]) != pair:
            continue
        symbols[i], symbols[j] = pair[0] + pair[1], None
        merges += 1
        after[i] = after[j]
        if after[i] < n:
            before[after[i]] = i
            pair = symbols[i], symbols[after[i]]
            if (r := rank(pair)) is not None:
                heapq.heappush(heap, (r, i, pair))
        if before[i] >= 0:
            pair = symbols[before[i]], symbols[i]
            if (r := rank(pair)) is not None:
                heapq.heappush(heap, (r, before[i], pair))
    return merges


class Remembered(dict):
    """Results of a function by argument, at most ``limit`` of them: those not used lately are forgotten first."""

    def __init__(self, function: Callable[[str], float], limit: int = REMEMBERED):
        super().__init__()
        self.function, self.limit, self.older = function, limit, {}

    def __missing__(self, key: str) -> float:
        value = self.older.pop(key) if key in self.older else self.function(key)
        if len(self) >= self.limit // 2:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class TokenCounter:
    """Tokens per text for one vocabulary file; remembers the counts of words and pieces it has met."""

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as f:
            content = json.load(f)
        merges = (m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"])
        self.ranks = {tuple(m): k for k, m in enumerate(merges)}
        special = sorted((t["content"] for t in content["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pieces = Remembered(self.count_piece)
        self.words = Remembered(self.count_word)

    def count_piece(self, piece: str) -> int:
        symbols = list(piece.encode("utf-8", "replace").decode("latin-1").translate(BYTE_SYMBOLS))
        count = len(symbols)
        return count - merge_pairs(symbols, self.ranks.get)

    def count_text(self, text: str) -> int:
        return sum(map(self.pieces.__getitem__, PIECES.findall(text)))

    def count_word(self, word: str) -> float:
        """Tokens of a blank and ``word``; not a number where white space meets that
        blank, because such runs are cut by what surrounds them."""
        return math.nan if not word or word[0].isspace() or word[-1].isspace() else self.count_text(" " + word)

    def tokens(self, text: str | None) -> int:
        """Tokens of a whole text; a special string inside it is one token.

        A single blank between words always starts a piece, so most texts are
        the sum of their words; the others are cut as a whole.
        """
        total = 0
        parts = self.special.split(text or "") if self.special else [text or ""]
        for part in parts:
            first, *words = part.split(" ")
            count = math.nan if words and first[-1:].isspace() else sum(map(self.words.__getitem__, words))
            total += self.count_text(part) if count != count else self.count_text(first) + count
        return total + len(parts) - 1


@cache
def token_counter(vocabulary: str) -> TokenCounter:
    """The worker's counter for a vocabulary, kept from task to task."""
    return TokenCounter(vocabulary)


def count_tokens(documents: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) per document.

    ``vocabulary`` is the path of a byte-level BPE file in the JSON format of
    the tokenizers library, present on every worker.  Null and empty texts have
    no bytes and no tokens; every input row gives one row.
    """
    def counts(batches):
        counter = token_counter(vocabulary)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.array([counter.tokens(t.as_py()) for t in batch.column(2)], pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    rows = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return (rows.mapInArrow(counts, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document of the corpus."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"),
                        os.path.join(folder, "byte_bpe_50k.json"))
