"""Align the tokens that two tokenizers make of the same texts."""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebill.llm.bpe import BYTE_SYMBOLS, Remembered
from cyclebill.llm.packing import PATTERN
from cyclebill.llm.storage import stored

#: Windows that a worker remembers before it starts anew; an entry takes a quarter of a kilobyte.
WINDOWS = 400_000
#: Texts aligned at a time, and texts whose links are counted at a time.
ROWS, LINKED_ROWS = 500, 2500

ALIGNED_SCHEMA = "doc_id long, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
SUMMARY_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, a_linked binary, b_linked binary"


class TokenBytes:
    """What the tokens of a vocabulary spell: bytes, their number, and whether they start with a blank."""

    def __init__(self, spelled: list[bytes]):
        self.spelled = spelled
        self.lengths = [len(s) for s in spelled]
        self.sizes = np.array(self.lengths, np.int64)
        self.blank = np.array([s[:1] == b" " for s in spelled])


class TokenizerPair:
    """A byte-level vocabulary (a) and a SentencePiece model (b), both applied to a text after one blank.

    The ids of the byte-level vocabulary follow the order of its merges.
    """

    def __init__(self, byte_vocabulary: str, piece_model: str):
        as_bytes = {s: b for b, s in BYTE_SYMBOLS.items()} | {chr(b): b for b in range(256) if b not in BYTE_SYMBOLS}
        with open(byte_vocabulary, encoding="utf-8") as f:
            content = json.load(f)
        special = {t["content"] for t in content["added_tokens"]}
        ranks = {bytes(as_bytes[c] for c in token): k for token, k in content["model"]["vocab"].items() if token not in special}
        self.byte_encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a = TokenBytes([token for token, _ in sorted(ranks.items(), key=lambda item: item[1])])
        self.pieces = model = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        names = map(model.id_to_piece, range(model.get_piece_size()))
        self.b = TokenBytes([bytes([int(name[1:-1], 16)]) if model.is_byte(k) else name.replace("▁", " ").encode()
                             for k, name in enumerate(names)])
        self.windows = Remembered(self.align_window, WINDOWS)
        self.results: dict[tuple, tuple] = {}

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the whole text in both vocabularies; none if the pieces do not spell it.  Byte-level tokens spell any text."""
        if text:
            b = self.pieces.encode(text)
            if b"".join(map(self.b.spelled.__getitem__, b)) == f" {text}".encode("utf-8", "replace"):
                a = self.byte_encoding.encode_to_numpy(f" {text}", disallowed_special=())
                return a.astype(np.int32), np.array(b, np.int32)
        return np.empty(0, np.int32), np.empty(0, np.int32)

    def align_window(self, window: tuple[bytes, bytes]) -> tuple[bytes, bytes]:
        """Tokens up to each shared end of a window's two id sequences."""
        a, b = (array("i", ids) for ids in window)
        sizes_a, sizes_b = self.a.lengths, self.b.lengths
        at_a = at_b = end_a = end_b = 0
        ends = array("i"), array("i")
        while at_a < len(a) or at_b < len(b):
            if end_a <= end_b:
                end_a += sizes_a[a[at_a]]
                at_a += 1
            else:
                end_b += sizes_b[b[at_b]]
                at_b += 1
            if end_a == end_b:
                ends[0].append(at_a)
                ends[1].append(at_b)
        found = ends[0].tobytes(), ends[1].tobytes()
        # Most windows have one of a few results, kept once.
        return self.results.setdefault(found, found) if len(a) + len(b) < 9 else found

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of either side up to each shared end, for two id sequences that spell the same.

        Where tokens that start with a blank begin at the same byte on both
        sides, the tokens before them end together.  Those places cut the
        sequences into windows, short and often repeated, which are aligned
        once per pair of id sequences.
        """
        if not len(a):
            return a, b
        starts_a, starts_b = (np.cumsum(side.sizes[ids]) - side.sizes[ids] for side, ids in ((self.a, a), (self.b, b)))
        anchors = np.zeros(starts_a[-1] + 1, bool)
        anchors[starts_a[self.a.blank[a]]] = True
        at_b = np.flatnonzero(self.b.blank[b] & (starts_b <= starts_a[-1]) & anchors[np.minimum(starts_b, starts_a[-1])])
        at_a = np.searchsorted(starts_a, starts_b[at_b])
        at_a, at_b = np.append(at_a, len(a)), np.append(at_b, len(b))
        ids_a, ids_b = a.tobytes(), b.tobytes()
        cuts_a, cuts_b = (at_a * 4).tolist(), (at_b * 4).tolist()
        windows = self.windows
        found = [windows[ids_a[i:j], ids_b[k:m]] for i, j, k, m in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:])]
        groups = [len(ends) // 4 for ends, _ in found]
        return tuple((np.frombuffer(b"".join(ends), np.int32) + np.repeat(at[:-1], groups)).astype(np.int32)
                     for ends, at in zip(zip(*found), (at_a, at_b)))


@cache
def tokenizer_pair(byte_vocabulary: str, piece_model: str) -> TokenizerPair:
    """The worker's tokenizers, kept from task to task."""
    return TokenizerPair(byte_vocabulary, piece_model)


def _parts(batches, rows: int):
    """The batches in parts of at most ``rows`` rows, which bounds what a worker holds."""
    for batch in batches:
        yield from (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def _aligned(batches, pair: TokenizerPair):
    """Of a few texts at a time: their ids, the token ids of both sides, and the tokens of both sides per group."""
    for rows in _parts(batches, ROWS):
        ids = [pair.encode(text.as_py()) for text in rows.column(1)]
        yield rows.column(0), ids, [tuple(np.diff(ends, prepend=np.int32(0)) for ends in pair.align(a, b)) for a, b in ids]


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(x) for x in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *arrays])))


def align_tokens(documents: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Token ids of each text in both vocabularies and where they can be cut together.

    Returns doc_id, a_ids and b_ids (of the text after one blank, special
    strings being plain text), a_sizes and b_sizes: the tokens on either side in
    each group, the smallest stretches that both sides spell with whole tokens.
    Null and empty texts, and texts that one vocabulary does not spell exactly,
    have no tokens.  Both files must be on every worker.
    """
    def rows(batches):
        for doc_ids, ids, sizes in _aligned(batches, tokenizer_pair(byte_vocabulary, piece_model)):
            yield pa.RecordBatch.from_arrays([doc_ids, *(_lists([x[k] for x in found]) for found in (ids, sizes) for k in (0, 1))],
                                             [c.split()[0] for c in ALIGNED_SCHEMA.split(", ")])

    return documents.select("doc_id", "text").mapInArrow(rows, ALIGNED_SCHEMA)


def _linked(batch: pa.RecordBatch) -> np.ndarray:
    """The links of a batch in order, each as the a id followed by 32 bits of the b id."""
    n = sum(batch.column("n_groups").to_pylist())
    a, b = (b"".join(batch.column(c).to_pylist()) for c in ("a_linked", "b_linked"))
    a, b = (np.frombuffer(ids, f"<u{len(ids) // n if n else 4}").astype(np.int64) for ids in (a, b))
    return a << 32 | b


def count_links(summaries: DataFrame) -> DataFrame:
    """a_id, b_id and n: how often the two tokens end together in all texts.

    Of two tokens that end together one spells the end of the other, so there
    are at most as many pairs as the tokens of both vocabularies have bytes.
    """
    def pairs(batches):
        for batch in _parts(batches, LINKED_ROWS):
            codes, n = np.unique(_linked(batch), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array((codes >> 32).astype(np.int32)), pa.array((codes & 0xFFFFFFFF).astype(np.int32)),
                                              pa.array(n.astype(np.int64))], ["a_id", "b_id", "n"])

    return (summaries.select("n_groups", "a_linked", "b_linked").mapInArrow(pairs, "a_id int, b_id int, n long")
            .groupBy("a_id", "b_id").agg(F.sum("n").alias("n")))


@cache
def _written_ids(size: int) -> list[str]:
    """Ids below ``size`` with a comma, a bar and a semicolon behind them."""
    return [f"{k}{mark}" for mark in ",|;" for k in range(size)]


def _group_text(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> str:
    """The groups as text: a ids, a bar and b ids, with commas between ids and semicolons between groups."""
    size = 1 << int(max(a.max(), b.max())).bit_length()
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    a, b = a.astype(np.int64), b.astype(np.int64)
    a[a_ends - 1] += size
    b[b_ends - 1] += 2 * size
    # Before an a token stand the b tokens of earlier groups, before a b token also the a tokens of its own.
    before_a = np.repeat(b_ends - b_sizes, a_sizes)
    before_b = np.repeat(a_ends, b_sizes)
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + before_a], codes[np.arange(len(b)) + before_b] = a, b
    return "".join(map(_written_ids(size).__getitem__, codes.tolist()))[:-1]


def alignment_summaries(documents: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Per text, from its alignment: doc_id, n_a, n_b (tokens), n_groups, groups_sha256 (of the groups
    written as text; empty without tokens), and the ids of the tokens that end together (a_linked,
    b_linked), in two bytes each where the vocabulary allows it."""
    def rows(batches):
        pair = tokenizer_pair(byte_vocabulary, piece_model)
        kinds = ["<u2" if len(side.spelled) <= 1 << 16 else "<u4" for side in (pair.a, pair.b)]
        for doc_ids, ids, sizes in _aligned(batches, pair):
            linked = [[tokens[np.cumsum(n) - 1].astype(kind).tobytes() for tokens, n, kind in zip(*both, kinds)] for both in zip(ids, sizes)]
            texts = [hashlib.sha256(_group_text(*i, *n).encode()).hexdigest() if len(i[0]) else "" for i, n in zip(ids, sizes)]
            counts = [[len(i[0]) for i in ids], [len(i[1]) for i in ids], [len(n[0]) for n in sizes]]
            yield pa.RecordBatch.from_arrays(
                [doc_ids, *(pa.array(c, pa.int64()) for c in counts), pa.array(texts, pa.string()),
                 *(pa.array([x[k] for x in linked], pa.binary()) for k in (0, 1))], [c.split()[0] for c in SUMMARY_SCHEMA.split(", ")])

    return documents.select("doc_id", "text").mapInArrow(rows, SUMMARY_SCHEMA)


def alignment_digests(documents: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """How the tokens of each text align: doc_id, n_a, n_b, n_groups, n_links (tokens that end together),
    n_best (links as frequent in the whole corpus as any other of their b token), count_sum (of the
    links' frequencies) and groups_sha256.  See ``align_tokens`` for texts without tokens."""
    summaries = stored(alignment_summaries(documents, byte_vocabulary, piece_model), "alignments")
    counts = count_links(summaries).toPandas()
    codes = counts.a_id.to_numpy(np.int64) << 32 | counts.b_id.to_numpy(np.int64)
    order = np.argsort(codes)
    best = counts.n.eq(counts.groupby("b_id").n.transform("max")).to_numpy(bool)
    shared = documents.sparkSession.sparkContext.broadcast((codes[order], counts.n.to_numpy(np.int64)[order], best[order]))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def digests(batches):
        codes, n, best = shared.value
        for batch in _parts(batches, LINKED_ROWS):
            at = np.searchsorted(codes, _linked(batch))
            ends = np.cumsum([0] + batch.column("n_groups").to_pylist())
            found = [np.diff(np.append(0, np.cumsum(values[at]))[ends]) if len(at) else np.zeros(batch.num_rows, np.int64)
                     for values in (best.astype(np.int64), n)]
            kept = [batch.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_groups")]
            yield pa.RecordBatch.from_arrays([*kept, *(pa.array(x, pa.int64()) for x in found), batch.column("groups_sha256")], columns)

    return summaries.mapInArrow(digests, ", ".join(f"{c} long" for c in columns[:-1]) + ", groups_sha256 string")


def document_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the alignment of every document of the corpus."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return alignment_digests(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"),
                             os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
