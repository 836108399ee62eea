"""SentencePiece encoding as a path search that can start anywhere in a text.

A sequence of pieces is the BPE encoding of its text exactly if every two
neighbours are the encoding of theirs.  Encoding is therefore a search for the
one path of fitting neighbours, a max-plus recurrence with weights 0 (fits) and
minus infinity.  What a stretch of text does to the piece that reaches into it
is a transfer matrix; matrices of neighbouring stretches combine associatively,
so a giant document is encoded in chunks on many executors.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import cache, partial

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebill.llm.bpe import Remembered, merge_pairs
from cyclebill.llm.storage import stored

BLANK = "▁"
#: Texts longer than this are encoded in chunks of this many characters.
CHUNK = 50_000
#: Texts encoded at a time, and encoded parts of words and pairs of neighbours that a worker remembers: together they
#: bound its memory, which it keeps while other steps run.
ENCODED_ROWS, REMEMBERED_PARTS, REMEMBERED_PAIRS = 256, 500_000, 500_000
NEVER = -np.inf
LETTER = "[A-Za-zÀ-ÿ]"


class PieceModel:
    """Pieces of a SentencePiece BPE model and the path search over them."""

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        n = self.library.get_piece_size()
        plain = [k for k in range(n) if not (self.library.is_byte(k) or self.library.is_control(k) or self.library.is_unknown(k))]
        self.ids = {self.library.id_to_piece(k): k for k in plain}
        self.ranks = {piece: -self.library.get_score(k) for piece, k in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.beginnings = {piece[:k] for piece in self.ids for k in range(1, len(piece))}
        self.prefixes = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in self.ids:
            self.prefixes.add_word(piece)
        self.longest = max(map(len, self.ids))
        self.spelled = [b""] * n
        for piece, k in self.ids.items():
            self.spelled[k] = piece.replace(BLANK, " ").encode()
        for b, k in enumerate(self.bytes):
            self.spelled[k] = bytes([b])
        # Both are asked with one string, the length of the piece before and then the text: a tuple of strings takes thrice
        # the memory.
        self.neighbours = Remembered(self._fit, REMEMBERED_PAIRS)
        self.fitting = Remembered(self._fitting, REMEMBERED_PAIRS)
        self.lengths: dict[tuple[int, ...], tuple[int, ...]] = {}  # one object for equal answers, of which there are few
        self.codes = Remembered(lambda piece: array("i", self.spell(piece)).tobytes(), REMEMBERED_PARTS)
        # No piece holds a blank after another character, and some marks are joined to no letter before them: texts are
        # cut there into independent parts, few of them different.
        marks = "".join(c for c in string.punctuation + "\n" if not any(re.search(LETTER + re.escape(c), p) for p in self.ids))
        self.cuts = re.compile(f"(?<=[^{BLANK}])(?={BLANK})" + (f"|(?<={LETTER})(?=[{re.escape(marks)}])" if marks else ""))
        self.parts = Remembered(lambda part: b"".join(map(self.codes.__getitem__, self.path(part))), REMEMBERED_PARTS)

    def _fit(self, pair: str) -> bool:
        """Whether two neighbouring pieces are the encoding of their text."""
        border, symbols = ord(pair[0]) + 1, list(pair[1:])
        merge_pairs(symbols, lambda p: self.ranks.get(p[0] + p[1]))
        return [s for s in symbols if s is not None] == [pair[1:border], pair[border:]]

    def normalized(self, text: str) -> str:
        return self.library.normalize(text)

    def walk(self, text: str, entry: tuple[int, int], stop: int) -> dict[int, int]:
        """Start of the last piece by its end, for all paths on from the piece ``entry`` (start, end)
        over pieces that start before ``stop``."""
        ids, beginnings, neighbours = self.ids, self.beginnings, self.neighbours
        last = {entry[1]: entry[0]}
        for start in range(entry[1], stop):
            if start not in last:
                continue
            before = text[last[start]:start]
            for end in range(start + 1, min(start + self.longest, len(text)) + 1):
                piece = text[start:end]
                if end not in last and (piece in ids or end == start + 1) and (not before or neighbours[chr(len(before)) + before + piece]):
                    last[end] = start
                if piece not in beginnings:
                    break
        return last

    def _fitting(self, place: str) -> tuple[int, ...]:
        """Lengths of the pieces that can follow the piece before, longest first."""
        border = ord(place[0]) + 1
        fitting = tuple(n for n in range(len(place) - border, 0, -1) if (n == 1 or place[border:border + n] in self.ids)
                        and (border == 1 or self.neighbours[place[:border + n]]))
        return self.lengths.setdefault(fitting, fitting)

    def path(self, text: str) -> list[str]:
        """The one path of pieces through a whole text, trying the longest next piece first.

        Only one path leads to any place, so no place is entered twice.
        """
        fitting, ahead, longest = self.fitting, self.prefixes.longest_prefix, self.longest
        at, n, before, pieces, untried, entered = 0, 0, "", [], [], set()
        while at < len(text):
            untried.append(iter(fitting[chr(n) + before + text[at:at + (ahead(text[at:at + longest]) or 1)]]))
            while (n := next(untried[-1], None)) is None or at + n in entered:
                if n is None:
                    untried.pop()
                    at -= len(pieces.pop())
            before = text[at:at + n]
            at += n
            pieces.append(before)
            entered.add(at)
        return pieces

    def spell(self, piece: str) -> list[int]:
        """A piece's id, or those of its bytes if it is an unknown character."""
        return [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode("utf-8", "replace")]

    def piece_ids(self, last: dict[int, int], text: str, end: int, begin: int = 0) -> np.ndarray:
        """Ids of the pieces between ``begin`` and ``end``, followed back from the end; unknown characters become bytes."""
        found = []
        while end > begin:
            found.append(self.spell(text[last[end]:end]))
            end = last[end]
        return np.array([k for ids in reversed(found) for k in ids], np.int32)

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of a text."""
        return np.frombuffer(b"".join(map(self.parts.__getitem__, self.cuts.split(self.normalized(text or "")))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the blank that encoding puts in front."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")

    def states(self, text: str, at: int) -> list[tuple[int, int]]:
        """Pieces (start, end) that start before ``at`` and end there or later; at either end of the text, only its limit."""
        if at <= 0:
            return [(0, 0)]
        return [(s, e) for s in range(max(0, at - self.longest), at) for e in range(at, min(s + self.longest, len(text)) + 1)
                if e == s + 1 or text[s:e] in self.ids]

    def transfer(self, text: str, begin: int, end: int) -> np.ndarray:
        """0 where a piece at ``begin`` leads to a piece at ``end``, else minus infinity."""
        exits = self.states(text, end)
        rows = [self.walk(text, entry, end) for entry in self.states(text, begin)]
        return np.array([[0.0 if last.get(e) == s else NEVER for s, e in exits] for last in rows])


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Max-plus product of two transfer matrices."""
    return (first[:, :, None] + second[None, :, :]).max(axis=1)


def border_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at each border of the chunks on the one path through all of them."""
    reached = [np.zeros((1, 1))]
    for matrix in matrices:
        reached.append(combine(reached[-1], matrix))
    states = [int(reached[-1][0].argmax())]
    for before, matrix in zip(reversed(reached[:-1]), reversed(matrices)):
        states.append(int((before[0] + matrix[:, states[-1]]).argmax()))
    return states[::-1]


@cache
def piece_model(path: str) -> PieceModel:
    """The worker's model, kept from task to task."""
    return PieceModel(path)


def _encode_rows(batches, model_path: str):
    """Encode whole texts, a few rows at a time: the ids take more memory than their texts."""
    model = piece_model(model_path)
    for batch in batches:
        for start in range(0, batch.num_rows, ENCODED_ROWS):
            rows = batch.slice(start, ENCODED_ROWS)
            texts = rows.column(1).to_pylist()
            ids = [model.encode(t) for t in texts]
            yield encoded(rows.column(0), ids, [model.decode(i) == (t or "") for i, t in zip(ids, texts)])


def encode_pieces(documents: DataFrame, model_path: str, chunk: int = CHUNK) -> DataFrame:
    """doc_id, piece_ids, and restored (whether decoding gives the text back) per document.

    ``model_path`` is a SentencePiece BPE model on every worker; the ids are
    those the library gives, without begin and end pieces.  Null and empty
    texts have no pieces.  Texts of more than ``chunk`` characters are cut,
    the transfer matrix of each chunk is computed on its own, the matrices of a
    text are chained to find the piece at every border, and each chunk is then
    followed back independently.
    """
    def cut(batches):
        model = piece_model(model_path)
        for batch in batches:
            for doc_id, row, text in zip(batch.doc_id, batch.row, batch.text):
                text = model.normalized(text)
                starts = range(0, len(text), chunk)
                yield pd.DataFrame([(doc_id, row, k, min(at, model.longest), min(chunk, len(text) - at),
                                     text[max(0, at - model.longest):at + chunk + model.longest]) for k, at in enumerate(starts)],
                                   columns=["doc_id", "row", "chunk", "before", "size", "text"])

    def matrices(batches):
        model = piece_model(model_path)
        for batch in batches:
            made = [model.transfer(t, b, b + n) for t, b, n in zip(batch.text, batch.before, batch["size"])]
            yield pd.DataFrame({"row": batch.row, "chunk": batch.chunk, "states": [len(m) for m in made],
                                "matrix": [m.ravel().tolist() for m in made]})

    def chain(group):
        group = group.sort_values("chunk")
        states = border_states([np.array(m).reshape(n, -1) for m, n in zip(group.matrix, group.states)])
        return pd.DataFrame({"row": group.row, "chunk": group.chunk, "entry": states[:-1], "exit": states[1:]})

    def follow(batches):
        model = piece_model(model_path)
        for batch in batches:
            ids = []
            for text, begin, size, entry, leave in zip(batch.text, batch.before, batch["size"], batch.entry, batch.exit):
                first, last = model.states(text, begin)[entry], model.states(text, begin + size)[leave]
                ids.append(model.piece_ids(model.walk(text, first, begin + size), text, last[1], first[1]))
            yield batch[["doc_id", "row", "chunk"]].assign(ids=ids)

    def restored(batches):
        model = piece_model(model_path)
        for batch in batches:
            for k in range(batch.num_rows):
                ids = batch.column(1)[k].values.to_numpy(zero_copy_only=False)
                yield encoded(batch.column(0).slice(k, 1), [ids], [model.decode(ids) == batch.column(2)[k].as_py()])

    schema = "doc_id long, piece_ids array<int>, restored boolean"
    texts = documents.select("doc_id", "text")
    giant = F.coalesce(F.char_length("text"), F.lit(0)) > chunk
    short = texts.filter(~giant).mapInArrow(partial(_encode_rows, model_path=model_path), schema)
    numbered = stored(texts.filter(giant).withColumn("row", F.monotonically_increasing_id()), "giants")
    chunks = stored(numbered.mapInPandas(cut, "doc_id long, row long, chunk int, before int, size int, text string")
                    .repartition("row", "chunk"), "chunks")
    borders = (chunks.mapInPandas(matrices, "row long, chunk int, states int, matrix array<double>")
               .groupBy("row").applyInPandas(chain, "row long, chunk int, entry int, exit int"))
    followed = (chunks.join(borders, ["row", "chunk"]).mapInPandas(follow, "doc_id long, row long, chunk int, ids array<int>")
                .groupBy("row").agg(F.flatten(F.array_sort(F.collect_list(F.struct("chunk", "ids")))["ids"]).alias("piece_ids")))
    long = numbered.join(followed, "row").select("doc_id", "piece_ids", "text").mapInArrow(restored, schema)
    return short.unionByName(long)


def encoded(doc_ids, ids: list[np.ndarray], restored: list[bool]) -> pa.RecordBatch:
    ends = np.cumsum([0] + [len(i) for i in ids]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
    return pa.RecordBatch.from_arrays([doc_ids, lists, pa.array(restored, pa.bool_())], ["doc_id", "piece_ids", "restored"])


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document of the corpus."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_pieces(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"),
                         os.path.join(folder, "piece_bpe_32k.model"))
