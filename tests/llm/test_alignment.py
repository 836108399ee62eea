"""Alignment of two tokenizers compared with a plain version, on texts made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from cyclebill.llm import alignment
from cyclebill.llm.bpe import BYTE_SYMBOLS


def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_tokens(text):
    """(id, end) of each token on both sides, or nothing, with the libraries alone."""
    first, second = paths()
    a = Tokenizer.from_file(first)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=second)
    symbols = {s: x for x, s in BYTE_SYMBOLS.items()}
    if not text:
        return [], []
    left = [(i, bytes(symbols.get(c, ord(c)) for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
             for i in b.encode(text)]
    if any(b"".join(x for _, x in side) != f" {text}".encode() for side in (left, right)):
        return [], []
    out = []
    for side in (left, right):
        at, ends = 0, []
        for i, x in side:
            at += len(x)
            ends.append((i, at))
        out.append(ends)
    return out


def brute(texts):
    tokens = [plain_tokens(t) for t in texts]
    links = [[(i, j) for j, end in b for i, other in a if end == other] for a, b in tokens]
    counts = Counter(x for row in links for x in row)
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    out = []
    for (a, b), row in zip(tokens, links):
        shared = sorted({end for _, end in a} & {end for _, end in b})
        groups, low = [], 0
        for high in shared:
            groups.append("|".join(",".join(str(i) for i, end in side if low < end <= high) for side in (a, b)))
            low = high
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        out.append((len(a), len(b), len(groups), len(row), sum(counts[x] == best[x[1]] for x in row), sum(counts[x] for x in row), digest))
    return out


def test_alignment_matches_plain_version(spark):
    r = random.Random(2)
    words = ["Über", "naïve", "don't", "x_1", "12,345", "<|endoftext|>", "</s>", "tokenizer", "中文", "👍🏽", "é", "\n", "\n\n", "", "", "\t"]
    texts = [None, "", " ", "  a", "a ", "\n", "▁ is no blank", "a" * 400] + [" ".join(r.choice(words) for _ in range(r.randint(1, 60))) for _ in range(60)]
    documents = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    got = {row.doc_id: tuple(row)[1:] for row in alignment.alignment_digests(documents, *paths()).collect()}
    assert [got[k] for k in range(len(texts))] == brute(texts)
    for row in alignment.align_tokens(documents, *paths()).collect():
        assert (len(row.a_ids), len(row.b_ids), len(row.a_sizes)) == got[row.doc_id][:3]
        assert (sum(row.a_sizes), sum(row.b_sizes), len(row.b_sizes)) == got[row.doc_id][:3]
    for few in (documents.limit(0), documents.filter("text is null")):
        assert alignment.alignment_digests(few, *paths()).count() == few.count()
