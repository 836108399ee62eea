"""Packing by best two fit, on sizes and texts made up for the tests."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cyclebill.llm import two_fit

VOCABULARY = "word_bpe_49k.json"


def bins_of(sizes, room):
    counts = np.bincount(sizes, minlength=room + 1)
    return two_fit.pack_lengths(counts, room)


@pytest.mark.parametrize("seed", range(5))
def test_packs_every_size_tightly(seed):
    r = random.Random(seed)
    sizes = [min(2048, int(r.lognormvariate(5, 1.2)) + 1) for _ in range(20_000)]
    packed = bins_of(sizes, 2048)
    held = Counter()
    for filling, bins in packed:
        assert bins > 0 and sum(n * times for n, times in filling.items()) <= 2048
        held.update({n: times * bins for n, times in filling.items()})
    assert held == Counter(sizes)
    assert sum(bins for _, bins in packed) <= 1.001 * sum(sizes) / 2048 + 1


def test_two_pieces_replace_the_shortest_where_they_fit_more_tightly():
    left = np.zeros(11, np.int64)
    left[[6, 3]] = 1
    assert two_fit.fill_bin(left, 10) == {6: 1, 3: 1}
    left[2] = 2
    assert two_fit.fill_bin(left, 10) == {6: 1, 2: 2}
    left[2] = 1
    assert two_fit.fill_bin(left, 10) == {6: 1, 3: 1}
    assert bins_of([], 10) == []


def test_sequences_hold_the_library_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    r = random.Random(7)
    texts = [None, "", " \n\t", "Ünï  é x<|endoftext|>y don't\n\n12", "a" * 3000, "́ ² 中文"]
    texts += [" ".join(r.choice(["Alpha", "be-ta", "gamma9", "delta."]) for _ in range(r.randint(0, 150))) for _ in range(60)]
    rows = list(enumerate(texts)) + [(None, "no id"), (3, "repeated id")]
    library = Tokenizer.from_file(path)
    wanted = Counter((i, tuple(library.encode(t or "", add_special_tokens=False).ids) + (0,)) for i, t in rows)
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    pieces = two_fit.pack_two_fit(documents, path, room=64).collect()
    sequences, whole = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(bytes(p.token_ids), "<u4").tolist()
        assert len(ids) == p.length <= 64 and p.start == 64 * p.piece and p.ids_crc32 == zlib.crc32(bytes(p.token_ids))
        sequences[p.sequence_id].append((p.offset, p.length))
        whole[p.doc_id].append((p.piece, ids))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= 1.05 * sum(p.length for p in pieces) / 64 + 1
    for i in set(whole) - {3}:
        assert wanted[i, tuple(x for _, ids in sorted(whole[i]) for x in ids)] == 1
    assert sum(len(ids) for _, ids in whole[3]) == sum(len(ids) for i, ids in wanted if i == 3)
    assert two_fit.pack_two_fit(documents.limit(0), path).count() == 0
