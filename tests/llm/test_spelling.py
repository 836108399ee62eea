"""Spelling variants compared with all pairs of words, on rows made up for the tests."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cyclebill.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def brute(counts):
    out = {}
    for word, n in counts.items():
        partners = [o for o in counts if near(word, o)]
        form = min(partners, key=lambda o: (-counts[o], o), default=None)
        form = form if form and counts[form] >= 5 * n else None
        out[word] = (form, n, len(partners), counts[form] if form else None)
    roots = {w: w for w in out}
    for w in out:
        while out[roots[w]][0]:
            roots[w] = out[roots[w]][0]
    return {w: (form, roots[w], n, k, m) for w, (form, n, k, m) in out.items()}


def made_up_words(seed, letters, n, lengths=(6, 7, 8)):
    r = random.Random(seed)
    words = ["".join(r.choice(letters) for _ in range(r.choice(lengths))) for _ in range(n)]
    return Counter({w: r.choice((5, 6, 30, 200, 1100)) for w in words})


def variants(spark, counts, **options):
    rows = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, times int")
    occurrences = rows.select("word", F.explode(F.sequence(F.lit(1), "times")).alias("doc_id"))
    got = spelling.spelling_variants(occurrences, **options).collect()
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got}


def test_variants_match_all_pairs(spark):
    counts = made_up_words(1, "abcé", 900) + Counter({"z" * 300: 6, "z" * 299: 60, "short": 90, "seldom": 4})
    got = variants(spark, counts)
    assert got == brute({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5})
    assert any(form and root != form for form, root, *_ in got.values())


def test_cells_and_parts_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SAMPLE_WORDS", 150)
    monkeypatch.setattr(spelling, "CELL_WORDS", 20)
    counts = made_up_words(2, "abcdef", 700, (6, 7))
    anagrams = made_up_words(3, "x", 0)
    r = random.Random(3)
    for _ in range(200):
        anagrams["".join(r.sample("aabbccdd", 8))] = r.choice((5, 40))
    counts |= anagrams
    assert variants(spark, counts) == brute(counts)


def test_nothing_and_nulls(spark):
    none = spark.createDataFrame([(None,)] * 9, "word string")
    assert spelling.spelling_variants(none).count() == 0 and spelling.spelling_variants(none.limit(0)).count() == 0
    texts = spark.createDataFrame([(1, None), (2, ""), (3, "Ünïcödé ÉCOLES x1 abcdef-GHIJKL")], "doc_id long, text string")
    assert [r.word for r in spelling.letter_runs(texts).collect()] == ["Ünïcödé", "Écoles", "abcdef", "ghijkl"]


def test_tree_visits_every_box_in_reach():
    r = np.random.default_rng(4)
    counts = r.integers(0, 3, (500, 6))
    tree = spelling.LetterTree(counts, 8)
    assert sorted(np.concatenate(tree.leaves)) == list(range(500))
    for surplus, missing in ((0, 0), (1, 0), (1, 1)):
        reached = {(row, at) for leaf, rows in tree.visits(counts, surplus, missing) for row in rows for at in tree.leaves[leaf]}
        more = np.maximum(counts[:, None] - counts[None], 0).sum(axis=2)
        assert {(i, j) for i, j in zip(*np.nonzero((more <= surplus) & (more.T <= missing)))} <= reached
        assert len(reached) < 500 * 500
