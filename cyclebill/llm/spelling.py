"""Group spelling variants: words that one inserted, deleted or replaced letter turns into each other."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclebill.llm.storage import stored

#: Code points are counted modulo this; letters that fall together only add candidates.
LETTERS = 256
#: Words on which the division into cells is fitted, words per cell, and words per leaf of a cell's tree.
SAMPLE_WORDS, CELL_WORDS, LEAF_WORDS = 50_000, 20_000, 32
#: Words searched at a time.
VISITORS = 16_384


def code_points(words, length: int) -> np.ndarray:
    """One row of code points per word; all words have ``length`` of them."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, length)


def letter_counts(codes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """How often each of ``letters`` occurs in each row of code points."""
    column = np.full(LETTERS, len(letters))
    column[letters] = np.arange(len(letters))
    width = len(letters) + 1
    cells = np.arange(len(codes))[:, None] * width + column[codes % LETTERS]
    return np.bincount(cells.ravel(), minlength=len(codes) * width).reshape(-1, width)[:, :-1].astype(np.int32)


class LetterTree:
    """K-d tree over letter counts: each inner node splits its rows by the count of one letter."""

    def __init__(self, counts: np.ndarray, leaf_rows: int):
        self.nodes, self.leaves = [None], []
        open_nodes = [(0, np.arange(len(counts)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            inside = counts[rows]
            letter = int(inside.var(axis=0).argmax()) if len(rows) > leaf_rows else 0
            if len(rows) <= leaf_rows or inside[:, letter].min() == inside[:, letter].max():
                self.nodes[node] = len(self.leaves)
                self.leaves.append(rows)
                continue
            most = min(int(np.median(inside[:, letter])), int(inside[:, letter].max()) - 1)
            low = inside[:, letter] <= most
            self.nodes[node] = letter, most, len(self.nodes), len(self.nodes) + 1
            open_nodes += [(len(self.nodes), rows[low]), (len(self.nodes) + 1, rows[~low])]
            self.nodes += [None, None]

    def visits(self, counts: np.ndarray, surplus: int, missing: int):
        """Leaves whose box the rows of ``counts`` reach, each with those rows.

        A row reaches a box if at most ``surplus`` of its letters are too many
        for it and at most ``missing`` letters are too few.
        """
        everyone = np.arange(len(counts))
        open_nodes = [(0, everyone, np.full(len(counts), surplus), np.full(len(counts), missing), {})]
        while open_nodes:
            node, rows, extra, lacking, box = open_nodes.pop()
            if not len(rows):
                continue
            if isinstance(self.nodes[node], int):
                yield self.nodes[node], rows
                continue
            letter, most, low_node, high_node = self.nodes[node]
            x, (least, highest) = counts[rows, letter], box.get(letter, (0, np.iinfo(np.int32).max))
            less = extra - (np.maximum(x - most, 0) - np.maximum(x - highest, 0))
            more = lacking - (np.maximum(most + 1 - x, 0) - np.maximum(least - x, 0))
            low, high = less >= 0, more >= 0
            open_nodes += [(low_node, rows[low], less[low], lacking[low], box | {letter: (least, most)}),
                           (high_node, rows[high], extra[high], more[high], box | {letter: (most + 1, highest)})]


def one_letter_apart(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each row of ``words`` becomes its row of ``others`` by replacing one
    letter or, where ``words`` are one longer, by deleting one."""
    if words.shape[1] == others.shape[1]:
        return (words != others).sum(axis=1) == 1
    head = np.logical_and.accumulate(words[:, :-1] == others, axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((words[:, 1:] == others)[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= others.shape[1]


def near_words(residents: np.ndarray, visitors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows (visitor, resident) that are one letter apart, by range searches in a tree over ``residents``.

    Visitors have the residents' length or one letter more.  Such a pair shares
    all letters of the visitor but one, in any order: their letter counts
    differ by two in sum, or by one.  What the search finds is then compared
    letter by letter.
    """
    letters = np.unique(residents % LETTERS)
    counts = letter_counts(residents, letters)
    most = counts.max(axis=0)
    # One column per letter and times: the product of two rows is the number of letters they share.
    letter = np.repeat(np.arange(len(letters)), most)
    times = np.concatenate([np.arange(1, n + 1) for n in most])
    held = (counts[:, letter] >= times).astype(np.float32)
    tree = LetterTree(counts, LEAF_WORDS)
    found = [np.empty((2, 0), np.int64)]
    for start in range(0, len(visitors), VISITORS):
        part = visitors[start:start + VISITORS]
        visiting = letter_counts(part, letters)
        wanted = (visiting[:, letter] >= times).astype(np.float32)
        for leaf, rows in tree.visits(visiting, 1, int(visitors.shape[1] == residents.shape[1])):
            at = tree.leaves[leaf]
            visitor, resident = np.nonzero(wanted[rows] @ held[at].T >= visitors.shape[1] - 1)
            visitor, resident = rows[visitor], at[resident]
            near = one_letter_apart(part[visitor], residents[resident])
            found.append(np.stack([visitor[near] + start, resident[near]]))
    return tuple(np.concatenate(found, axis=1))


def _compare_cell(group: pd.DataFrame) -> pd.DataFrame:
    """Per word of one part of a cell: how many near words it has there, and the most frequent of them."""
    group = group.sort_values("word", ignore_index=True)
    length = int(group.length.iloc[0])
    home = np.flatnonzero(group.resident)
    residents = code_points(group.word[home], length)
    pairs = [np.empty((2, 0), np.int64)]
    for n in (length, length + 1):
        guests = np.flatnonzero(group.word.str.len() == n)
        if len(guests) and len(home):
            visitor, resident = near_words(residents, code_points(group.word[guests], n))
            visitor, resident = guests[visitor], home[resident]
            once = ~group.resident.to_numpy()[visitor] | (visitor < resident)
            pairs.append(np.stack([visitor[once], resident[once]]))
    one, other = np.concatenate(pairs, axis=1)
    one, other = np.concatenate([one, other]), np.concatenate([other, one])
    n = group.n.to_numpy()
    order = np.lexsort((other, -n[other], one))
    ids, first, near = np.unique(one[order], return_index=True, return_counts=True)
    best = other[order][first]
    return pd.DataFrame({"word": group.word.to_numpy()[ids], "n_near": near, "form_n": n[best], "form": group.word.to_numpy()[best]})


def _cell_trees(words: DataFrame) -> dict[int, LetterTree]:
    """A tree per word length whose leaves are cells of about CELL_WORDS words.

    Fitted on about SAMPLE_WORDS words, spread evenly by hash; all words are
    assigned to cells.
    """
    share = min(1.0, SAMPLE_WORDS / max(1, words.count()))
    sample = words.filter(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30))).select("word").toPandas().word
    return {int(n): LetterTree(letter_counts(code_points(part, int(n)), np.arange(LETTERS)), max(1, int(CELL_WORDS * share)))
            for n, part in sample.groupby(sample.str.len())}


def near_word_table(words: DataFrame) -> DataFrame:
    """n_near, form_n and form (the most frequent near word) of every row of ``words`` (word, n) that has a near word.

    ``words`` holds each word once.  Words are dealt to cells of a k-d tree per
    length; a word also visits the other cells that it may have near words in.
    A cell with many words in spite of that (anagrams) is dealt to several
    tasks, and its words visit each other there.
    """
    trees = _cell_trees(words)

    def place(batches):
        for batch in batches:
            for n, rows in batch.groupby(batch.word.str.len()):
                counts = letter_counts(code_points(rows.word, int(n)), np.arange(LETTERS))
                home = np.zeros(len(rows), np.int64)
                if n in trees:
                    for leaf, at in trees[n].visits(counts, 0, 0):
                        home[at] = leaf
                yield rows.assign(length=n, cell=home, home=True)
                # Words of equal length meet in the later one's cell; longer words visit shorter ones.
                for length, missing in ((n, 1), (n - 1, 0)):
                    reached = trees[length].visits(counts, 1, missing) if length in trees else [(0, np.arange(len(rows)))]
                    for leaf, at in reached:
                        at = at[home[at] < leaf] if length == n else at
                        yield rows.iloc[at].assign(length=length, cell=leaf, home=False)

    placed = stored(words.select("word", "n").mapInPandas(place, "word string, n long, length int, cell int, home boolean"), "cells")
    parts = placed.filter("home").groupBy("length", "cell").agg(F.ceil(F.count("*") / (2 * CELL_WORDS)).cast("int").alias("parts"))
    own = F.when(F.col("home"), F.pmod(F.xxhash64("word"), "parts").cast("int")).otherwise(0)
    compared = (placed.join(parts, ["length", "cell"]).withColumn("own", own)
                .withColumn("part", F.explode(F.sequence("own", F.col("parts") - 1)))
                .withColumn("resident", F.col("home") & (F.col("part") == F.col("own"))))
    found = (compared.select("word", "n", "length", "cell", "part", "resident").groupBy("length", "cell", "part")
             .applyInPandas(_compare_cell, "word string, n_near long, form_n long, form string"))
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", (-F.col("best.rank")).alias("form_n"), F.col("best.form").alias("form")))


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (word, form) with root: where following forms ends.  Each pass doubles the distance followed."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        followed = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                     F.col("further").isNotNull().alias("moved")), "roots")
        roots = followed.select("word", "root")
        if followed.filter("moved").isEmpty():
            return forms.join(roots, "word")


def letter_runs(documents: DataFrame, least_letters: int = 6) -> DataFrame:
    """doc_id and word for every run of at least ``least_letters`` Latin letters in
    the whole texts; A to Z become lower case.  Null and empty texts have none."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    run = F.explode(F.regexp_extract_all("text", F.lit(rf"[A-Za-zÀ-ÿ]{{{least_letters},}}"), F.lit(0)))
    word = F.when(F.col("run").rlike("[A-Z]"), F.translate("run", capitals, capitals.lower())).otherwise(F.col("run"))
    return documents.select("doc_id", run.alias("run")).select("doc_id", word.alias("word"))


def spelling_variants(occurrences: DataFrame, least_letters: int = 6, least_times: int = 5, form_ratio: int = 5) -> DataFrame:
    """Spelling variants among the words that ``occurrences`` (word, one row each time it occurs) holds often enough.

    Two words are near if one inserted, deleted or replaced letter turns one
    into the other.  Returns per word: word, form (its most frequent near word,
    the first in code-point order among equals, if that occurs at least
    ``form_ratio`` times as often, else null), root (where following forms
    ends; the word itself without a form), n (occurrences), n_near (near words)
    and form_n (the form's occurrences, or null).  Null words are ignored.
    """
    words = stored(occurrences.filter(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
                   .filter(F.col("n") >= least_times), "words")
    known = F.col("form_n") >= form_ratio * F.col("n")
    near = stored(words.join(near_word_table(words), "word", "left")
                  .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                          F.when(known, F.col("form")).alias("form"), F.when(known, F.col("form_n")).alias("form_n")), "forms")
    roots = with_roots(near.filter("form is not null").select("word", "form")).select("word", "root")
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
