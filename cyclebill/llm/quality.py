"""Text statistics and quality rules learned as a decision list."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebill.llm.hashing import as_bytes, span_hashes, window_hashes, word_spans
from cyclebill.llm.storage import stored

SYMBOLS = b"#*$%&|<>"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Labelled documents used for learning, spread evenly over the corpus.
SAMPLE_ROWS = 20_000
#: A rejecting rule must be right on this share of the examples kept for pruning.
LEAST_PRECISION = 0.9
#: Thresholds tried per measure and step.
THRESHOLDS = 64

#: What the rules compare: sizes, and shares that do not depend on the length.
#: Spark may compute a share that occurs twice in the rules for every row, also for texts without words.
MEASURES = {
    "n_words": "cast(n_words as double)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeated_words_share": "n_repeat_words / greatest(n_words, 1)",
}


def text_statistics(text) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and words in repeated five-word windows."""
    data = as_bytes(text)
    starts, ends = word_spans(data)
    if not len(starts):
        return 0, 0, int(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)).sum()), 0, 0
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    breaks = np.flatnonzero(data == 10)
    line_starts, line_ends = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(data)]])
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    lines = span_hashes(data, line_starts[with_word], line_ends[with_word])
    windows = window_hashes(span_hashes(data, starts, ends), 5)
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    covered = np.zeros(len(starts), bool)
    repeated = np.flatnonzero(times[which] > 1) if len(windows) else np.empty(0, np.int64)
    for k in range(5):
        covered[repeated + k] = True
    return (len(starts), int((points[ends] - points[starts]).sum()),
            int(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)).sum()),
            len(lines) - len(np.unique(lines)), int(covered.sum()))


def with_statistics(documents: DataFrame) -> DataFrame:
    """doc_id and the statistics of each whole text; null and blank texts have none of anything but symbols."""
    def rows(batches):
        for batch in batches:
            found = [text_statistics(t.as_buffer() if t.is_valid else None) for t in batch.column(1)]
            columns = zip(*found) if found else [[]] * len(STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)],
                                             ["doc_id", *STATISTICS])
    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id long, " + ", ".join(f"{c} long" for c in STATISTICS))


@dataclass(frozen=True)
class Condition:
    """One measure at or above (or below) a threshold."""

    measure: str
    above: bool
    threshold: float

    def holds(self, table: pd.DataFrame) -> np.ndarray:
        values = table[self.measure].to_numpy()
        return values >= self.threshold if self.above else values < self.threshold

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value >= self.threshold if self.above else value < self.threshold


def holds(rule: list[Condition], table: pd.DataFrame) -> np.ndarray:
    """Rows on which every condition of a rule holds."""
    out = np.ones(len(table), bool)
    for condition in rule:
        out &= condition.holds(table)
    return out


def grow_rule(table: pd.DataFrame) -> list[Condition]:
    """Add the condition with the largest information gain until only bad rows are covered or nothing is gained."""
    rule, covered = [], table
    while covered.bad.any() and not covered.bad.all():
        base = np.log2(covered.bad.mean())
        best, best_gain = None, 1e-9
        bad = covered.bad.to_numpy()
        for measure in MEASURES:
            for threshold in np.unique(np.quantile(covered[measure], np.linspace(0, 1, THRESHOLDS))):
                above = covered[measure].to_numpy() >= threshold
                for side in (True, False):
                    chosen = above == side
                    hits = (bad & chosen).sum()
                    gain = hits * (np.log2(hits / chosen.sum()) - base) if hits else 0
                    if gain > best_gain:
                        best, best_gain = Condition(measure, side, float(threshold)), gain
        if best is None:
            break
        rule.append(best)
        covered = covered[best.holds(covered)]
    return rule


def prune_rule(rule: list[Condition], table: pd.DataFrame) -> list[Condition]:
    """The beginning of the rule that separates the rows kept for pruning best."""
    def worth(part):
        hit = table.bad[holds(part, table)]
        return (2 * hit.sum() - len(hit)) / len(hit) if len(hit) else -1
    return max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=[])


def learn_rules(examples: pd.DataFrame, least_precision: float = LEAST_PRECISION) -> list[list[Condition]]:
    """Ordered rules for bad rows of ``examples`` (the measures and a boolean ``bad``).

    Each rule is grown on two thirds of the rows and pruned on the rest; rows
    it covers are then set aside.  Learning ends with the first rule that is
    not precise enough on the pruning rows.
    """
    rules = []
    part = np.arange(len(examples)) % 3 == 2
    growing, pruning = examples[~part], examples[part]
    while growing.bad.any():
        rule = prune_rule(grow_rule(growing), pruning)
        hit = pruning.bad[holds(rule, pruning)]
        if not rule or not len(hit) or hit.mean() < least_precision:
            break
        rules.append(rule)
        growing, pruning = growing[~holds(rule, growing)], pruning[~holds(rule, pruning)]
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The rules as one ordered conditional expression: false where a rule rejects, else true."""
    out = None
    for rule in rules:
        condition = F.lit(True)
        for c in rule:
            condition = condition & c.column()
        out = F.when(condition, False) if out is None else out.when(condition, False)
    return F.lit(True) if out is None else out.otherwise(True)


def base_failed() -> Column:
    """Too few words, or too many inside repeated passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def filter_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Statistics, base_failed and kept per document of ``documents`` (doc_id, text).

    The rules are learned from ``labels`` (doc_id, quality: 1 good, 0 bad), on
    about ``sample_rows`` labelled documents at most, chosen by the hash of their id.  With
    no usable label every document that passes the base rules is kept.
    """
    table = stored(with_statistics(documents), "statistics").withColumn("base_failed", base_failed())
    labelled = labels.filter("quality is not null").select("doc_id", "quality")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    sample = labelled.filter(place * labelled.count() < sample_rows * 1_000_000)
    examples = (table.filter(~F.col("base_failed")).join(sample, "doc_id")
                .select("doc_id", (F.col("quality") == 0).alias("bad"), *(F.expr(e).alias(m) for m, e in MEASURES.items()))
                .orderBy(F.xxhash64("doc_id"), "doc_id").toPandas())
    rules = learn_rules(examples)
    return table.withColumn("kept", ~F.col("base_failed") & verdict(rules))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict for every document of the corpus."""
    read = lambda name: spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return filter_quality(read("documents"), read("labels"))
