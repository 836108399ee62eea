"""Language identification with Bloom filters that answer for all languages at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebill.llm.hashing import mix
from cyclebill.llm.storage import stored

#: Characters per n-gram; words are padded with one blank on each side.
GRAM = 4
#: Documents of each language used for learning, spread evenly over the corpus.
SAMPLE_ROWS = 20_000
#: A language holds an n-gram that makes up at least this share of its n-grams, so no language holds more than 1 / 1e-5 ...
LEAST_RATE = 1e-5
#: ... and that is at least half as frequent there as in the language where it is most frequent.
LEAST_RATIO = 0.5
#: Hash functions, and filter slots per stored n-gram.
HASHES, SLOTS_PER_GRAM = 3, 8
#: Characters looked up at a time, and n-grams counted at a time.
BLOCK, COUNTED = 1 << 20, 1 << 20

_letters = None


def gram_hashes(text: str | None):
    """Hashes of the text's letter n-grams, block by block; nothing for a text without letters.

    Runs of other characters count as one blank, and case is ignored.
    """
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters[codes]
    if not letter.any():
        return
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[0] = True
    codes = np.where(letter, codes, 32)[keep].astype(np.uint64)
    for start in range(0, max(1, len(codes) - GRAM + 1), BLOCK):
        block = codes[start:start + BLOCK + GRAM - 1]
        n = max(1, len(block) - GRAM + 1)
        packed = np.zeros(n, np.uint64)
        for k in range(min(GRAM, len(block))):
            packed = (packed << np.uint64(21)) ^ (packed >> np.uint64(43)) ^ block[k:k + n]
        yield mix(packed)


@dataclass
class LanguageFilters:
    """One bit per language in every slot: a lookup returns all languages that hold an n-gram."""

    languages: list[str]
    slots: np.ndarray  # (slots, words of 64 languages)

    @classmethod
    def build(cls, languages: list[str], grams: list[np.ndarray]) -> LanguageFilters:
        size = 1 << int(np.ceil(np.log2(SLOTS_PER_GRAM * max(1, *map(len, grams), 128))))
        slots = np.zeros((size, (len(languages) + 63) // 64), np.uint64)
        for k, held in enumerate(grams):
            for spots in cls.spots(held, size):
                slots[spots, k // 64] |= np.uint64(1 << (k % 64))
        return cls(languages, slots)

    @staticmethod
    def spots(grams: np.ndarray, size: int):
        for k in range(HASHES):
            yield (mix(grams ^ np.uint64(k)) % np.uint64(size)).astype(np.int64)

    def languages_holding(self, grams: np.ndarray) -> np.ndarray:
        """Bit masks of the languages that hold each n-gram."""
        masks = np.full((len(grams), self.slots.shape[1]), 2**64 - 1, np.uint64)
        for spots in self.spots(grams, len(self.slots)):
            masks &= self.slots[spots]
        return masks

    def bits(self, masks: np.ndarray) -> np.ndarray:
        """Number of set bits per language."""
        return np.array([np.count_nonzero(masks[:, k // 64] & np.uint64(1 << (k % 64)))
                         for k in range(len(self.languages))])

    def predict(self, text: str | None, false_rates: np.ndarray) -> tuple[str, float]:
        """The language holding most n-grams of the text and its share of them.

        Of n lookups, a filter with false-positive rate f answers yes for about
        h + f (n - h), where h n-grams are really held; shares are h / n.
        """
        total, hits = 0, np.zeros(len(self.languages))
        for grams in gram_hashes(text):
            total += len(grams)
            hits += self.bits(self.languages_holding(grams))
        if not total or not len(hits):
            return "und", 0.0
        shares = np.clip((hits / total - false_rates) / (1 - false_rates), 0, 1)
        return self.languages[int(shares.argmax())], float(shares.max())


def learn_languages(examples: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageFilters:
    """Filters learned from ``examples`` (doc_id, text, lang), over about ``sample_rows`` rows of each language.

    Every language is learned, however rare; rows without one are ignored.  The n-grams of a language are
    counted on the workers; only those above the least rate, whose number is
    bounded, reach the driver.
    """
    labelled = examples.filter(F.col("lang").isNotNull())
    sizes = labelled.groupBy("lang").count()
    languages = sorted(r.lang for r in sizes.collect())
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("count")
    sample = labelled.join(F.broadcast(sizes), "lang").filter(place < sample_rows * 1_000_000).select("lang", "text")

    def count(lang: str, grams: list[np.ndarray]) -> pa.RecordBatch:
        values, n = np.unique(np.concatenate(grams), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(values), pa.string()), pa.array(values.view(np.int64)), pa.array(n)],
                                          ["lang", "gram", "n"])

    def counts(batches):
        held, grams = 0, {}
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                for found in gram_hashes(text.as_py()):
                    grams.setdefault(lang.as_py(), []).append(found)
                    held += len(found)
                    if held >= COUNTED:
                        yield from (count(*item) for item in grams.items())
                        held, grams = 0, {}
        yield from (count(*item) for item in grams.items())

    counted = stored(sample.mapInArrow(counts, "lang string, gram long, n long")
                     .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "grams")
    rates = (counted.join(F.broadcast(counted.groupBy("lang").agg(F.sum("n").alias("total"))), "lang")
             .withColumn("rate", F.col("n") / F.col("total")).filter(F.col("rate") >= LEAST_RATE))
    # Less what chance adds: an n-gram seen once in a rare language is no reason to take it from others.
    best = rates.groupBy("gram").agg(F.max((F.col("n") - F.sqrt("n")) / F.col("total")).alias("best"))
    held = rates.join(best, "gram").filter(F.col("rate") >= LEAST_RATIO * F.col("best")).select("lang", "gram").toPandas()
    return LanguageFilters.build(languages, [held.gram[held.lang == lang].to_numpy(np.int64).view(np.uint64)
                                             for lang in languages])


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``documents`` with lang_pred and score (0 to 1) from the whole text alone.

    A text that is null or has no letter, or any text when nothing was
    learned, gives ``und`` and 0.  Existing columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        filled = np.array([np.count_nonzero(model.slots[:, k // 64] & np.uint64(1 << (k % 64)))
                           for k in range(len(model.languages))]) / len(model.slots)
        return pd.DataFrame([model.predict(t, filled ** HASHES) for t in texts], columns=["lang_pred", "score"])

    found = documents.withColumn("_found", predict("text"))
    return found.withColumns({c: F.col("_found")[c] for c in ("lang_pred", "score")}).drop("_found")


def held_out() -> Column:
    """Whether a document is kept out of learning."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents not held out."""
    documents = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    filters = learn_languages(documents.filter(~held_out()))
    return (identify_languages(documents.select("doc_id", "text"), filters)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))
