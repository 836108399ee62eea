"""Prepare a text corpus for training, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is
written and read again as the documents of the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebill.llm.language import identify_languages, learn_languages
from cyclebill.llm.minhash import near_duplicates
from cyclebill.llm.mixing import mix_sources, target_quotas, text_words
from cyclebill.llm.pieces import encode_pieces
from cyclebill.llm.privacy import replace_private_data
from cyclebill.llm.storage import stored

#: Below this share of known n-grams a text is in none of the learned languages.
LEAST_LANGUAGE_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the corpus's languages."""
    found = identify_languages(docs, learn_languages(docs))
    return found.filter((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return docs.join(near_duplicates(docs).filter("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def replace_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets; n_chars follows the new text."""
    return (replace_private_data(docs, key="corpus")
            .withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's share asks for; repeats are rows of their own."""
    sized = docs.select("doc_id", F.array("source").alias("sources"), text_words().alias("words"))
    copies = mix_sources(stored(sized, "sizes"), target_quotas).select("doc_id", "copies").distinct()
    return (docs.join(copies, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.greatest("copies", F.lit(1)))))
            .filter("copies > 0").select(*docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every remaining document."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("private data replacement", replace_private),
    ("source mixing", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
