"""Turns raw documents into token ids for training, in five stages.

Texts in no known language go first, then near copies, repeated passages and
documents that hold benchmark questions; what is left is encoded.  Each stage
writes its table, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeylens.llm import byte_bpe, decontamination, language_id, simhash_dedup, substring_dedup
from journeylens.session import checkpoint_dir

# Below this nearness a text resembles no learned language; real ones of a few words reach 0.4.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents whose text is in one of the languages that the labelled ones teach."""
    named = language_id.identify_language(docs, language_id.learn_profiles(docs))
    known = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return named.where(known).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked by 3 or fewer bits."""
    return simhash_dedup.drop_near_duplicates(docs, words=3, distance=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without passages of 20 words or more that an earlier one has; those left empty go."""
    left = substring_dedup.remove_repeats(docs, width=20).where("n_words > n_removed")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaks(docs, spark.read.parquet(os.path.join(base, "benchmark.parquet")))


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of each document; ``exact`` tells whether they decode to its text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), ranks), ranks)
    exact = F.col("decoded") == F.col("text").cast("binary")
    return decoded.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", exact.alias("exact"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents of a table folder; each reads what the one before wrote."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(os.path.join(base, "documents.parquet"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
