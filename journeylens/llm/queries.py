"""The corpus jobs with their production parameters, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeylens.llm import (
    byte_bpe,
    decontamination,
    language_id,
    license_scan,
    minhash_dedup,
    sharding,
    simhash_dedup,
    substring_dedup,
    token_counts,
    topk_search,
    toxicity,
    whitening,
)


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, from profiles learned on three quarters of the labelled ones.

    The last quarter (``held_out``) tells how well the profiles do on new texts.
    """
    docs = _table(spark, base, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = language_id.learn_profiles(docs.where(~F.coalesce(held_out, F.lit(False))))
    named = language_id.identify_language(docs, profiles, carry=["doc_id"])
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document, to plan training budgets and find texts beyond the context length."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, _tokenizer("piece_bpe_32k.model"), limit=4096, carry=["doc_id"])


def document_token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Every document encoded and decoded again, with digests that show whether both are right."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_texts(docs, ranks, carry=["doc_id"])
    return byte_bpe.token_digests(byte_bpe.decode_ids(encoded, ranks))


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of 3-word runs are linked by 3 or fewer bits."""
    groups = simhash_dedup.near_duplicates(_table(spark, base, "documents"), words=3, distance=3)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that have at least 80 % of their distinct word pairs in common; the first of each is kept."""
    groups = minhash_dedup.near_copies(_table(spark, base, "documents").select("doc_id", "text"), words=2, percent=80)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document once passages of 20 words or more that came earlier are cut."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    left = substring_dedup.remove_repeats(docs, width=20)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"\s+", " "))  # ASCII white space only
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Eight shards of nearly equal bytes, so that training workers finish together."""
    placed = sharding.assign_shards(_table(spark, base, "documents").select("doc_id", "text"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


_FINITE = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding on the 32 strongest components, each with variance 1 and independent of the others."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000)
    vectors = _table(spark, base, "embeddings").where(_FINITE).select("vec_id", steps.alias("vector"))
    model = whitening.fit_whitening(vectors, components=32)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    values = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return values.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.lit(model.explained.tolist()), F.col("at") + 1).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 5 best matches of every 50th embedding among all others, by inner product of 8-bit steps."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = _table(spark, base, "embeddings").where(_FINITE).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    return topk_search.top_k(vectors, vectors.where("id % 50 = 0"), k=5)


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """The licences that every document names or quotes, to keep unusable ones out of training."""
    return license_scan.scan_licenses(_table(spark, base, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, whether as it is or with other numbers, names or units."""
    return decontamination.find_leaks(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """How toxic every document is, by a model fitted on labelled ones."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    labels = _table(spark, base, "labels").select("doc_id", "toxic")
    model = toxicity.learn_severity(docs, labels)
    return toxicity.grade_severity(docs, model, carry=["doc_id"])
