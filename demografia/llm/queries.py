"""Jobs that apply the corpus operators to the tables of a folder.

Each takes ``(spark, source_dir)`` and reads ``documents.parquet`` or
``pages.parquet`` there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demografia.llm import (
    byte_bpe,
    exact_dedup,
    language,
    language_model,
    licenses,
    line_dedup,
    mixing,
    sharding,
    simhash,
    token_alignment,
    url_rules,
    winnowing,
)

SHARDS = 40

# Rules for crawled urls: host, path and verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def fold(parts: int) -> F.Column:
    """A document's fold, from its doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def rank_file() -> str:
    """The byte-level BPE vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def shard_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards, with their places after adding one more."""
    return sharding.shard_documents(documents(spark, source_dir), SHARDS)


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, source_dir), shingle_words=3, max_bits=3)


def license_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """License statements found in every document."""
    return licenses.scan_licenses(documents(spark, source_dir))


def fingerprint_stability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Winnowed fingerprints of all documents and of an edited version of each."""
    return winnowing.compare_with_edits(documents(spark, source_dir))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by the rules for its url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(spark.read.parquet(f"{source_dir}/pages.parquet"), rules)


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and of the text they decode to."""
    ranks = byte_bpe.read_ranks(rank_file())
    tokens = documents(spark, source_dir).select(
        "doc_id", byte_bpe.encoded_and_verified(F.col("text"), ranks).alias("tokens")
    )
    return tokens.select(
        "doc_id",
        (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        "tokens.decoded_sha256",
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from each document."""
    mix = mixing.mix_documents(documents(spark, source_dir))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, by a model fitted on four fifths of them."""
    docs = documents(spark, source_dir)
    model = language.train(docs.filter(fold(5) != 0))
    found = docs.select(
        "doc_id",
        (fold(5) == 0).alias("held_out"),
        language.language(F.col("text"), model).alias("found"),
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return exact_dedup.deduplicate(documents(spark, source_dir))


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document by a model of six sevenths of them."""
    return language_model.score_documents(documents(spark, source_dir), learn=fold(7) != 2)


def shared_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that each document loses because many documents share them."""
    cleaned = line_dedup.drop_shared_lines(documents(spark, source_dir))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def tokenizer_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    vocabularies = token_alignment.Vocabularies.read(
        os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    )
    return token_alignment.link_counts(documents(spark, source_dir), vocabularies)
