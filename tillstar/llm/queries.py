"""The corpus operators applied to a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm import (bpe, decontaminate, exact_copies, language_id, ngram_join, secrets,
                          text_likelihood, token_files, url_rules)
from tillstar.session import new_work_dir


# Hosts and paths that pages may or may not come from.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents linked by sharing 90 % of their three-word shingles."""
    return ngram_join.link_similar(read_table(spark, source_dir, "documents"), words=3, percent=90)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main language of each document, learned from two thirds of them."""
    return language_id.predict_languages(read_table(spark, source_dir, "documents"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats ten words in a row of a benchmark item."""
    return decontaminate.contamination(read_table(spark, source_dir, "documents"),
                                       read_table(spark, source_dir, "benchmark"))


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every document; digests show that both are exact."""
    return bpe.token_digests(read_table(spark, source_dir, "documents"), tokenizer_path())


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where documents hold passwords, keys and other strings that look random."""
    return secrets.secret_report(read_table(spark, source_dir, "documents"))


def exact_copies_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which one stays."""
    return exact_copies.find_copies(read_table(spark, source_dir, "documents"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's url is allowed, and the rule that decides it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, source_dir, "pages"), rules)


def write_token_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the encoded corpus as token-id files and read back where each document lies."""
    folder = new_work_dir(spark, "token-files")
    manifest = token_files.write_token_files(read_table(spark, source_dir, "documents"), tokenizer_path(),
                                             folder, end_id=2)
    return token_files.checksum_token_files(manifest)


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is, learned from six sevenths of them; the rest is held out."""
    held_out = "crc32(cast(doc_id as string)) % 7 = 2"
    found = text_likelihood.score_texts(read_table(spark, source_dir, "documents").select("doc_id", "text"), f"not {held_out}")
    return found.selectExpr("row.doc_id", "crc32(cast(row.doc_id as string)) % 7 = 2 as held_out", "n_tokens", "n_known",
                            "train_tokens", "base_score", "score", "bits_per_byte")
