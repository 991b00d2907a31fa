"""Corpus jobs over a folder of Parquet tables, with production settings.

Each function takes a session and the folder and returns the whole result.
Tokenizer files come from ``tokenizer_dir``, by default the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notecast.llm import (binary_output, chat_format, collocations, language, merge_queue, perplexity,
                          permutation_index, pieces, quality_rules, simhash, url_filter, window_packing)
from notecast.sources.tables import table_path

URL_RULES = """
    SELECT * FROM VALUES
        ('org', '/', 'allow'),
        ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'),
        ('com', '/de/', 'block')
        AS rules(host, path, verdict)
"""


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector."""
    return permutation_index.nearest_vectors(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def piece_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count and digests of each document's sentencepiece ids and of the text they decode to."""
    encoded = pieces.encode_pieces(_read(spark, data_dir, "documents"), _tokenizer(tokenizer_dir, "piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from four fifths of the labelled documents."""
    docs = _read(spark, data_dir, "documents")
    model = language.fit_languages(language.language_samples(docs.where(~language.held_out())))
    return language.identify_languages(docs, model).select(
        "doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line statistics of each document and whether line-first cleaning keeps it."""
    return quality_rules.clean_documents(_read(spark, data_dir, "documents")).drop("clean_text")


def packed_windows(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    return digest_pieces(window_packing.pack_documents(
        _read(spark, data_dir, "documents"), _tokenizer(tokenizer_dir, "word_bpe_49k.json")))


def digest_pieces(packed: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    return packed.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule that decides each page's URL, and its verdict."""
    return url_filter.judge_urls(_read(spark, data_dir, "pages"), spark.sql(URL_RULES))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near duplicates."""
    return simhash.near_duplicates(_read(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_matrices(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as packed rows of 2048 token ids."""
    return binary_output.token_matrices(
        _read(spark, data_dir, "documents"), _tokenizer(tokenizer_dir, "byte_bpe_50k.tiktoken"))


def judged_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's perplexity under a model of trusted text, and whether it is kept."""
    return perplexity.judge_quality(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation with legal roles, rendered turn by turn."""
    return chat_format.format_conversations(_read(spark, data_dir, "conversations"))


def byte_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count and digests of each document's byte-level BPE ids and of the text they decode to."""
    encoded = merge_queue.encode_bytes(
        _read(spark, data_dir, "documents"), _tokenizer(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 phrases of two or three words that hold together most."""
    return collocations.best_phrases(collocations.mine_phrases(_read(spark, data_dir, "documents")), 2000).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
