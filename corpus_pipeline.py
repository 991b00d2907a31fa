"""From raw documents to packed training sequences, in four stages.

Each stage takes a session, the documents that the stage before it kept, and
the folder of tables. ``run`` applies them all to the folder's documents and
stores what each stage returns, so that a later stage never repeats an earlier
one's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notecast.llm import language, perplexity, simhash, window_packing
from notecast.llm.batches import few_texts_at_once, on_rows, staged
from notecast.llm.queries import digest_pieces
from notecast.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write each document's recognized language to ``lang``; documents without one go."""
    model = language.fit_languages(language.language_samples(docs))
    return on_rows(docs, lambda rows: language.identify_languages(rows, model, rows.columns).where(
        F.col("lang_pred") != language.UNDETERMINED).withColumn("lang", F.col("lang_pred")))


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a language model of trusted text finds too surprising for their language."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return on_rows(docs, lambda rows: perplexity.judge_quality(rows, labels, rows.columns).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences of 4096 tokens."""
    packed = window_packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    with few_texts_at_once(spark):  # what is stored has no texts and no ids, so it is small
        return staged(digest_pieces(packed))


STAGES = [
    ("language", identify_language),
    ("quality", keep_good_text),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        kept = stage(spark, docs, data_dir)
        with few_texts_at_once(spark):
            docs = staged(kept)
    return docs
