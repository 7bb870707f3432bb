"""The corpus pipeline: from raw documents to token ids, one stage after the other.

Each stage takes ``(spark, docs, data_dir)`` and returns the rows that it keeps. ``run``
writes every stage's result to the shared folder and reads it again, so a lost executor
costs at most the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickflow.llm.decontamination import drop_contaminated
from tickflow.llm.exact_dedup import drop_exact_duplicates
from tickflow.llm.jaccard_join import drop_near_duplicates
from tickflow.llm.language_id import keep_known_languages
from tickflow.llm.sentencepiece_codec import encode_and_decode
from tickflow.sources.tables import read_table, run_folder


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the corpus labels; text without letters or of no such language goes."""
    return keep_known_languages(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, that with the greatest id."""
    return drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    return drop_near_duplicates(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without text of the benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids and the text decoded from them."""
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language ID", known_languages),
    ("exact dedup", exact_copies),
    ("n-gram Jaccard join", near_copies),
    ("benchmark decontamination", benchmark_leaks),
    ("SentencePiece encoding and decoding", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents under ``data_dir``."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
