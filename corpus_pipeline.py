"""Prepares a text corpus for training: a chain of stages, each written as Parquet and read by the next.

Every stage takes (spark, docs, folder) and works on all documents that the stage before kept. All but the last return
the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremart.llm import decontaminate, language_id, line_dedup, ngram_join, piece_encoding
from scoremart.llm.queries import PIECE_FILE, tokenizer_path


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents whose language is recognised."""
    return language_id.drop_unidentified(docs, language_id.learn_languages(docs)).select(docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes repeated lines, and the documents of which only white space is left."""
    left = line_dedup.drop_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"(?U)\S"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return ngram_join.one_per_group(docs).select(docs.columns)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes the documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the piece ids that a model trains on."""
    return piece_encoding.encode_pieces(docs, tokenizer_path(PIECE_FILE))


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near_duplicates", distinct_documents),
    ("benchmark", clean_of_benchmarks),
    ("pieces", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table in folder.

    Each stage's result is written below the session's checkpoint folder, which all executors share.
    """
    out = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
