"""Entry points of the corpus operators: each reads its tables from a folder and returns the operator's full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremart.llm import alignment, decontaminate, fingerprints, language_id, line_dedup, ngram_join, page_text, piece_encoding, quality, token_counts, toxicity

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one: doc_id, text and n_removed."""
    return line_dedup.drop_repeated_lines(_read(spark, folder, "documents").select("doc_id", "text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from the documents that are not held out."""
    documents = _read(spark, folder, "documents")
    return language_id.identify_languages(documents, language_id.learn_languages(documents))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE token counts of each document."""
    return token_counts.count_tokens(_read(spark, folder, "documents"), tokenizer_path(BYTE_BPE_FILE))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of each document."""
    return ngram_join.ngram_components(_read(spark, folder, "documents"))


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of each document, their number, and whether they decode to the same text."""
    model = tokenizer_path(PIECE_FILE)
    encoded = piece_encoding.encode_pieces(_read(spark, folder, "documents").select("doc_id", "text"), model)
    decoded = piece_encoding.decode_pieces(encoded, model)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", same.alias("round_trip"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from the labelled documents that are not held out."""
    documents = _read(spark, folder, "documents")
    return quality.score_quality(documents, quality.learn_quality(documents, _read(spark, folder, "labels")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.benchmark_passages(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document, compared with an edited copy and with the next document."""
    return fingerprints.compare_edited(_read(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    return page_text.extract_page_text(_read(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from the labelled documents that are not held out."""
    documents = _read(spark, folder, "documents")
    return toxicity.score_toxicity(documents, toxicity.learn_toxicity(documents, _read(spark, folder, "labels")))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE tokens of each document aligned with its pieces."""
    return alignment.align_tokenizers(_read(spark, folder, "documents"), tokenizer_path(BYTE_BPE_FILE), tokenizer_path(PIECE_FILE))
