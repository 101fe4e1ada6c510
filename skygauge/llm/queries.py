"""Queries that run each operator with production settings on the full tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygauge.llm.corpus import is_held_out
from skygauge.llm.decontamination import contamination_report
from skygauge.llm.language_id import LanguageIdentifier
from skygauge.llm.language_model import LanguageModel
from skygauge.llm.licenses import LicenseScanner
from skygauge.llm.line_dedup import line_dedup_report
from skygauge.llm.near_duplicates import near_duplicate_clusters
from skygauge.llm.packing import pack_pieces
from skygauge.llm.repetition import repetition_report
from skygauge.llm.substring_dedup import substring_dedup_report
from skygauge.llm.tokenization import token_pieces
from skygauge.llm.toxicity import ToxicityModel

CLASSIFIER_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and pack them into 1,024-token sequences.

    Return each piece's position and the CRC-32 of its token ids. ``tokenizer_dir`` defaults to the
    ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = token_pieces(docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model, holding out the labels for one third of the documents."""
    return ToxicityModel.fit(docs, labels.filter(~is_held_out(CLASSIFIER_FOLDS)))


def _with_held_out_flag(df: DataFrame, n_folds: int) -> DataFrame:
    return df.select("doc_id", is_held_out(n_folds).alias("held_out"), *df.columns[1:])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or with different values."""
    return contamination_report(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    )


def license_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license family and the notices that identify it."""
    docs = read(spark, data_dir)
    return LicenseScanner.fit(docs).scan(docs)


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filters."""
    return repetition_report(read(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    docs = read(spark, data_dir)
    identifier = LanguageIdentifier.fit(docs.filter(~is_held_out(CLASSIFIER_FOLDS)))
    return _with_held_out_flag(identifier.predict(docs), CLASSIFIER_FOLDS)


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    normalized_text = F.regexp_replace("text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    digest = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    report = substring_dedup_report(read(spark, data_dir))
    return report.select("doc_id", "n_words", "n_removed", digest)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_documents(read(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the ``held_out`` labels from training."""
    docs = read(spark, data_dir)
    model = fit_toxicity(docs, read(spark, data_dir, "labels"))
    return _with_held_out_flag(model.predict(docs), CLASSIFIER_FOLDS)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without the blocks of lines that appear in an earlier document."""
    return line_dedup_report(read(spark, data_dir))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, excluding the ``held_out`` fifth from training."""
    docs = read(spark, data_dir)
    model = LanguageModel.fit(docs.filter(~is_held_out(LANGUAGE_MODEL_FOLDS)))
    return _with_held_out_flag(model.score(docs), LANGUAGE_MODEL_FOLDS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (5-word shingles, similarity >= 0.8)."""
    return near_duplicate_clusters(read(spark, data_dir))
