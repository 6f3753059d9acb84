"""Preprocessing pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, deduplicate lines, remove near-duplicate documents, redact secrets, and then
tokenize and pack the text. Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Its
output is written to Parquet before the next stage reads it, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.jaccard_join import JaccardJoinConfig, drop_near_duplicates
from lotlens.llm.line_dedup import drop_duplicate_lines
from lotlens.llm.markov import RandomnessModel
from lotlens.llm.packing import tokenize_into_pieces, pack_pieces
from lotlens.llm.queries import PACKED_END_ID, WORD_VOCABULARY_FILE
from lotlens.llm.samples import is_held_out
from lotlens.llm.secret_scan import build_labelled_samples, redact_secrets
from lotlens.llm.tables import read_corpus_table, vocabulary_path
from lotlens.llm.toxicity import drop_toxic, train_toxicity
from lotlens.storage.workspace import scratch_path, scratch_scope, write_table


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, after the text has been modified."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the ``labels`` table and drop documents that score 0.5 or higher."""
    labels = read_corpus_table(spark, sf_dir, "labels").where(~is_held_out("doc_id"))
    return drop_toxic(docs, train_toxicity(docs, labels))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping each only in the first document that contains it. Emptied documents are retained."""
    return _recompute_char_counts(drop_duplicate_lines(docs, with_counts=False))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Clusters use a Jaccard similarity threshold of 0.8 on 5-word shingles. Empty documents are always retained.
    """
    return drop_near_duplicates(docs, JaccardJoinConfig(width=5, percent=80))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and random-looking strings with a placeholder. No documents are dropped."""
    return _recompute_char_counts(
        redact_secrets(docs, RandomnessModel.fit(build_labelled_samples(docs)))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token ``ids``, checksum and position."""
    pieces = tokenize_into_pieces(
        docs, vocabulary_path(WORD_VOCABULARY_FILE), PACKED_END_ID
    )
    return pack_pieces(pieces).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Each stage handles null, empty and very long texts, null and duplicate ids, and empty input as documented by its
    operator. Extra columns are preserved until packing, regardless of their names.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), path)
    return docs
