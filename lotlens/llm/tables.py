"""Helpers for reading corpus tables and locating vocabulary files."""

import os

from pyspark.sql import DataFrame, SparkSession

from lotlens.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``.

    Tables: ``documents`` (doc_id, text, ...), ``labels`` (doc_id, toxic, ...), ``embeddings`` (vec_id, embedding, ...).
    """
    return spark.read.parquet(table_path(data_dir, table_name))


def vocabulary_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
