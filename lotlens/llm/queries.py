"""Queries that run each corpus operator on its full input table, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.byte_bpe import BytePairEncoding
from lotlens.llm.jaccard_join import JaccardJoinConfig, cluster_near_duplicates
from lotlens.llm.line_dedup import drop_duplicate_lines
from lotlens.llm.markov import RandomnessModel
from lotlens.llm.packing import tokenize_into_pieces, pack_pieces
from lotlens.llm.posting_index import PostingIndex
from lotlens.llm.samples import is_held_out
from lotlens.llm.secret_scan import (
    SECRET_PATTERNS,
    build_labelled_samples,
    scan_secrets,
)
from lotlens.llm.sharding import assign_shards, jump_hash
from lotlens.llm.tables import read_corpus_table, vocabulary_path
from lotlens.llm.tasks import text_or_empty
from lotlens.llm.token_files import read_token_files, write_token_files
from lotlens.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from lotlens.storage.workspace import scratch_path

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"
PACKED_END_ID = 1
STREAM_END_ID = 2
N_SHARDS = 8
QUERY_ID_STEP = 20
N_NEIGHBOURS = 20


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per rule, a digest of the matches, and all findings as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = _read_texts(spark, data_dir)
    return scan_secrets(docs, RandomnessModel.fit(build_labelled_samples(docs))).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's token id checksum and its position in a sequence of at most 2,048 tokens."""
    pieces = tokenize_into_pieces(
        _read_texts(spark, data_dir),
        vocabulary_path(WORD_VOCABULARY_FILE),
        PACKED_END_ID,
    )
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    docs = _read_texts(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    scored = score_toxicity(
        docs, train_toxicity(docs, labels.where(~is_held_out("doc_id")))
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def jump_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size and checksum, its shard and slot with eight shards, and its shard with nine."""
    text = text_or_empty("text").cast("binary")
    docs = _read_texts(spark, data_dir).select(
        "doc_id",
        (F.length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(docs, N_SHARDS).withColumn(
        "grown_shard", jump_hash(F.col("doc_id"), N_SHARDS + 1)
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 3-word shingle count and the smallest id in its cluster at 90% Jaccard similarity."""
    return cluster_near_duplicates(
        _read_texts(spark, data_dir), JaccardJoinConfig(width=3, percent=90)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines also found in a lower-id document; return per-document line counts and a digest of the kept text."""
    deduplicated = drop_duplicate_lines(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty("text"), 256).alias("kept_sha256"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded bytes."""
    encoding = BytePairEncoding(spark, vocabulary_path(BYTE_RANKS_FILE))
    return encoding.decode(encoding.encode(_read_texts(spark, data_dir))).selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back range-coded token files, returning each document's stream position and token id checksum."""
    path = scratch_path(spark, "tokens")
    write_token_files(
        _read_texts(spark, data_dir),
        path,
        vocabulary_path(WORD_VOCABULARY_FILE),
        STREAM_END_ID,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = PostingIndex.build(vectors, scratch_path(spark, "index"))
    return index.search(
        vectors.where(F.col("vec_id") % QUERY_ID_STEP == 0), N_NEIGHBOURS
    )
