"""Read and write a corpus as a single compressed stream of token ids, in ascending document id order.

The stream is split at document boundaries into range-coded blocks. Blocks are stored as rows of uncompressed Parquet
files, one file per id range, so Spark's commit protocol handles task retries on any file system. Each row also lists
the block's documents, so readers can locate or count them without decoding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.llm.arrays import (
    to_list_array,
    iter_batch_slices,
    flatten_lists,
    lengths_to_offsets,
)
from lotlens.llm.range_coder import CorruptBlockError, decode_block, encode_block
from lotlens.llm.tasks import iter_text_chunks, text_or_empty
from lotlens.llm.word_bpe import ENCODE_BYTES, shared_encoder
from lotlens.storage import files

BLOCK_TOKENS = 4 << 20

_ID_BYTES = 4
_ROW_GROUP_BYTES = 16 << 20
_BLOCKS_SCHEMA = "file_no int, start_in_file bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, block binary"


def _group_into_blocks(
    batches: Iterator[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.Table]:
    """Group tokenized documents into blocks of at most ``block_tokens``; a longer document gets its own block."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        *full_slices, last_slice = iter_batch_slices(
            table["n_tokens"].to_numpy(), block_tokens
        )
        yield from (table[block_slice] for block_slice in full_slices)
        pending_batches = table[last_slice].to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    block_tokens: int = BLOCK_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each document, append ``eos_id``, and write the stream to ``path``, overwriting any existing output.

    Texts are shuffled once to range-partition them by id. A null or empty text produces only ``eos_id``, and a
    document is never split across blocks. Null ids sort first; rows with duplicate ids are all written, ordered by
    text hash. Other columns are not read, and empty input produces a stream with no blocks.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = encoder.get().encode(chunk["text"], eos_id)
        batch = chunk.drop_columns("text").append_column(
            "n_tokens", pa.array(np.diff(offsets))
        )
        return batch.append_column("ids", to_list_array(ids, offsets))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for block_docs in _group_into_blocks(
            map(tokenize_chunk, iter_text_chunks(batches, ENCODE_BYTES)), block_tokens
        ):
            ids, _ = flatten_lists(block_docs["ids"])
            yield pa.record_batch(
                {
                    "file_no": block_docs["file_no"][:1].combine_chunks(),
                    "start_in_file": [token_offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(block_docs)], block_docs["doc_id"].combine_chunks()
                    ),
                    "doc_tokens": pa.ListArray.from_arrays(
                        [0, len(block_docs)], block_docs["n_tokens"].combine_chunks()
                    ),
                    "block": [encode_block(ids, max(encoder.get().n_ids, eos_id + 1))],
                }
            )
            token_offset += len(ids)

    text_df = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        text_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("file_no", F.spark_partition_id())
    )
    options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.page.size.row.check.min": 1,
    }
    files.create_overwrite_writer(
        sorted_df.mapInArrow(encode_partition, _BLOCKS_SCHEMA), path
    ).options(**options).parquet(path, compression="none")


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, doc_tokens, block in zip(*batch.columns):
            ids = decode_block(block.as_py())
            offsets = lengths_to_offsets(doc_tokens.values.to_numpy())
            if offsets[-1] != len(ids):
                raise CorruptBlockError(
                    "the block's length does not match its documents"
                )
            buffers = [None, pa.py_buffer(offsets * _ID_BYTES), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": doc_tokens.values,
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(doc_ids), buffers
                    ).cast(pa.binary()),
                }
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files as one row per document, with columns ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the token offset in the stream, and ``ids`` holds little-endian 32-bit integers. Blocks are decoded in
    the task that reads them. A corrupt block fails the job instead of returning incorrect ids.
    """
    blocks_df = spark.read.schema(_BLOCKS_SCHEMA).parquet(path)
    # There is only one small row per file, so the unpartitioned window and the broadcast both stay small.
    sizes_df = blocks_df.groupBy("file_no").agg(F.sum("n_tokens").alias("size"))
    offsets_df = sizes_df.select(
        "file_no",
        (F.sum("size").over(Window.orderBy("file_no")) - F.col("size")).alias("before"),
    )
    joined_df = blocks_df.join(F.broadcast(offsets_df), "file_no")
    joined_df = joined_df.selectExpr(
        "before + start_in_file AS start", "doc_ids", "doc_tokens", "block"
    )
    return joined_df.mapInArrow(
        _decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
