"""Pack tokenized documents into training sequences with little padding.

A document is split only if it exceeds the sequence length. Spark counts the pieces by length, a packing plan is
computed from that histogram alone, and each piece is assigned a slot by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.llm.arrays import concat_ranges, lengths_to_row_indices
from lotlens.llm.frames import unpack_row_struct, with_hashed_position
from lotlens.llm.pack_plan import Pattern, plan_windows
from lotlens.llm.tasks import iter_text_chunks, text_or_empty
from lotlens.llm.word_bpe import ENCODE_BYTES, shared_encoder
from lotlens.storage.reports import create_small_dataframe
from lotlens.storage.workspace import materialize

WINDOW = 2048
DEPTH = 4
MAX_CELLS = 256

_ID_BYTES = 4
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into full windows plus any remainder.

    Each piece has ``doc_id``, ``start`` and ``length`` in tokens, the document's token count ``doc_tokens``, and
    ``ids`` as little-endian uint32. A null or empty text produces one piece containing only the end id. Rows with null
    or duplicate ids are processed normally. Other columns are not read, and empty input produces empty output.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, ENCODE_BYTES):
            ids, offsets = encoder.get().encode(chunk["text"], end_id)
            doc_lengths = np.diff(offsets)
            n_pieces = -(-doc_lengths // window)
            rows = lengths_to_row_indices(n_pieces)
            starts = concat_ranges(np.zeros_like(doc_lengths), n_pieces) * window
            byte_offsets = np.append(offsets[rows] + starts, len(ids)) * _ID_BYTES
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(rows),
                    "start": starts,
                    "length": np.minimum(doc_lengths[rows] - starts, window),
                    "doc_tokens": doc_lengths[rows],
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(rows), buffers
                    ).cast(pa.binary()),
                }
            )

    texts = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    return texts.mapInArrow(tokenize_partition, _PIECES_SCHEMA)


def _build_slot_ranges(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """For each length in cells, map rank ranges to consecutive sequences that take ``per_sequence`` pieces each."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for lengths, n_windows in patterns:
        for cells, n_slots in Counter(lengths).items():
            rows.append(
                (
                    cells,
                    next_rank[cells],
                    next_rank[cells] + n_slots * n_windows,
                    n_slots,
                    first_sequence,
                )
            )
            next_rank[cells] += n_slots * n_windows
        first_sequence += n_windows
    column_names = ("cells", "from_rank", "to_rank", "per_sequence", "first_sequence")
    return create_small_dataframe(spark, rows, dict.fromkeys(column_names, "bigint"))


def pack_pieces(
    pieces: DataFrame,
    window: int = WINDOW,
    depth: int = DEPTH,
    max_cells: int = MAX_CELLS,
) -> DataFrame:
    """Assign each row from :func:`tokenize_into_pieces` a ``sequence_id``, consecutive from 0, and an ``offset`` in it.

    Lengths are rounded up to one of ``max_cells`` buckets. Least squares selects combinations of up to ``depth``
    lengths; pieces left over after rounding are packed greedily with no depth limit. Pieces of equal length are ordered
    by a hash of ``doc_id`` and ``start``, and duplicates each get their own slot. Existing ``sequence_id`` and
    ``offset`` columns are replaced, other columns pass through unchanged, and empty input produces empty output.
    Raises ``ValueError`` if a length is null or outside 1 to ``window``.
    """
    n_cells = min(window, max_cells)
    numbered = pieces.select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("piece_no")
    )
    materialized = materialize(numbered, "pieces")
    lengths = materialized.selectExpr(
        "piece_no",
        "row.length",
        "xxhash64(row.doc_id, row.start) AS draw",
        f"(row.length * {n_cells} + {window - 1}) div {window} AS cells",
    )
    histogram = np.zeros(n_cells + 1, np.int64)
    for cells, count in (
        lengths.groupBy(F.when(F.col("length").between(1, window), F.col("cells")))
        .count()
        .collect()
    ):
        if cells is None:
            raise ValueError(f"{count} pieces have no length from 1 to {window}")
        histogram[cells] = count

    # The plan is safe to broadcast because its size depends only on the number of cells.
    slots = F.broadcast(
        _build_slot_ranges(pieces.sparkSession, plan_windows(histogram, depth))
    )
    assigned = (
        with_hashed_position(lengths, "cells", "draw")
        .join(slots, "cells")
        .where("position >= from_rank AND position < to_rank")
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (position - from_rank) div per_sequence"),
        )
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("cells"), "position")
    )
    placements = assigned.select(
        "piece_no", "sequence_id", (end_offset - F.col("length")).alias("offset")
    )
    return unpack_row_struct(
        materialized.join(placements, "piece_no"), "sequence_id", "offset"
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Return one row per sequence with ``ids``, the unpadded ``n_tokens``, and its pieces' ``doc_ids`` and ``offsets``.

    A sequence is padded to ``window`` unless its length is already a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    n_tokens = F.col("n_tokens")
    n_padding = (
        F.when(F.bit_count(n_tokens) == 1, 0).otherwise(window - n_tokens).cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(_ID_BYTES, "little").hex()), n_padding)
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts)
        .select(
            "sequence_id",
            F.concat(ids, padding).alias("ids"),
            "n_tokens",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
