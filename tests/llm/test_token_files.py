import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from lotlens.llm import queries
from lotlens.llm.range_coder import (
    MAX_VOCABULARY,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from lotlens.llm.tables import read_corpus_table
from lotlens.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import COLLIDING_COLUMNS, EDGE_CASE_TEXTS, documents, prose
from tests.support import settings as session_settings


def bits_per_id(token_ids, vocab_size):
    block = encode_block(token_ids, vocab_size)
    assert np.array_equal(decode_block(block), token_ids)
    return 8 * len(block) / len(token_ids)


@settings(deadline=None, max_examples=40)
@given(st.lists(st.sampled_from([0, 1, 2, 299]), max_size=60))
def test_short_blocks_round_trip(token_ids):
    assert (
        decode_block(encode_block(np.array(token_ids, "<u4"), 300)).tolist()
        == token_ids
    )


def test_random_tokens_round_trip_at_max_vocabulary_size():
    assert (
        bits_per_id(
            np.random.default_rng(0).integers(MAX_VOCABULARY, size=300_001),
            MAX_VOCABULARY,
        )
        < 20.5
    )


def test_range_coder_learns_each_context_order():
    rng = np.random.default_rng(1)
    order0_ids = rng.choice(4, 200_000, p=[0.5, 0.25, 0.125, 0.125])
    first, second = rng.integers(64, size=(2, 300_000))
    order1_ids = np.column_stack([first, 64 + first]).ravel()
    order2_ids = np.column_stack(
        [first, 64 + second, 128 + (first + second) % 64]
    ).ravel()
    # The entropies are 1.75, 3 and 4 bits per token; an order-0 model alone achieves 1.75, 7 and 7.6.
    assert bits_per_id(order0_ids, 5000) < 2.1
    assert bits_per_id(order1_ids, 5000) < 3.9
    assert bits_per_id(order2_ids, 5000) < 5.6
    assert bits_per_id(np.zeros(100_000, "<u4"), 1) < 0.3


def test_rejects_corrupt_blocks_and_out_of_vocabulary_ids():
    block = encode_block(np.arange(3000) % 70, 100)
    # Deliberately corrupted test blocks. The last one has a valid checksum over a corrupt payload.
    flipped = block[:60] + bytes([block[60] ^ 1]) + block[61:]
    for corrupt_block in (
        flipped,
        block[:-5],
        b"",
        flipped[:-4] + zlib.crc32(flipped[:-4]).to_bytes(4, "little"),
    ):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)
    with pytest.raises(ValueError, match="vocabulary"):
        encode_block(np.array([100]), 100)


def test_edge_case_documents_round_trip_in_order_across_blocks_and_files(
    spark, tmp_path, word_vocabulary, library_ids
):
    texts = [
        "no id",
        *EDGE_CASE_TEXTS,
        prose(1, 30_000),
        "twice",
        "twice",
        *(prose(seed, 30) for seed in range(20)),
    ]
    doc_ids = [None, -(2**63), *range(7), 8, 9, 9, *range(2**62, 2**62 + 20)]
    path = str(tmp_path / "tokens")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            documents(spark, texts, doc_ids, COLLIDING_COLUMNS),
            path,
            word_vocabulary,
            2,
            block_tokens=200,
        )
    rows = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
    expected = [[*library_ids(text), 2] for text in texts]
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ] == list(zip(doc_ids, expected))
    assert [row.start for row in rows] == [0, *accumulate(map(len, expected))][:-1]

    blocks_by_file = [
        pq.read_table(file)["doc_ids"].to_pylist()
        for file in sorted(tmp_path.glob("tokens/part-*"))
    ]
    assert [
        doc_id for blocks in blocks_by_file for block in blocks for doc_id in block
    ] == doc_ids
    assert 1 < len(blocks_by_file) < sum(map(len, blocks_by_file))


def test_corrupt_file_fails_the_job(spark, tmp_path, word_vocabulary):
    write_token_files(
        documents(spark, ["some text"]), str(tmp_path / "good"), word_vocabulary, 2
    )
    blocks_df = spark.read.parquet(str(tmp_path / "good"))
    blocks_df.withColumn("block", blocks_df.block.substr(1, 30)).write.parquet(
        str(tmp_path / "cut")
    )
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path / "cut")).collect()


def test_empty_input_produces_empty_token_stream(spark, tmp_path, word_vocabulary):
    write_token_files(
        documents(spark, []), str(tmp_path / "tokens"), word_vocabulary, 2
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []


def test_query_round_trip_matches_reference_tokenizer(spark, small_dir, library_ids):
    docs = sorted(read_corpus_table(spark, small_dir, "documents").collect())
    token_arrays = [np.array([*library_ids(doc.text), 2], "<u4") for doc in docs]
    starts = [0, *accumulate(map(len, token_arrays))]
    expected = [
        (doc.doc_id, start, len(ids), zlib.crc32(ids))
        for doc, start, ids in zip(docs, starts, token_arrays)
    ]
    assert sorted(queries.token_file_round_trip(spark, small_dir).collect()) == expected
