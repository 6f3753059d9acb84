import base64
import hashlib
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lotlens.llm import queries
from lotlens.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec, BytePairEncoding
from lotlens.llm.tables import read_corpus_table, vocabulary_path
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    prose,
)
from tests.support import collect_by_key, get_final_plan


@pytest.fixture(scope="module")
def rank_path():
    return vocabulary_path(queries.BYTE_RANKS_FILE)


@pytest.fixture(scope="module")
def whole_ids(rank_path):
    """Reference encoder that returns tiktoken's token ids for an unsegmented text, packed as bytes."""
    lines = map(bytes.split, Path(rank_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def cutting_everywhere(rank_path):
    return BytePairCodec(Path(rank_path).read_bytes(), segment_chars=1)


@settings(deadline=None, max_examples=500)
@given(st.text("ab's1.,!\"/ \n\r\t\x1c\x85 　é日。😀", max_size=40))
def test_splitting_at_every_safe_boundary_preserves_token_ids(
    cutting_everywhere, whole_ids, text
):
    assert cutting_everywhere.encode(text) == whole_ids(text)


@pytest.mark.parametrize("unit", [" ", "a", "日"])
def test_long_text_without_boundaries_round_trips(rank_path, unit):
    codec = BytePairCodec(Path(rank_path).read_bytes())
    text = unit * (1_100_000 // len(unit.encode())) + "x"
    assert codec.decode(codec.encode(text)) == text.encode()


def test_partial_character_tokens_decode_to_raw_bytes(cutting_everywhere):
    token_ids = cutting_everywhere.encode("😀")
    parts = [
        cutting_everywhere.decode(token_ids[offset : offset + 4])
        for offset in range(0, len(token_ids), 4)
    ]
    assert len(parts) > 1 and b"".join(parts) == "😀".encode()


def test_edge_case_rows_round_trip(spark, rank_path, whole_ids):
    encoding = BytePairEncoding(spark, rank_path)
    texts = [*EDGE_CASE_TEXTS, prose(1, 100_000, 40), "again", "again"]
    docs_df = documents(
        spark, texts, [*range(8), None, 9, 9], (*COLLIDING_COLUMNS, "ids")
    )
    result_df = encoding.decode(encoding.encode(docs_df))
    rows = result_df.collect()
    assert len(rows) == len(texts)
    assert all(
        row.ids == whole_ids(row.text) and row.decoded == (row.text or "").encode()
        for row in rows
    )
    assert_colliding_columns_preserved(result_df)
    assert encoding.decode(encoding.encode(documents(spark, []))).collect() == []
    assert (
        encoding.decode(spark.createDataFrame([(None,)], "ids binary")).first().decoded
        == b""
    )


def test_query_encodes_each_text_once(spark, small_dir, whole_ids):
    result_df = queries.byte_bpe_round_trip(spark, small_dir)
    assert get_final_plan(result_df).count("encode(") == 1
    digests = collect_by_key(result_df, "doc_id")
    for doc in read_corpus_table(spark, small_dir, "documents").collect():
        ids = whole_ids(doc.text)
        expected = (
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(doc.text.encode()).hexdigest(),
        )
        assert digests[doc.doc_id][1:] == expected
