import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotlens.llm.tables import vocabulary_path
from lotlens.llm.word_bpe import WordEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS

TEXTS = st.one_of(st.text("aAbsÉéßí'.,1 \n\x1c ́", max_size=30), st.text(max_size=20))


@pytest.fixture(scope="module")
def forgetful(word_vocabulary):
    return WordEncoder(Path(word_vocabulary).read_text(), remembered_bytes=1000)


@settings(deadline=None, max_examples=400)
@given(st.lists(st.one_of(TEXTS, st.sampled_from(EDGE_CASE_TEXTS[1:])), max_size=5))
def test_token_ids_match_library_regardless_of_cache_state(
    forgetful, library_ids, texts
):
    ids, offsets = forgetful.encode(pa.array(texts, pa.string()), 7)
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [[*library_ids(text), 7] for text in texts]


def test_case_sensitive_tokenizer_skips_fast_path(word_vocabulary):
    tokenizer_json = json.dumps(
        json.loads(Path(word_vocabulary).read_text()) | {"normalizer": None}
    )
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Mixed CASE, here.", add_special_tokens=False)
        .ids
    )
    assert WordEncoder(tokenizer_json).encode(pa.array(["Mixed CASE, here."]), 1)[
        0
    ].tolist() == [*expected, 1]


def test_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(Path(vocabulary_path("byte_bpe_50k.json")).read_text())
