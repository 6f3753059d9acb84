"""All credentials in this file are made up for the tests."""

import base64
import hashlib
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotlens.llm import queries
from lotlens.llm.markov import RandomnessModel
from lotlens.llm.secret_scan import (
    MIN_BITS,
    find_spans,
    build_labelled_samples,
    redact_secrets,
    scan_secrets,
)
from lotlens.llm.tables import read_corpus_table
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    prose,
)
from tests.support import collect_by_key

KEY = "q7XfL2vZp9RkT4mWc8YhB3nJ"
REFERENCE_RULES = [
    (
        "assign",
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
        ),
        2,
        8,
    ),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return RandomnessModel.fit(
        build_labelled_samples(
            documents(spark, [prose(seed, 400) for seed in range(60)])
        )
    )


FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "ſecret",
    "toKen",
    "=",
    " : ",
    '"',
    "AKIA",
    "0a1b2c3d" * 2,
    "ABC12",
    "é ",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_rule_spans_match_reference_regexes(model, texts):
    rule_spans = [
        [span for span in spans if span.kind != "random"]
        for spans in find_spans(pa.array(texts), model)
    ]
    assert rule_spans == [find_reference_spans(text) for text in texts]


def test_model_distinguishes_unseen_keys_from_identifiers(model):
    rng = random.Random(5)
    keys = [
        encode(rng.randbytes(15)).decode()
        for encode in (base64.b64encode, base64.b32encode) * 200
    ]
    keys += [rng.randbytes(12).hex() for _ in range(200)]
    words = re.findall("[a-z]+", prose(999, 3000))
    styles = (("_", str), ("", str.title))
    identifiers = [
        separator.join(map(case_fn, words[i : i + 4]))
        for i in range(600)
        for separator, case_fn in styles
    ]
    assert (model.score(keys) >= MIN_BITS).mean() > 0.95
    assert (model.score(identifiers) >= MIN_BITS).mean() < 0.005


def test_randomness_scores_follow_training_labels(spark):
    samples = [
        ("abababababababab", True),
        ("cdcdcdcdcdcdcdcd", False),
        (None, True),
        ("ab", None),
    ] * 50
    fitted_model = RandomnessModel.fit(
        spark.createDataFrame(samples, "text string, is_random boolean")
    )
    assert (
        fitted_model.score(["ababab"])[0] > 1 > -1 > fitted_model.score(["cdcdcd"])[0]
    )


def test_spans_are_code_point_offsets_into_full_text(spark, model):
    long_text = prose(1, 800_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"😀 é {KEY} and token='{'ab12' * 8}'",
        f"{long_text} {KEY}",
        KEY[:12],
        KEY[12:],
    ]
    result_df = scan_secrets(
        documents(spark, texts, clashing=(*COLLIDING_COLUMNS, "spans"), n_partitions=1),
        model,
    )
    spans_by_doc = {
        row.doc_id: [tuple(span) for span in row.spans]
        for row in result_df.drop("text").collect()
        if row.spans
    }
    assert spans_by_doc == {
        len(EDGE_CASE_TEXTS): [("random", 4, 28), ("assign", 33, 72), ("hex", 40, 72)],
        len(EDGE_CASE_TEXTS) + 1: [("random", len(long_text) + 1, len(long_text) + 25)],
    }
    assert_colliding_columns_preserved(result_df)


def test_redaction_replaces_only_detected_secrets(spark, model):
    texts = [None, "", "plain", f"é {KEY}, secret={'0f' * 20} end", f"{KEY}", f"{KEY}"]
    result_df = redact_secrets(
        documents(spark, texts, [1, 2, None, 4, 5, 5], COLLIDING_COLUMNS), model
    )
    assert sorted(map(repr, (row.text for row in result_df.collect()))) == sorted(
        map(
            repr,
            [None, "", "plain", "é [SECRET], [SECRET] end", "[SECRET]", "[SECRET]"],
        )
    )
    assert result_df.columns == ["doc_id", "text", *COLLIDING_COLUMNS]
    assert_colliding_columns_preserved(result_df)


def test_model_fitted_on_empty_corpus_scores_zero(spark):
    empty_df = documents(spark, [])
    fitted_model = RandomnessModel.fit(build_labelled_samples(empty_df))
    assert (
        fitted_model.score([KEY, ""]).tolist() == [0, 0]
        and scan_secrets(empty_df, fitted_model).collect() == []
    )


def test_query_reports_all_rule_spans_with_few_false_positives(spark, data_dir):
    rows_by_doc = collect_by_key(queries.secret_scan(spark, data_dir), "doc_id")
    for doc in read_corpus_table(spark, data_dir, "documents").collect():
        spans, row = find_reference_spans(doc.text), rows_by_doc[doc.doc_id]
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(spans) and set(
            serialized_spans
        ) <= set(row.spans.split(","))
    assert (
        sum("random" in row.spans for row in rows_by_doc.values())
        <= len(rows_by_doc) / 200
    )
