"""Secret detection and redaction, using regex rules for known formats and Markov models for other random strings."""

import random
import re
import string
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.arrays import flatten_strings
from lotlens.llm.frames import unique_column_name, with_struct_fields
from lotlens.llm.markov import RandomnessModel, encode_symbols
from lotlens.llm.samples import bounded_sample
from lotlens.llm.tasks import (
    WorkerSingleton,
    map_texts,
    iter_text_chunks,
    text_or_empty,
)

MIN_LENGTH = 16
MIN_BITS = 0.75
SAMPLE_DOCUMENTS = 1_000
PLACEHOLDER = "[SECRET]"

# Known secret formats: credential assignments, cloud access key ids, and long hexadecimal strings.
SECRET_PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]+""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
RANDOM_KIND = "random"
_MIN_ASSIGNED_LENGTH = 8
_ASSIGNED_VALUE_PATTERN = re.compile(r"""[:=] *["']?(.+)""")

# Common key alphabets: base64 (standard and URL-safe), base62, base36, base32 and hexadecimal.
_KEY_ALPHABETS = (
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
    string.ascii_letters + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    string.ascii_uppercase + "234567",
    "0123456789abcdef",
    "0123456789ABCDEF",
)
_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{2,}")


class Span(NamedTuple):
    """The kind and location of a detected secret. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_rule_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches. Assigned values must have at least eight characters."""
    return [
        Span(kind, *match.span())
        for kind, pattern in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if kind != "assign"
        or len(_ASSIGNED_VALUE_PATTERN.search(match[0])[1]) >= _MIN_ASSIGNED_LENGTH
    ]


def _find_random_spans(
    texts: pa.Array, model: RandomnessModel, min_bits: float
) -> Iterator[tuple[int, Span]]:
    """Yield the row index and span of each long run of key characters that the model classifies as random."""
    data, offsets = flatten_strings(texts)
    symbols = encode_symbols(data)
    is_boundary = np.diff(symbols > 0, prepend=False, append=False)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    long_runs = np.flatnonzero(np.diff(boundaries) >= MIN_LENGTH)
    long_runs = long_runs[symbols[boundaries[long_runs]] > 0]
    starts = boundaries[long_runs]
    lengths = boundaries[long_runs + 1] - boundaries[long_runs]
    is_random = model.score_runs(symbols, starts, lengths) >= min_bits
    starts = starts[is_random]
    lengths = lengths[is_random]

    rows = np.searchsorted(offsets, starts, "right") - 1
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    extra_bytes = np.searchsorted(continuation_bytes, starts) - np.searchsorted(
        continuation_bytes, offsets[rows]
    )
    for row, start, length in zip(
        rows.tolist(), (starts - offsets[rows] - extra_bytes).tolist(), lengths.tolist()
    ):
        yield row, Span(RANDOM_KIND, start, start + length)


def _sort_and_deduplicate_spans(spans: list[Span]) -> list[Span]:
    """Stable-sort spans by start offset and drop ``random`` spans already covered by a rule match."""
    deduplicated, max_end = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.kind != RANDOM_KIND or span.end > max_end:
            deduplicated.append(span)
            max_end = max(max_end, span.end)
    return deduplicated


def find_spans(
    texts: pa.Array, model: RandomnessModel, min_bits: float = MIN_BITS
) -> list[list[Span]]:
    """Return the spans of the secrets detected in each text."""
    # Prefilter in one linear-time pass so the individual rules run only on the few candidate texts.
    may_match = pc.match_substring_regex(
        texts, "|".join(SECRET_PATTERNS.values())
    ).to_pylist()
    spans = [
        find_rule_spans(texts[row].as_py()) if is_candidate else []
        for row, is_candidate in enumerate(may_match)
    ]
    for row, span in _find_random_spans(texts, model, min_bits):
        spans[row].append(span)
    return [_sort_and_deduplicate_spans(row_spans) for row_spans in spans]


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text_col: str = "text",
    min_bits: float = MIN_BITS,
) -> DataFrame:
    """Add a ``spans`` column with each detected secret's ``kind``, ``start`` and ``end``, without a shuffle.

    ``kind`` is a key of ``SECRET_PATTERNS``, or ``random`` for runs of 16 or more key characters whose log-likelihood
    ratio favors the random-string model by at least ``min_bits`` per character. Offsets are in code points. Spans are
    sorted by start, with ties broken by kind in the order above.

    Texts are scanned in full regardless of length; null or empty texts have no spans. Duplicate rows and other columns
    are preserved, an existing ``spans`` column is replaced, and empty input produces empty output.
    """
    shared_model = WorkerSingleton(docs.sparkSession, lambda: model)

    def scan_batch(texts: pa.Array) -> list[tuple]:
        return [(spans,) for spans in find_spans(texts, shared_model.get(), min_bits)]

    fields = {"spans": "array<struct<kind: string, start: bigint, end: bigint>>"}
    return with_struct_fields(docs, map_texts(text_col, fields, scan_batch))


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text_col: str = "text",
    min_bits: float = MIN_BITS,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace the secrets detected by :func:`scan_secrets` with ``placeholder``, merging overlapping spans.

    All rows and columns are preserved. Null texts and texts without secrets are left unchanged.
    """
    shared_model = WorkerSingleton(docs.sparkSession, lambda: model)

    def redact_batch(texts: pa.Array) -> list[tuple]:
        findings = enumerate(find_spans(texts, shared_model.get(), min_bits))
        return [
            (_redact_spans(texts[row].as_py(), spans, placeholder) if spans else None,)
            for row, spans in findings
        ]

    redacted_col = unique_column_name(docs, "changed")
    scanned_df = with_struct_fields(
        docs, map_texts(text_col, {redacted_col: "string"}, redact_batch)
    )
    return scanned_df.withColumn(text_col, F.coalesce(redacted_col, text_col)).drop(
        redacted_col
    )


def _generate_identifier(words: list[str], rng: random.Random) -> str:
    """Join words into a synthetic identifier, path or file name, occasionally with a numeric or date suffix."""
    separator, apply_case = rng.choice(
        [
            ("", str.title),
            ("", str.lower),
            ("", str.upper),
            ("_", str.lower),
            ("_", str.upper),
            ("-", str),
            ("/", str),
        ]
    )
    date = f"-{rng.randint(1990, 2039)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"
    suffix = rng.choices(
        ["", str(rng.randrange(100)), f"_{rng.randrange(10**9)}", date], [13, 1, 1, 1]
    )[0]
    return separator.join(map(apply_case, words)) + suffix


def _generate_samples(text: str) -> Iterator[tuple[str, bool]]:
    rng = random.Random(zlib.crc32(text.encode()))
    tokens = _TOKEN_PATTERN.findall(
        _redact_spans(text, _sort_and_deduplicate_spans(find_rule_spans(text)), " ")
    )
    # Exclude long tokens that are not plain words from the training data, since they may be secrets themselves.
    is_plain = re.compile(r"[A-Z]?[a-z]*|[A-Z]*|[0-9+/_-]*").fullmatch
    words = [
        token
        for token in dict.fromkeys(tokens)
        if len(token) < MIN_LENGTH or is_plain(token)
    ]
    yield from ((word, False) for word in words)
    yield from (
        (_generate_identifier(words[i : i + 3], rng), False)
        for i in range(0, len(words), 6)
    )
    for _ in range(0, len(words), 12):
        yield "".join(
            rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(MIN_LENGTH, 64))
        ), True


def build_labelled_samples(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Build (``text``, ``is_random``) training rows from an unlabelled corpus.

    Negative examples are words from at most ``max_documents`` documents, excluding rule matches, plus synthetic
    identifiers built from those words, so the model learns the corpus's own languages. Positive examples are random
    strings generated from common key alphabets.
    """

    def generate_sample_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            if rows := [
                sample
                for text in chunk["text"].to_pylist()
                for sample in _generate_samples(text)
            ]:
                yield pa.record_batch(
                    [list(column) for column in zip(*rows)], ["text", "is_random"]
                )

    text_df = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    return bounded_sample(text_df, "id", max_documents).mapInArrow(
        generate_sample_batches, "text string, is_random boolean"
    )
