"""Byte-level BPE tokenization using tiktoken and a local rank file.

Token ids are serialized as binary values of little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``.
"""

import base64
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.tasks import WorkerSingleton, text_or_empty

# The pre-tokenization pattern that the 50k byte-level rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SEGMENT_CHARS = 32_768

# Boundaries that no SPLIT_PATTERN match or lookahead crosses: the start of a whitespace run, and punctuation that
# follows a digit or a Latin, kana or Han letter.
_SAFE_BOUNDARY = re.compile(
    r"""(?<=\S)[ \t\r\n]|(?<=[A-Za-z0-9ぁ-ゖ一-龥])[.,;:!?"/+、。，]"""
)


class BytePairCodec:
    """BPE encoder and decoder for individual strings."""

    def __init__(self, rank_data: bytes, segment_chars: int = SEGMENT_CHARS):
        fields = rank_data.split()
        self._ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in zip(fields[::2], fields[1::2])
        }
        self._segment_chars = segment_chars
        self._encoding = self._encoding_by(SPLIT_PATTERN)
        self._unsplit: tiktoken.Encoding | None = None

    def _encoding_by(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    def segments(self, text: str) -> Iterator[str]:
        """Split text at the first safe boundary after every ``segment_chars`` code points."""
        start = 0
        while boundary := _SAFE_BOUNDARY.search(text, start + self._segment_chars):
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]

    def _encode_segment(self, segment: str) -> np.ndarray:
        if len(segment) <= 4 * self._segment_chars:
            return self._encoding.encode_to_numpy(segment, disallowed_special=())
        # tiktoken's regex engine overflows its stack on very long runs, so pre-tokenize and encode each match separately.
        self._unsplit = self._unsplit or self._encoding_by(r"(?s).+")
        matches = regex.findall(SPLIT_PATTERN, segment)
        return np.concatenate(
            [
                self._unsplit.encode_to_numpy(match, disallowed_special=())
                for match in matches
            ]
        )

    def encode(self, text: str) -> bytes:
        """Encode text to token ids segment by segment. The result is identical to encoding the whole text at once."""
        return b"".join(
            self._encode_segment(segment).astype("<u4").tobytes()
            for segment in self.segments(text)
            if segment
        )

    def decode(self, ids: bytes) -> bytes:
        """Decode token ids to raw bytes. The result is not valid UTF-8 if the ids were truncated mid-character."""
        return self._encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist())


class BytePairEncoding:
    """BPE encoder and decoder for DataFrame columns. Requires no shuffle.

    Encoding and decoding preserve all rows, including duplicates, and all other columns. An existing output column is
    overwritten. Empty input produces empty output. The rank file only needs to be readable on the driver.
    """

    def __init__(
        self, spark: SparkSession, rank_path: str, segment_chars: int = SEGMENT_CHARS
    ):
        self._codec = WorkerSingleton(
            spark, partial(BytePairCodec, Path(rank_path).read_bytes(), segment_chars)
        )

    def ids_of(self, text: Column | str) -> Column:
        """Encode text of any length to token ids, treating null as empty and special tokens as ordinary text."""
        codec = self._codec

        def encode(texts: pa.Array) -> pa.Array:
            return pa.array(
                (codec.get().encode(value.as_py()) for value in texts),
                pa.binary(),
                size=len(texts),
            )

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for each Python UDF that consumes the ids.
        return F.arrow_udf(encode, "binary").asNondeterministic()(text_or_empty(text))

    def bytes_of(self, ids: Column | str) -> Column:
        """Decode token ids to raw bytes, treating null as empty. An out-of-vocabulary id fails the job."""
        codec = self._codec

        def decode(values: pa.Array) -> pa.Array:
            decoded = (codec.get().decode(value.as_py() or b"") for value in values)
            return pa.array(decoded, pa.binary(), size=len(values))

        return F.arrow_udf(decode, "binary")(ids)

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add an ``ids`` column with the token ids of ``text_col``."""
        return docs.withColumn("ids", self.ids_of(text_col))

    def decode(self, encoded: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Add a ``decoded`` column with the raw bytes decoded from ``ids_col``."""
        return encoded.withColumn("decoded", self.bytes_of(ids_col))
