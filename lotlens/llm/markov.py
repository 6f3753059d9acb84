"""Distinguish random strings from ordinary identifiers using the likelihood ratio of two character Markov models."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    flatten_strings,
)
from lotlens.llm.tasks import iter_text_chunks, text_or_empty

# Character classes used in keys and identifiers. Symbol 0 represents any other character and the start of a string.
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_N_SYMBOLS = len(_ALPHABET) + 1
_BYTE_TO_SYMBOL = bytes(_ALPHABET.find(chr(byte)) + 1 for byte in range(256))
_SYMBOL_TO_CLASS = np.repeat(
    np.arange(len(_CHAR_CLASSES) + 1), [1, *map(len, _CHAR_CLASSES)]
)

# Interpolation weights for the trigram, bigram and character-class bigram probabilities.
_MIXTURE_WEIGHTS = (0.4, 0.3, 0.3)
# Contexts with fewer observations than this rely mostly on the lower-order model.
_BACKOFF_COUNT = 30


def encode_symbols(data: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to its symbol id."""
    return np.frombuffer(data.tobytes().translate(_BYTE_TO_SYMBOL), np.uint8)


def _encode_trigrams(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Encode each symbol of the given strings and its two predecessors as a single trigram index."""
    current = symbols[concat_ranges(starts, lengths)].astype(np.int64)
    pos = np.arange(len(current)) - np.repeat(lengths_to_offsets(lengths)[:-1], lengths)
    return (
        np.roll(current, 2) * (pos > 1) * _N_SYMBOLS + np.roll(current, 1) * (pos > 0)
    ) * _N_SYMBOLS + current


def _smooth_counts(counts: np.ndarray, backoff_probs: np.ndarray) -> np.ndarray:
    return (counts + _BACKOFF_COUNT * backoff_probs) / (
        counts.sum(-1, keepdims=True) + _BACKOFF_COUNT
    )


def _log_probabilities(triples: np.ndarray) -> np.ndarray:
    """Estimate the log2 probability of each symbol given the previous two, from one model's trigram counts."""
    bigram_counts = triples.sum(0)
    membership = np.eye(len(_CHAR_CLASSES) + 1)[_SYMBOL_TO_CLASS]
    class_sizes = membership.sum(0)
    class_transitions = _smooth_counts(
        membership.T @ bigram_counts @ membership, class_sizes / _N_SYMBOLS
    )
    p_class = membership @ (class_transitions / class_sizes) @ membership.T
    p_bigram = _smooth_counts(bigram_counts, p_class)
    return np.log2(
        _MIXTURE_WEIGHTS[0] * _smooth_counts(triples, p_bigram)
        + _MIXTURE_WEIGHTS[1] * p_bigram
        + _MIXTURE_WEIGHTS[2] * p_class
    )


def _count_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * _N_SYMBOLS**3, np.int64)
    for chunk in iter_text_chunks(batches):
        data, offsets = flatten_strings(chunk["text"])
        lengths = np.diff(offsets)
        model_offsets = np.repeat(
            chunk["is_random"].to_numpy(zero_copy_only=False) * _N_SYMBOLS**3, lengths
        )
        np.add.at(
            counts,
            model_offsets
            + _encode_trigrams(encode_symbols(data), offsets[:-1], lengths),
            1,
        )
    observed = np.flatnonzero(counts)
    yield pa.record_batch({"cell": observed, "n": counts[observed]})


@dataclass(frozen=True)
class RandomnessModel:
    """Character trigram model holding the log2 likelihood ratios of random strings versus identifiers."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit both models on (``text``, ``is_random``) rows, ignoring rows with a null in either column.

        Only a fixed-size count table is collected to the driver. With no samples, every string scores 0.
        """
        labelled = samples.select(
            text_or_empty("text").alias("text"), F.col("is_random").cast("boolean")
        ).dropna()
        partial_counts = labelled.mapInArrow(
            _count_transitions, "cell bigint, n bigint"
        )
        totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(2 * _N_SYMBOLS**3)
        counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
        logp_identifier, logp_random = map(
            _log_probabilities, counts.reshape(2, _N_SYMBOLS, _N_SYMBOLS, _N_SYMBOLS)
        )
        return cls((logp_random - logp_identifier).astype(np.float32).ravel())

    def score_runs(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood ratio of each run of symbols, in bits per character."""
        char_scores = self.log_ratios[_encode_trigrams(symbols, starts, lengths)]
        return np.bincount(
            lengths_to_row_indices(lengths), char_scores, len(lengths)
        ) / np.maximum(lengths, 1)

    def score(self, strings: list[str]) -> np.ndarray:
        """Return the log-likelihood ratio of each string, in bits per character."""
        data, offsets = flatten_strings(pa.array(strings, pa.string()))
        return self.score_runs(encode_symbols(data), offsets[:-1], np.diff(offsets))
