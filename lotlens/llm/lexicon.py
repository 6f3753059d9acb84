"""Word and character n-gram features for a text classifier."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotlens.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    is_run_start,
    flatten_strings,
)
from lotlens.llm.shingles import TokenizedTexts, split_words

# N-gram sizes are in UTF-8 bytes, with a boundary marker at each end of the word. Eight bytes fit in one uint64.
NGRAM_SIZES = range(3, 9)

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    b"\0" + string.punctuation.encode(), b" " * (1 + len(string.punctuation))
)
_PRIOR_COUNT = 2
_FILTER_BITS = 18
_FILTER_MULTIPLIER = 0x9E3779B97F4A7C15


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase the texts and split them on ASCII whitespace and punctuation."""
    data, offsets = flatten_strings(pc.utf8_lower(texts))
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE)),
    ]
    return split_words(pa.Array.from_buffers(pa.large_string(), len(texts), buffers))


def _extract_ngrams(words: pa.Array) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Concatenate words with boundary markers. Return each byte's word index and, per size, the n-gram it starts."""
    data, offsets = flatten_strings(
        pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
    )
    word_ids = lengths_to_row_indices(np.diff(offsets)).astype(np.int32)
    byte_windows = np.ndarray(
        len(data), "<u8", data.tobytes() + bytes(8), strides=(1,)
    ).copy()
    return word_ids, (byte_windows & np.uint64(256**size - 1) for size in NGRAM_SIZES)


def _hash_to_filter_slots(ngrams: np.ndarray) -> np.ndarray:
    return (
        ngrams * np.uint64(_FILTER_MULTIPLIER) >> np.uint64(64 - _FILTER_BITS)
    ).view(np.int64)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    return np.argsort(-scores, kind="stable")[:k]


def _count_document_frequencies(
    texts: TokenizedTexts, labels: np.ndarray
) -> np.ndarray:
    """Return the document frequency of each distinct word, separately for labels 0 and 1."""
    counts = np.zeros((2, len(texts.distinct)), np.int32)
    for label, word_ids in zip(labels, np.split(texts.places, texts.offsets[1:-1])):
        if label in (0, 1):
            counts[label, np.unique(word_ids)] += 1
    return counts


class WordFeatureIndices(NamedTuple):
    """Word and n-gram embedding indices for each distinct word, plus a trailing padding entry."""

    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_offsets: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """Embedding vocabulary of words and character n-grams, with their log-count ratios between the two classes."""

    words: pa.Array
    word_evidence: np.ndarray
    grams: np.ndarray
    gram_evidence: np.ndarray

    @classmethod
    def fit(cls, texts: TokenizedTexts, labels: np.ndarray, top_k: int) -> "Lexicon":
        """Select the ``top_k`` most frequent words, and the ``top_k`` words and n-grams most predictive of label 1.

        Texts with a label other than 0 or 1 are not counted.
        """
        counts = _count_document_frequencies(texts, labels)
        class_ratio = (counts[1].sum() + 1) / (counts[0].sum() + 1)

        def compute_log_ratio(negative: np.ndarray, positive: np.ndarray) -> np.ndarray:
            return np.log(
                (positive + _PRIOR_COUNT) / (class_ratio * negative + _PRIOR_COUNT)
            )

        def select_top_ngrams(
            ngram_size: int, ngrams: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            valid_positions = np.flatnonzero(
                word_ids[: 1 - ngram_size] == word_ids[ngram_size - 1 :]
            )
            valid_positions = valid_positions[np.argsort(ngrams[valid_positions])]
            run_starts = np.flatnonzero(is_run_start(ngrams[valid_positions]))
            scores = compute_log_ratio(
                *(
                    np.add.reduceat(count[word_ids[valid_positions]], run_starts)
                    for count in counts
                )
            )
            top_indices = _top_k_indices(scores, top_k)
            return ngrams[valid_positions[run_starts[top_indices]]], scores[top_indices]

        word_ids, ngrams_by_size = _extract_ngrams(texts.distinct)
        ngrams, ngram_scores = map(
            np.concatenate, zip(*map(select_top_ngrams, NGRAM_SIZES, ngrams_by_size))
        )
        top_indices = _top_k_indices(ngram_scores, top_k)
        top_indices = top_indices[np.argsort(ngrams[top_indices])]

        word_scores = compute_log_ratio(*counts)
        vocab_ids = np.union1d(
            _top_k_indices(word_scores, top_k), _top_k_indices(sum(counts), top_k)
        )
        return cls(
            texts.distinct.take(vocab_ids),
            word_scores[vocab_ids],
            ngrams[top_indices],
            ngram_scores[top_indices],
        )

    def spell(self, words: pa.Array) -> WordFeatureIndices:
        """Look up distinct words. Out-of-vocabulary words map to ``len(self.words)``; unknown n-grams are skipped."""
        word_rows = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        bloom_filter = np.zeros(1 << _FILTER_BITS, bool)
        bloom_filter[_hash_to_filter_slots(self.grams)] = True
        word_ids, ngrams_by_size = _extract_ngrams(words)
        matched_word_ids, matched_rows = [], []
        for ngrams in ngrams_by_size:
            positions = np.flatnonzero(bloom_filter.take(_hash_to_filter_slots(ngrams)))
            rows = np.searchsorted(self.grams, ngrams[positions], "right") - 1
            in_vocab = self.grams[rows] == ngrams[positions]
            matched_word_ids.append(word_ids[positions[in_vocab]])
            matched_rows.append(rows[in_vocab])
        word_ids = np.concatenate(matched_word_ids)
        return WordFeatureIndices(
            np.append(word_rows, len(self.words)),
            np.concatenate(matched_rows)[np.argsort(word_ids, kind="stable")],
            lengths_to_offsets(np.bincount(word_ids, minlength=len(words) + 1)),
        )
