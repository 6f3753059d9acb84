"""Word tokenization and shingling: convert texts to sets of 64-bit word n-gram hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lotlens.llm.arrays import mix64, lengths_to_offsets, is_run_start


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded words for a batch of texts.

    ``distinct`` is the vocabulary, ``places`` holds each word's vocabulary index, and ``offsets`` marks the text
    boundaries in ``places``.
    """

    distinct: pa.Array
    places: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_idx = np.flatnonzero(word_ids == encoded.dictionary.index("").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(word_ids, empty_idx),
        offsets - np.searchsorted(empty_idx, offsets),
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words produces one shingle of all its words; a text with no words produces none.
    """
    vocab, word_ids, offsets = split_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab.cast(pa.large_binary()).to_pylist()),
        np.uint64,
    )
    # Pad each text with zeros so that shingles do not cross text boundaries.
    padded = np.insert(word_hashes[word_ids], np.repeat(offsets[1:], width), 0)
    hashes = padded[: len(padded) - width]
    for shift in range(1, width):
        hashes = mix64(hashes) + padded[shift : len(padded) - width + shift]
    hashes = hashes.view(np.int64)

    hash_sets = []
    for row, (start, n_words) in enumerate(
        zip(offsets.tolist(), np.diff(offsets).tolist())
    ):
        sorted_hashes = np.sort(
            hashes[start + row * width :][: max(n_words - width + 1, min(n_words, 1))]
        )
        hash_sets.append(sorted_hashes[is_run_start(sorted_hashes)])
    return hash_sets
