"""Fast, exact encoding for ``tokenizers`` vocabularies that discard whitespace.

Such a tokenizer encodes each whitespace-separated word independently. Because words repeat, the library is called
only for words missing from the worker's cache, and full texts are assembled from the cached token ids.
"""

import codecs
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from lotlens.llm.arrays import to_list_array, flatten_lists, lengths_to_offsets
from lotlens.llm.tasks import WorkerSingleton

MAX_CACHE_BYTES = 48 << 20
# The word cache is scanned once per chunk of texts, so avoid small chunks.
ENCODE_BYTES = 8 << 20

_WORDS_PER_CALL = 256
_PROBE_TEXT = "It's  a\ttest,\r\nof 12 Words .\x0b\x0cÉnd "

_LETTERS = [
    chr(code) for code in (*range(0x80), *range(0xC0, 0x100)) if chr(code).isalpha()
]
_PLAIN_WORD_PATTERN = f"^[{''.join(_LETTERS)}]+[.,]?$"
# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points from U+0100 up.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_REPLACEMENTS = {
    byte: 0x100 + index
    for index, byte in enumerate(_NON_PRINTABLE_BYTES)
    if byte != ord(" ")
}
_BYTE_SYMBOLS = "".join(chr(_BYTE_REPLACEMENTS.get(byte, byte)) for byte in range(256))


def _batch_words(words: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        [*range(0, len(words), _WORDS_PER_CALL), len(words)], words
    )


class _PlainWordEncoder:
    """Fast path that calls the BPE model directly for Latin-letter words with an optional trailing period or comma.

    The library spends two thirds of its time normalizing and pre-tokenizing, which for these words is just lowercasing.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
        self._ends_part = np.zeros(tokenizer.get_vocab_size(), bool)
        self._ends_part[
            [
                token_id
                for token, token_id in tokenizer.get_vocab().items()
                if token.endswith(suffix)
            ]
        ] = True

    def encode(self, words: pa.Array) -> pa.ListArray:
        parts = pc.utf8_lower(words)
        parts = pc.replace_substring(pc.replace_substring(parts, ".", " ."), ",", " ,")
        lines = pc.binary_join(_batch_words(parts), " ").cast(pa.binary()).to_pylist()
        symbols = [
            codecs.charmap_decode(line, "strict", _BYTE_SYMBOLS)[0] for line in lines
        ]
        encodings = (
            self._model.encode_batch_fast([line], add_special_tokens=False)[0].ids
            for line in symbols
        )
        ids = np.fromiter(chain.from_iterable(encodings), np.uint32)
        part_offsets = np.append(0, np.flatnonzero(self._ends_part[ids]) + 1)
        return to_list_array(
            ids,
            part_offsets.take(
                lengths_to_offsets(pc.count_substring(parts, " ").to_numpy() + 1),
                mode="clip",
            ),
        )


class WordEncoder:
    """Caching encoder that matches the library's output without special tokens, whose strings are treated as text."""

    def __init__(self, tokenizer_json: str, remembered_bytes: int = MAX_CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = self._tokenizer.get_vocab_size()
        self._limit = remembered_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array(
            [], pa.list_(pa.uint16() if self.n_ids <= 1 << 16 else pa.uint32())
        )
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if (
            expected_ids
            != self._encode_any(pa.array(_PROBE_TEXT.split())).flatten().to_pylist()
        ):
            raise ValueError(
                "this tokenizer encodes white space, so its words cannot be encoded one by one"
            )

        # Use the fast path only if it matches this tokenizer for every letter in every position of a word.
        fast_path = _PlainWordEncoder(self._tokenizer)
        probes = pa.array(
            [
                template.format(letter)
                for letter in _LETTERS
                for template in ("{}", "{}Es.", "a{}a,", "Th{}")
            ]
        )
        self._encode_plain = (
            fast_path.encode
            if fast_path.encode(probes) == self._encode_any(probes)
            else self._encode_any
        )

    def _encode_any(self, words: pa.Array) -> pa.ListArray:
        ids, lengths = [], [np.zeros(0, np.int64)]
        for batch in _batch_words(words):
            encoding = self._tokenizer.encode(
                batch.as_py(), is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoding.ids)
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.uint32),
            lengths_to_offsets(np.concatenate(lengths)),
        )

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        while len(self._words) and self._words.nbytes + self._ids.nbytes > self._limit:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._words, self._ids = (
                self._words[: len(self._words) * 3 // 4],
                self._ids[: len(self._ids) * 3 // 4],
            )
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            words.take(misses), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        cache_indices[np.append(misses[is_plain], misses[~is_plain])] = len(
            self._words
        ) + np.arange(len(misses))
        plain_words = words.take(misses[is_plain])
        other_words = words.take(misses[~is_plain])
        new_ids = pa.concat_arrays(
            [self._encode_plain(plain_words), self._encode_any(other_words)]
        )
        self._ids = pa.concat_arrays([self._ids, new_ids.cast(self._ids.type)])
        self._words = pa.concat_arrays([self._words, plain_words, other_words])
        return cache_indices

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the texts' offsets into them."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        list_offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        cache_indices = self._places(words.dictionary.cast(pa.string()))
        ids, word_offsets = flatten_lists(
            self._ids.take(cache_indices).take(words.indices)
        )
        offsets = word_offsets[list_offsets]
        return np.insert(ids.astype("<u4"), offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )


def shared_encoder(spark: SparkSession, tokenizer_path: str) -> WorkerSingleton:
    """Return a per-worker :class:`WordEncoder` singleton. Only the driver needs access to the tokenizer file."""
    return WorkerSingleton(
        spark, partial(WordEncoder, Path(tokenizer_path).read_text(encoding="utf-8"))
    )
