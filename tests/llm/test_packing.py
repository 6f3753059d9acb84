import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotlens.llm import queries
from lotlens.llm.pack_plan import (
    enumerate_exact_packings,
    plan_windows,
    solve_repeat_counts,
)
from lotlens.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from lotlens.llm.tables import read_corpus_table
from tests.llm.corpus import COLLIDING_COLUMNS, EDGE_CASE_TEXTS, documents, prose


def sequence_lengths(pieces, window):
    """Return the length of each sequence, asserting that its pieces are contiguous and fit in the window."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for offsets, lengths in (
        zip(*sorted(placements)) for placements in sequences.values()
    ):
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= window
        )
    return [
        sum(length for _, length in placements) for placements in sequences.values()
    ]


def test_each_exact_packing_is_enumerated_once():
    packings = [
        packing
        for depth in (1, 2, 3)
        for packing in combinations_with_replacement(range(12, 0, -1), depth)
    ]
    assert sorted(enumerate_exact_packings(12, 3)) == sorted(
        packing for packing in packings if sum(packing) == 12
    )


@pytest.mark.parametrize("seed", range(5))
def test_repeat_counts_satisfy_least_squares_optimality_conditions(seed):
    histogram = np.append(0, np.random.default_rng(seed).integers(0, 1000, 24))
    packings = np.array(
        [
            packing + (0,) * (3 - len(packing))
            for packing in enumerate_exact_packings(24, 3)
        ]
    )
    repeat_counts = solve_repeat_counts(packings, histogram)
    packing_matrix = np.array(
        [np.bincount(packing, minlength=25) for packing in packings]
    ).T
    neg_gradient = packing_matrix.T @ (
        (np.arange(25) / 25) ** 2 * (histogram - packing_matrix @ repeat_counts)
    )
    assert (
        repeat_counts.min() >= 0
        and neg_gradient.max() < 1e-5
        and np.abs(neg_gradient[repeat_counts > 0]).max() < 1e-5
    )


def test_least_squares_finds_the_perfect_packing_that_best_fit_misses():
    histogram = np.bincount([4, 4, 3, 3, 3, 3], minlength=11) * 10**9
    assert plan_windows(histogram, 3) == [((4, 3, 3), 2 * 10**9)]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 100, 10**11]), min_size=1, max_size=16),
    st.integers(1, 4),
)
def test_plan_has_exactly_one_slot_per_piece(counts, depth):
    slot_counts = Counter()
    for lengths, n_windows in plan_windows(np.array([0, *counts]), depth):
        assert sum(lengths) <= len(counts) and n_windows > 0
        for length in lengths:
            slot_counts[length] += n_windows
    assert [slot_counts[length] for length in range(1, len(counts) + 1)] == counts


def test_edge_case_documents_round_trip_through_packed_sequences(
    spark, word_vocabulary, library_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 40_000),
        "twice",
        "twice",
        *(prose(seed, seed) for seed in range(60)),
    ]
    doc_ids = [*range(8), None, 9, 9, *range(10, 70)]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            documents(spark, texts, doc_ids, COLLIDING_COLUMNS),
            word_vocabulary,
            1,
            window=100,
        ),
        window=100,
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=513, window=100).collect()
    }
    assert sum(sequence_lengths(pieces, 100)) == sum(
        len(library_ids(text)) + 1 for text in texts
    )
    expected = {doc_id: [*library_ids(text), 1] for doc_id, text in zip(doc_ids, texts)}
    for piece in pieces:
        actual = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        assert actual.tolist() == expected[piece.doc_id][piece.start :][: piece.length]
    for row in sequences.values():
        padding = np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist()
        assert padding == (
            [] if row.n_tokens.bit_count() == 1 else [513] * (100 - row.n_tokens)
        )


def test_packing_equal_length_pieces_preserves_extra_columns(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0L AS start", "680L AS length"
    )
    rows = pack_pieces(
        pieces_df.selectExpr("*", "'kept' AS cells", "1 AS offset")
    ).collect()
    assert sequence_lengths(rows, 2048) == [2040] * 1000 and {
        row.cells for row in rows
    } == {"kept"}


def test_handles_empty_input_and_rejects_oversized_pieces(spark, word_vocabulary):
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), word_vocabulary, 1)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="no length from 1 to 2048"):
        pack_pieces(
            spark.range(1).selectExpr("id AS doc_id", "0L AS start", "2049L AS length")
        )


def test_query_packs_every_token_with_little_padding(spark, data_dir, library_ids):
    pieces = queries.sequence_packing(spark, data_dir).collect()
    docs = read_corpus_table(spark, data_dir, "documents").collect()
    token_ids = {
        doc.doc_id: np.array([*library_ids(doc.text), 1], "<u4") for doc in docs
    }
    lengths = sequence_lengths(pieces, 2048)
    assert (
        sum(lengths) == sum(map(len, token_ids.values())) > 0.99 * 2048 * len(lengths)
    )
    assert all(
        piece.ids_crc32
        == zlib.crc32(token_ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
