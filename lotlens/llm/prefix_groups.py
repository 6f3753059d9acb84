"""Executor-side logic of the grouped prefix join: filter group pairs, expand them, and verify the candidate sets."""

from collections import defaultdict

import numpy as np
import pyarrow as pa

from lotlens.llm.arrays import (
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)


def _min_required_overlap(
    size: int, other_sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Return the smallest intersection size that meets the Jaccard threshold: 100 * intersection >= percent * union."""
    return -(-percent * (size + other_sizes) // (100 + percent))


def find_similar_pairs(sets: pa.Table, percent: int) -> pa.Table:
    """Return edges (``a``, ``b``) that connect similar sets within one block or across two blocks.

    Each row has a set's ``block``, ``node``, ``size``, its ``shared`` shingles ordered rarest first, and ``n_prefix``,
    the number of those shingles in its prefix. Sets already in the same connected component are not compared, so there
    are always fewer edges than sets, however many are similar.
    """
    blocks, nodes, sizes, n_prefix = (
        sets[name].to_numpy() for name in ("block", "node", "size", "n_prefix")
    )
    shingles, offsets = flatten_lists(sets["shared"])
    vocabulary, tokens = np.unique(shingles, return_inverse=True)
    starts, lengths = offsets[:-1], np.diff(offsets)

    rows_by_key = defaultdict(list)
    for row, start in enumerate(starts):
        rows_by_key[
            blocks[row], sizes[row], tokens[start : start + n_prefix[row]].tobytes()
        ].append(row)
    groups = [rows_by_key[key] for key in sorted(rows_by_key)]
    first_rows = np.array([rows[0] for rows in groups])
    n_members = np.array([len(rows) for rows in groups])
    members = np.concatenate(groups)
    member_starts = lengths_to_offsets(n_members)
    n_in_first_block = np.count_nonzero(blocks[first_rows] == blocks[first_rows[0]])

    # Build an inverted index of group prefixes. Each posting records the set's suffix length from that shingle on.
    postings = concat_ranges(starts[first_rows], n_prefix[first_rows])
    token_order = np.argsort(tokens[postings], kind="stable")
    posting_groups = lengths_to_row_indices(n_prefix[first_rows])[token_order]
    suffix_lengths = offsets[first_rows + 1][posting_groups] - postings[token_order]
    n_postings = np.bincount(tokens[postings], minlength=len(vocabulary))
    posting_starts = lengths_to_offsets(n_postings)

    roots = nodes.copy()
    token_mask = np.zeros(len(vocabulary), bool)
    for group, first_row in enumerate(first_rows[:n_in_first_block]):
        prefix = tokens[starts[first_row] : starts[first_row] + n_prefix[first_row]]
        matches = concat_ranges(posting_starts[prefix], n_postings[prefix])
        other_groups, first_match = np.unique(
            posting_groups[matches], return_index=True
        )
        # Positional filter: two sets share nothing before their first common prefix shingle, which bounds the overlap.
        max_overlap = np.minimum(
            suffix_lengths[matches[first_match]],
            lengths[first_row]
            - lengths_to_row_indices(n_postings[prefix])[first_match],
        )
        is_eligible = other_groups >= (
            group if n_in_first_block == len(groups) else n_in_first_block
        )
        other_groups = other_groups[
            is_eligible
            & (
                max_overlap
                >= _min_required_overlap(
                    sizes[first_row], sizes[first_rows[other_groups]], percent
                )
            )
        ]
        candidates = members[
            concat_ranges(member_starts[other_groups], n_members[other_groups])
        ]
        for row in groups[group]:
            unconnected = candidates[roots[candidates] != roots[row]]
            if len(unconnected):
                row_tokens = tokens[starts[row] : offsets[row + 1]]
                token_mask[row_tokens] = True
                hits = token_mask[
                    tokens[concat_ranges(starts[unconnected], lengths[unconnected])]
                ]
                token_mask[row_tokens] = False
                overlaps = np.add.reduceat(
                    hits, lengths_to_offsets(lengths[unconnected])[:-1], dtype=np.int64
                )
                roots_to_merge = roots[
                    np.append(
                        unconnected[
                            overlaps
                            >= _min_required_overlap(
                                sizes[row], sizes[unconnected], percent
                            )
                        ],
                        row,
                    )
                ]
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"a": nodes[roots != nodes], "b": roots[roots != nodes]})
