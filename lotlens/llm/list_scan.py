"""Scoring queries against vectors inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lotlens.llm.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    lengths_to_row_indices,
    is_run_start,
)
from lotlens.llm.centroids import split_row_blocks

# A matrix product may be off by this share of the product of the norms, and differently from place to place.
_ROUNDING_TOLERANCE = 1e-12


def vectors_to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """The ``vector`` column of at least one row, in double precision."""
    return flatten_lists(rows["vector"])[0].reshape(len(rows), -1).astype(np.float64)


def _positions_in_runs(keys: np.ndarray) -> np.ndarray:
    return np.arange(len(keys)) - np.maximum.accumulate(
        np.arange(len(keys)) * is_run_start(keys)
    )


class TopKSelector:
    """Finds each query's ``k`` vectors of the largest inner product among those it is compared with.

    Matrix products narrow the field. The rest are scored again pair by pair, which gives equal vectors equal scores,
    so ties go to the smaller id in every task alike.
    """

    def __init__(self, queries: pa.Table, vectors: pa.Table | pa.RecordBatch, k: int):
        self._queries = vectors_to_matrix(queries)
        self._query_ids = queries["id"].to_numpy()
        self._vectors = vectors_to_matrix(vectors)
        self._ids = vectors["id"].to_numpy()
        self._k = k
        self._slack = (
            _ROUNDING_TOLERANCE
            * np.linalg.norm(self._queries, axis=1)
            * np.linalg.norm(self._vectors, axis=1).max()
        )
        self._floors = np.full(len(queries), -np.inf)
        self._found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]

    def _without_surplus_copies(self, rows: np.ndarray) -> np.ndarray:
        """Of equal vectors only the k + 1 smallest ids can be in any answer, one of them being the query itself."""
        as_bytes = self._vectors[rows].view(f"V{self._vectors[0].nbytes}").ravel()
        kinds = np.unique(as_bytes, return_inverse=True)[1]
        order = np.lexsort((self._ids[rows], kinds))
        return rows[order[_positions_in_runs(kinds[order]) <= self._k]]

    def compare(self, query_rows: np.ndarray, rows: np.ndarray) -> None:
        """Compare some of the queries with some distinct vectors, leaving out a query's own id."""
        rows = self._without_surplus_copies(rows)
        vectors = self._vectors[rows].T
        ids = self._ids[rows]
        for block in split_row_blocks(len(query_rows), len(rows)):
            asking = query_rows[block]
            is_other = self._query_ids[asking, None] != ids
            scores = np.where(is_other, self._queries[asking] @ vectors, -np.inf)
            if len(rows) >= self._k:
                kth = np.partition(scores, -self._k, axis=1)[:, -self._k]
                self._floors[asking] = np.maximum(
                    self._floors[asking], kth - self._slack[asking]
                )
            at_query, at_row = (
                is_other & (scores >= self._floors[asking, None])
            ).nonzero()
            self._found.append(
                (asking[at_query], rows[at_row], scores[at_query, at_row])
            )

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The query rows, vector rows and exact scores of the answers, by query and then best first."""
        queries, rows, scores = map(np.concatenate, zip(*self._found))
        kept = np.flatnonzero(scores >= self._floors[queries])
        kept = kept[np.lexsort((self._ids[rows[kept]], queries[kept]))]
        kept = kept[is_run_start(queries[kept]) | is_run_start(self._ids[rows[kept]])]
        queries = queries[kept]
        rows = rows[kept]
        scores = scores[kept]
        for block in split_row_blocks(len(rows), self._vectors.shape[1]):
            scores[block] = (
                self._queries[queries[block]] * self._vectors[rows[block]]
            ).sum(1) + 0.0
        order = np.lexsort((-scores, queries))
        order = order[_positions_in_runs(queries[order]) < self._k]
        return queries[order], rows[order], scores[order]


def _group_rows_by_list(list_numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(list_numbers, kind="stable")
    firsts = np.flatnonzero(is_run_start(list_numbers[order]))
    return zip(list_numbers[order[firsts]].tolist(), np.split(order, firsts[1:]))


def scan_page(postings: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    """For each probe, the ids and scores of its best ``k`` among this page's postings of the ``lists`` it names."""
    queries = np.zeros(0, np.int64)
    ids = np.zeros(0, np.int64)
    scores = np.zeros(0)
    if len(postings) and len(probes):
        shortlist = TopKSelector(probes, postings, k)
        held = dict(_group_rows_by_list(postings["list_no"].to_numpy()))
        asked, offsets = flatten_lists(probes["lists"])
        askers = lengths_to_row_indices(np.diff(offsets))
        for list_no, places in _group_rows_by_list(asked):
            if list_no in held:
                shortlist.compare(askers[places], held[list_no])
        queries, rows, scores = shortlist.best()
        ids = postings["id"].to_numpy()[rows]
    offsets = lengths_to_offsets(np.bincount(queries, minlength=len(probes)))
    answers = probes.select(["id", "page"]).append_column(
        "ids", to_list_array(ids, offsets)
    )
    return answers.append_column("scores", to_list_array(scores, offsets))
