"""Helpers for processing feature rows as dense matrices in Spark tasks that need linear algebra."""

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add, itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

# Maximum number of partial results merged by one task, and collected to the driver in one pass.
_TREE_FAN_IN = 64
_MAX_COLLECTED_PARTIALS = 8
_ROWS_PER_MATRIX = 1_250


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into small slices to limit the size of the copies made by matrix operations."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_MATRIX):
            yield batch.slice(start, _ROWS_PER_MATRIX)


def as_matrix(batch: pa.RecordBatch, n_features: int) -> np.ndarray:
    """Convert the ``features`` column of an Arrow batch to a matrix with one row per record."""
    return batch.column("features").flatten().to_numpy().reshape(-1, n_features)


def as_arrays(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


@dataclass(frozen=True)
class InputTransform:
    """Converts an Arrow batch to model inputs by centring, scaling and optionally projecting onto ``components``."""

    means: np.ndarray
    factors: np.ndarray
    components: np.ndarray | None = None

    @property
    def width(self) -> int:
        """The number of model inputs."""
        return len(self.means if self.components is None else self.components)

    def __call__(self, batch: pa.RecordBatch) -> np.ndarray:
        scaled = (as_matrix(batch, len(self.means)) - self.means) * self.factors
        return scaled if self.components is None else scaled @ self.components.T


def map_batches(df: DataFrame, func: Callable[[pa.RecordBatch], Any]) -> RDD:
    """Apply ``func`` to each small Arrow batch of ``df``.

    Returns an RDD because only RDDs can cache matrices as they are and sum them with a tree reduction, which
    avoids sending every task's partial result to a single process.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch({"digest": [pickle.dumps(func(batch))]})

    return df.mapInArrow(map_partition, "digest binary").rdd.map(
        lambda row: pickle.loads(row.digest)
    )


def tree_reduce(
    partials: RDD, zero_value: Any, merge: Callable[[Any, Any], Any] = add
) -> Any:
    """Reduce partial results in partition order, merging on the executors until few enough remain to collect."""

    def merge_in_order(
        index: int, indexed_parts: Iterator[tuple[int, Any]]
    ) -> Iterator[tuple[int, Any]]:
        if parts := [part for _, part in sorted(indexed_parts, key=itemgetter(0))]:
            yield index, reduce(merge, parts)

    totals = partials.mapPartitionsWithIndex(
        lambda index, parts: [(index, reduce(merge, parts, zero_value))]
    )
    n_partitions = totals.getNumPartitions()
    while n_partitions > _MAX_COLLECTED_PARTIALS:
        n_partitions = math.ceil(n_partitions / _TREE_FAN_IN)
        totals = totals.partitionBy(
            n_partitions, lambda index: index // _TREE_FAN_IN
        ).mapPartitionsWithIndex(merge_in_order)
    return reduce(merge, (part for _, part in totals.collect()), zero_value)
