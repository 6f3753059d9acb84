"""Keeping the optimizer from merging projections where that makes them slower.

Merged projections end up in one generated Java method, and the JVM does not compile a method of more than
8,000 bytes to machine code. A filter that is merged with a projection also evaluates the projection's
expressions again for every mention. No operator here shuffles or changes any row.
"""

from collections.abc import Mapping
from itertools import batched

from pyspark.sql import DataFrame

from lotlens.functions.expressions import aliased

_MAX_PARTITION_COUNT = 2**31 - 1


def with_expensive_columns(
    rows: DataFrame, expressions: Mapping[str, str], per_step: int = 4
) -> DataFrame:
    """Add columns that are computed once per row, a few per method, each step being a one-row generator."""
    for step in batched(aliased(expressions), per_step):
        rows = rows.selectExpr("*", f"inline(array(struct({', '.join(step)})))")
    return rows


def add_projection_barrier(rows: DataFrame) -> DataFrame:
    """The same rows, whose columns are computed before, and apart from, whatever uses them."""
    return rows.coalesce(_MAX_PARTITION_COUNT)


def add_ordered_projection_barrier(rows: DataFrame) -> DataFrame:
    """:func:`as_separate_step` that also keeps the order of the partitions, at the price of copying each row."""
    return with_expensive_columns(rows, {"_step": "0"}).drop("_step")
