"""Exact row positions within groups that may be too large for one task.

Each group is range-partitioned into ordered slices. Cumulative slice sizes give each slice its offset, so
rows only need to be numbered within their own slice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lotlens.functions.expressions import columns, over
from lotlens.operators.joins import join_lookup
from lotlens.storage.workspace import materialize

GROUP_LIMIT_SETTING = "spark.lotlens.maxGroupRows"
DEFAULT_GROUP_LIMIT = 250_000


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum group size that a single task may sort. Larger groups are split."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def fits_one_task(spark: SparkSession, at_most: int | None) -> bool:
    """Return whether the size bound ``at_most`` is known and within the group limit."""
    return at_most is not None and at_most <= get_group_limit(spark)


def highest(df: DataFrame, count_col: str) -> int:
    """Return the maximum of ``count_col``, or 0 if there are no rows."""
    return df.selectExpr(f"max({count_col})").first()[0] or 0


def compute_slice_offsets(
    sliced_df: DataFrame, keys: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Compute the weighted ``slice_size``, ``slice_offset`` and ``group_size`` for each group and ``slice_no``."""
    sizes_df = sliced_df.groupBy(*keys, "slice_no").agg(
        *columns(slice_size=f"sum({weight})")
    )
    return sizes_df.selectExpr(
        "*",
        f"sum(slice_size) {over(keys, 'slice_no')} - slice_size AS slice_offset",
        f"sum(slice_size) {over(keys)} AS group_size",
    )


def with_position_from_offsets(
    sliced_df: DataFrame,
    offsets_df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    weight: str = "1",
) -> DataFrame:
    """Add ``position``, the total weight of preceding rows in the group, keeping only slices in ``offsets_df``."""
    slice_keys = [*keys, "slice_no"]
    joined_df = join_lookup(
        sliced_df, materialize(offsets_df, "offsets"), slice_keys, "inner"
    )
    position_expr = f"slice_offset + sum({weight}) {over(slice_keys, order_by)} - {weight} AS position"
    return joined_df.selectExpr("*", position_expr).drop(
        "slice_no", "slice_size", "slice_offset"
    )


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    weight: str = "1",
    at_most: int | None = None,
) -> DataFrame:
    """Add ``position``, the total weight of preceding rows in the group when sorted by the ``order_by`` column.

    ``at_most`` is an optional upper bound on group size. Slicing is skipped when groups are known to fit in
    one task.
    """
    if fits_one_task(df.sparkSession, at_most):
        return df.selectExpr(
            "*", f"sum({weight}) {over(keys, order_by)} - {weight} AS position"
        )
    # Range boundaries are sampled, so materialize the slices to keep counting and numbering consistent.
    partitioned_df = df.repartitionByRange(*keys, order_by).selectExpr(
        "*", "spark_partition_id() AS slice_no"
    )
    sliced_df = materialize(partitioned_df, "slices")
    return with_position_from_offsets(
        sliced_df,
        compute_slice_offsets(sliced_df, keys, weight).drop("group_size"),
        keys,
        order_by,
        weight,
    )
