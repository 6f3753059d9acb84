"""DataFrame helpers shared by several operators, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.operators.ranking import with_position_from_offsets, compute_slice_offsets
from lotlens.session import get_shuffle_partitions


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of a struct as top-level columns, dropping any existing columns with the same names."""
    temp_col = unique_column_name(df, "added")
    with_struct = df.withColumn(temp_col, struct)
    return (
        with_struct.drop(*with_struct.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def unpack_row_struct(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the original columns from the ``row`` struct, then ``extra_cols``, which replace same-named fields."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in field_names), *extra_cols
    )


def with_hashed_position(df: DataFrame, group_col: str, key_col: str) -> DataFrame:
    """Add ``position``, a gapless zero-based row number per ``group_col`` whose order depends only on ``key_col``.

    Each group is numbered in hash buckets of the key, so groups can be arbitrarily large. ``df`` is scanned twice.
    """
    bucketed = df.withColumn(
        "slice_no",
        F.pmod(F.xxhash64(key_col), F.lit(get_shuffle_partitions(df.sparkSession))),
    )
    return with_position_from_offsets(
        bucketed,
        compute_slice_offsets(bucketed, [group_col]).drop("group_size"),
        [group_col],
        key_col,
    )
