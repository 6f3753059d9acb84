"""Exact, linearly interpolated quantiles per group, for groups of any size.

Spark's built-in ``percentile`` holds a whole group in one task. Here, only groups known to be small are sorted
that way. For larger groups, a histogram of narrow value bands identifies the bands that contain the target
positions, and only their distinct values are sorted, across multiple tasks. The tables of large group keys and
bands are broadcast after a row count check, so joins do not shuffle a large group into one task either.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from math import lcm

from pyspark.sql import DataFrame

from lotlens.functions.expressions import aliased, columns
from lotlens.operators.joins import join_lookup, broadcast_if_small
from lotlens.operators.ranking import (
    fits_one_task,
    get_group_limit,
    highest,
    compute_slice_offsets,
    with_position,
)
from lotlens.storage.workspace import materialize

MEDIAN = Fraction(1, 2)

# Bands are about 0.5% wide and their index increases with the value. No nonzero double has a magnitude below
# 2^-1075, so the offset keeps band indices above zero for positive values and below zero for negative values.
_BANDS_PER_DOUBLING = 128
_BAND_EXPR = f"coalesce(signum(_value) * rint((log2(abs(_value)) + 1075) * {_BANDS_PER_DOUBLING}), 0)"


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Mapping[str, Fraction],
    extras: Mapping[str, str] | None = None,
    at_most: int | None = None,
) -> DataFrame:
    """Return one row per group with its ``keys``, the aggregates in ``extras`` and the quantiles in ``fractions``.

    Quantiles ignore nulls in the ``value`` expression and are null if no values remain. Null keys are grouped
    like any other key. ``at_most`` is an optional upper bound on group size, which can avoid the scan that
    detects large groups.
    """
    large_groups_df = (
        None
        if fits_one_task(rows.sparkSession, at_most)
        else _find_large_groups(rows, keys, value, extras or {})
    )
    if large_groups_df is None:
        return small_group_quantiles(rows, keys, value, fractions, extras)

    large_keys_df = broadcast_if_small(large_groups_df.select(*keys))
    large_df = large_group_quantiles(
        join_lookup(rows, large_keys_df, keys, "left_semi"), keys, value, fractions
    )
    if extras:
        large_df = join_lookup(large_df, large_groups_df, keys)
    small_df = small_group_quantiles(
        join_lookup(rows, large_keys_df, keys, "left_anti"),
        keys,
        value,
        fractions,
        extras,
    )
    return small_df.unionByName(large_df)


def small_group_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Mapping[str, Fraction],
    extras: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute :func:`exact_quantiles` for groups that the caller has verified are within ``get_group_limit``."""
    extras = extras or {}
    # Spark collects lists by sorting on the grouping columns; a leading hash makes those comparisons cheap.
    groups_df = rows.groupBy(*columns(_hash=f"xxhash64({', '.join(keys)})"), *keys).agg(
        *columns(
            _sorted=f"sort_array(collect_list({value}))",
            group_size=f"count({value})",
            **extras,
        )
    )
    return _interpolate(groups_df, fractions, "get(_sorted, int({}))", [*keys, *extras])


def large_group_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, fractions: Mapping[str, Fraction]
) -> DataFrame:
    """Compute quantiles for groups of any size in two scans. Groups with only null values are omitted."""

    def target_positions_expr(start: str, length: str) -> str:
        positions = f"flatten(transform({_places(fractions)}, place -> array(place.below, place.above)))"
        return f"array_distinct(filter({positions}, at -> at >= {start} AND at < {start} + {length}))"

    non_null_df = rows.selectExpr(*keys, f"{value} AS _value").where(
        "_value IS NOT NULL"
    )
    banded_df = non_null_df.selectExpr("*", f"{_BAND_EXPR} AS slice_no")
    contains_target = f"size({target_positions_expr('slice_offset', 'slice_size')}) > 0"
    target_bands_df = materialize(
        compute_slice_offsets(banded_df, keys).where(contains_target), "bands"
    )

    value_counts_df = (
        join_lookup(
            banded_df, broadcast_if_small(target_bands_df), [*keys, "slice_no"], "inner"
        )
        .groupBy(*keys, "group_size", *columns(_band_offset="slice_offset"), "_value")
        .agg(*columns(_copies="count(*)"))
    )
    groups_df = (
        with_position(
            value_counts_df,
            [*keys, "_band_offset"],
            "_value",
            "_copies",
            at_most=highest(target_bands_df, "slice_size"),
        )
        .selectExpr(
            "*",
            f"explode({target_positions_expr('_band_offset + position', '_copies')}) AS _wanted",
        )
        .groupBy(*keys, "group_size")
        .agg(*columns(_found="map_from_entries(collect_list(struct(_wanted, _value)))"))
    )
    return _interpolate(groups_df, fractions, "_found[{}]", keys)


def _find_large_groups(
    rows: DataFrame, keys: Sequence[str], value: str, extras: Mapping[str, str]
) -> DataFrame | None:
    """Return the keys and ``extras`` of groups too large for one task, or None if there are none."""
    groups_df = rows.groupBy(*keys).agg(
        *columns(group_size=f"count({value})", **extras)
    )
    large_df = groups_df.where(
        f"group_size > {get_group_limit(rows.sparkSession)}"
    ).drop("group_size")
    large_df = materialize(large_df, "large-groups")
    return None if large_df.isEmpty() else large_df


def _places(fractions: Mapping[str, Fraction]) -> str:
    """Build SQL for the floor and ceiling of each ``(group_size - 1) * fraction``, and the ceiling's weight.

    Integer arithmetic avoids rounding errors when a quantile falls exactly on a value.
    """
    denominator = lcm(*(fraction.denominator for fraction in fractions.values()))
    numerators = ", ".join(
        str(fraction * denominator) for fraction in fractions.values()
    )
    scaled_position = "(group_size - 1) * part"
    fields = {
        "below": f"{scaled_position} DIV {denominator}",
        "above": f"({scaled_position} + {denominator - 1}) DIV {denominator}",
        "weight": f"{scaled_position} % {denominator} / {denominator}",
    }
    return (
        f"transform(array({numerators}), part -> struct({', '.join(aliased(fields))}))"
    )


def _interpolate(
    groups_df: DataFrame,
    fractions: Mapping[str, Fraction],
    value_template: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Select ``keep_cols`` and interpolated quantiles. ``value_template`` is the SQL for the value at a position."""
    lower = value_template.format("place.below")
    upper = value_template.format("place.above")
    interpolated = f"IF({lower} = {upper}, {lower}, {lower} * (1 - place.weight) + {upper} * place.weight)"
    quantiles_df = groups_df.selectExpr(
        *keep_cols,
        f"transform({_places(fractions)}, place -> {interpolated}) AS _quantiles",
    )
    return quantiles_df.selectExpr(
        *keep_cols,
        *(f"_quantiles[{index}] AS {name}" for index, name in enumerate(fractions)),
    )
