"""Labelling reports: peer level audits, parameter sensitivity, label distributions and transitions."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import pairwise, product

from pyspark.sql import DataFrame

from lotlens.concurrency import map_concurrently
from lotlens.functions.expressions import aliased, columns, over, quoted, stack
from lotlens.functions.labels import (
    classify_against_median,
    stored_label,
    value_per_sqft,
)
from lotlens.labeling.bins import SIZE_BANDS, market_bands
from lotlens.labeling.labels import PEER_LEVELS, BinnedLots, PeerRules, bin_lots
from lotlens.operators.joins import join_lookup
from lotlens.operators.peers import PeerComparison, PeerGroups, get_hierarchy_keys
from lotlens.schema import BASE_YEAR, FLAG_LABELS, LABEL_YEARS, UNKNOWN
from lotlens.storage.reports import create_small_dataframe


def _label_count_exprs(labels: Sequence[str]) -> dict[str, str]:
    return {f"n_{label}": f"count_if(label = {quoted(label)})" for label in labels}


def summarize_peer_levels(groups: PeerGroups) -> DataFrame:
    """Count groups, resolved rows and remaining rows per year and level. Reads only the cell-level aggregates."""
    n_levels = len(groups.levels)
    # Assign unresolved rows to a sentinel level after the last one, so they count as remaining at every real level.
    level_counts = (
        groups.sizes()
        .groupBy(
            *columns(label_year="run", peer_level=f"coalesce(peer_level, {n_levels})")
        )
        .agg(*columns(n_groups="count(*)", n_resolved="sum(n_rows)"))
    )
    schema = {"label_year": "int", "peer_level": "int"}
    level_grid = create_small_dataframe(
        groups.rows.sparkSession,
        product(groups.comparisons, range(n_levels + 1)),
        schema,
    )
    remaining_expr = (
        f"sum(n_resolved) {over(['label_year'], 'peer_level DESC')} - n_resolved"
    )
    return (
        join_lookup(level_grid, level_counts, list(schema))
        .fillna(0)
        .selectExpr("*", f"{remaining_expr} AS n_remaining")
        .where(f"peer_level < {n_levels}")
    )


def audit_peer_levels(lots: BinnedLots, groups: PeerGroups) -> DataFrame:
    """Extend :func:`summarize_peer_levels` with row counts by label for each level."""
    keys = ["label_year", "peer_level"]
    count_exprs = _label_count_exprs(FLAG_LABELS)
    stack_expr = stack(
        [*keys, "label"],
        [(year, f"peer_level_{year}", lots.label(year)) for year in groups.comparisons],
    )
    label_counts = (
        groups.compared_rows()
        .selectExpr(stack_expr)
        .groupBy(*keys)
        .agg(*columns(**count_exprs))
    )
    audit = join_lookup(summarize_peer_levels(groups), label_counts, keys).fillna(0)
    return audit.select(*keys, "n_groups", "n_resolved", *count_exprs, "n_remaining")


def sweep_peer_settings(
    lots: BinnedLots, thresholds_pct: Sequence[int], group_sizes: Sequence[int]
) -> DataFrame:
    """Count base-year labels per threshold and minimum group size, reusing groups and medians across thresholds."""
    ratio = value_per_sqft()
    settings = list(product(thresholds_pct, group_sizes))
    schema = {"threshold_pct": "int", "min_group_size": "int"}
    stack_rows = [
        (pct, size, classify_against_median(ratio, f"peer_median_{size}", pct))
        for pct, size in settings
    ]
    counts = (
        lots.peer_groups({size: PeerComparison(ratio, size) for size in group_sizes})
        .compared_rows()
        .selectExpr(stack([*schema, "label"], stack_rows))
        .groupBy(*schema)
        .agg(*columns(**_label_count_exprs([*FLAG_LABELS, UNKNOWN])))
    )
    return join_lookup(
        create_small_dataframe(lots.rows.sparkSession, settings, schema),
        counts,
        list(schema),
    ).fillna(0)


def compare_market_bands(panel: DataFrame, band_counts: Sequence[int]) -> DataFrame:
    """Cross-tabulate the base-year labels produced with different numbers of market value bins."""
    variants = {
        n_bands: replace(market_bands(n_bands), name=f"market_bin_{n_bands}")
        for n_bands in band_counts
    }
    lots = bin_lots(panel, PeerRules(bands=(SIZE_BANDS, *variants.values())))
    comparison = lots.comparison(BASE_YEAR)

    def compute_peer_stats(n_bands: int) -> tuple[DataFrame, list[str]]:
        levels = [
            [key.replace("market_bin", variants[n_bands].name) for key in level]
            for level in PEER_LEVELS
        ]
        return PeerGroups(
            lots.rows, levels, {n_bands: comparison}
        ).cell_outcomes(), get_hierarchy_keys(levels)

    compared = lots.rows
    for peer_stats, join_keys in map_concurrently(
        panel.sparkSession, compute_peer_stats, band_counts
    ):
        compared = join_lookup(compared, peer_stats, join_keys)
    label_exprs = {
        f"label_{n_bands}": classify_against_median(
            comparison.ratio, f"peer_median_{n_bands}"
        )
        for n_bands in band_counts
    }
    counts = (
        compared.selectExpr(*aliased(label_exprs))
        .groupBy(*label_exprs)
        .agg(*columns(n_lots="count(*)"))
    )
    return counts.selectExpr("*", f"try_divide(n_lots, {lots.n_rows}) AS share")


def compute_label_distribution(
    labelled: DataFrame, years: Sequence[int] = LABEL_YEARS
) -> DataFrame:
    """Count lots per year and stored label, with their share of all lots and of lots with a known label."""
    is_known = f"label <> {quoted(UNKNOWN)}"
    year_window = over(["label_year"])
    return (
        labelled.selectExpr(
            stack(
                ["label_year", "label"], [(year, stored_label(year)) for year in years]
            )
        )
        .groupBy("label_year", "label")
        .agg(*columns(n_lots="count(*)"))
        .selectExpr(
            "*",
            f"n_lots / sum(n_lots) {year_window} AS share",
            f"IF({is_known}, n_lots / sum(IF({is_known}, n_lots, NULL)) {year_window}, NULL) AS known_share",
        )
    )


def count_label_transitions(
    labelled: DataFrame, years: Sequence[int] = LABEL_YEARS
) -> DataFrame:
    """Count lots for each year-over-year label transition."""
    transitions = [
        (year, stored_label(prev_year), stored_label(year))
        for prev_year, year in pairwise(years)
    ]
    return (
        labelled.selectExpr(
            stack(["label_year", "from_label", "to_label"], transitions)
        )
        .groupBy("label_year", "from_label", "to_label")
        .agg(*columns(n_lots="count(*)"))
        .selectExpr(
            "*", f"n_lots / sum(n_lots) {over(['label_year', 'from_label'])} AS share"
        )
    )
