"""Peer comparisons for the lookup page. A peer group is all lots in the same borough and building class."""

from fractions import Fraction

from pyspark.sql import DataFrame

from lotlens.functions.expressions import columns, double
from lotlens.functions.labels import HAS_AREA, classify_against_median, value_per_sqft
from lotlens.operators.joins import join_lookup
from lotlens.operators.quantiles import MEDIAN, exact_quantiles
from lotlens.schema import ASSESSED

PEER_KEYS = ("boro", "bldg_class")
QUARTILES = {
    "peer_p25": Fraction(1, 4),
    "peer_median": MEDIAN,
    "peer_p75": Fraction(3, 4),
}
COMPARISON_COLUMNS = (
    "bbl",
    "value_per_sqft",
    "peer_size",
    "peer_median",
    "pct_vs_median",
    "standing",
)


def filter_valued_lots(lots_df: DataFrame) -> DataFrame:
    """Filter to lots with a positive assessed value and floor area, and add ``value_per_sqft``."""
    return lots_df.where(f"{ASSESSED} > 0 AND {HAS_AREA}").selectExpr(
        "*", f"{ASSESSED} / gross_sqft AS value_per_sqft"
    )


def _filter_peer_lots(lots_df: DataFrame) -> DataFrame:
    return filter_valued_lots(lots_df).where("bldg_class IS NOT NULL")


def compute_peer_quartiles(lots_df: DataFrame) -> DataFrame:
    """Compute the lot count and exact ``value_per_sqft`` quartiles per borough and building class."""
    stats_df = exact_quantiles(
        _filter_peer_lots(lots_df),
        PEER_KEYS,
        "value_per_sqft",
        QUARTILES,
        {"peer_size": "count(*)"},
        at_most=lots_df.count(),
    )
    return stats_df.select(*PEER_KEYS, "peer_size", *QUARTILES)


def estimate_peer_quartiles(lots_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate :func:`compute_peer_quartiles` with one-pass sketches; relative rank error is at most 1/accuracy."""
    percentiles = ", ".join(map(double, QUARTILES.values()))
    percentile_expr = (
        f"approx_percentile(value_per_sqft, array({percentiles}), {accuracy})"
    )
    quartile_exprs = {
        name: f"{percentile_expr}[{index}]" for index, name in enumerate(QUARTILES)
    }
    return (
        _filter_peer_lots(lots_df)
        .groupBy(*PEER_KEYS)
        .agg(*columns(peer_size="count(*)", **quartile_exprs))
    )


def _peer_comparison_exprs(fallback_expr: str) -> list[str]:
    standing_expr = classify_against_median(
        "value_per_sqft", "peer_median", names=("below", "within", "above")
    )
    return [
        "(try_divide(value_per_sqft, peer_median) - 1) * 100 AS pct_vs_median",
        f"IF(peer_median IS NULL, {fallback_expr}, {standing_expr}) AS standing",
    ]


def compare_with_peers(lots_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Compare each valued lot with its peer group median in ``stats_df``. Also supports streaming DataFrames."""
    return join_lookup(filter_valued_lots(lots_df), stats_df, PEER_KEYS).selectExpr(
        "*", *_peer_comparison_exprs("'no_peers'")
    )


def with_peer_comparison(lots_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Like :func:`compare_with_peers`, but keep lots with no value or building class; their added columns are null."""
    with_value_df = lots_df.selectExpr(
        "*", f"IF(bldg_class IS NULL, NULL, {value_per_sqft()}) AS value_per_sqft"
    )
    join_keys = {
        "boro": "boro",
        "bldg_class": "IF(value_per_sqft IS NULL, NULL, bldg_class)",
    }
    return join_lookup(with_value_df, stats_df, join_keys).selectExpr(
        "*", *_peer_comparison_exprs("NULL")
    )


def compute_peer_histograms(
    lots_df: DataFrame, stats_df: DataFrame, n_bins: int = 40, max_median_ratio: int = 4
) -> DataFrame:
    """Compute a ``value_per_sqft`` histogram per peer group, from 0 to ``max_median_ratio`` times its median.

    Empty bins are omitted. Values above the upper bound are counted in the last bin.
    """
    bins_per_median = Fraction(n_bins, max_median_ratio)
    bin_expr = f"try_divide(value_per_sqft, peer_median) * {double(bins_per_median)}"
    return (
        join_lookup(_filter_peer_lots(lots_df), stats_df, PEER_KEYS, "inner")
        .groupBy(
            *PEER_KEYS,
            "peer_size",
            "peer_median",
            *columns(bin_no=f"int(least({bin_expr}, {n_bins - 1}))"),
        )
        .agg(*columns(n_lots="count(*)"))
        .selectExpr(
            *PEER_KEYS,
            "bin_no",
            f"peer_median * bin_no / {double(bins_per_median)} AS lower_edge",
            f"peer_median * (bin_no + 1) / {double(bins_per_median)} AS upper_edge",
            "n_lots",
            "n_lots / peer_size AS share",
        )
    )
