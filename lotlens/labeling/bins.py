"""Bin lots by construction decade, size and market value for peer grouping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lotlens.functions.expressions import case_when, columns, double, quoted, stack
from lotlens.operators.binning import QuantileBands, with_quantile_bands
from lotlens.schema import HISTORY_YEARS, MARKET, history_column_name

DECADE = "try_multiply(floor(coalesce(yrbuilt, 0) / 10), 10)"


def market_bands(n_bands: int) -> QuantileBands:
    """Define quantile bands on the latest history year's market value. The same bands are used for all label years."""
    labels = tuple(f"q{i}" for i in range(1, n_bands + 1))
    return QuantileBands(
        "market_bin", history_column_name(MARKET, HISTORY_YEARS[-1]), labels
    )


SIZE_BANDS = QuantileBands(
    "size_bin", "residential_area_gross", ("xs", "sm", "md", "lg", "xl")
)
PEER_BANDS = (SIZE_BANDS, market_bands(20))


def with_peer_bins(
    lots: DataFrame,
    bands: Sequence[QuantileBands] = PEER_BANDS,
    scope: Sequence[str] = (),
    max_rows: int | None = None,
) -> DataFrame:
    """Add ``decade`` and a bin column for each of ``bands``, skipping any whose source column is missing."""
    input_columns = lots.columns
    binned = with_quantile_bands(
        lots, [band for band in bands if band.source in input_columns], scope, max_rows
    )
    return (
        binned.selectExpr("*", f"{DECADE} AS decade")
        if "yrbuilt" in input_columns
        else binned
    )


def compute_bin_distribution(
    binned: DataFrame, bands: Sequence[QuantileBands] = PEER_BANDS
) -> DataFrame:
    """Compute each bin's lot count, null count and range of non-null source values."""
    source_columns = {"decade": "yrbuilt", **{band.name: band.source for band in bands}}
    stack_rows = [
        (quoted(name), f"string({name})", source)
        for name, source in source_columns.items()
    ]
    return (
        binned.selectExpr(stack(["dimension", "bin_name", "amount"], stack_rows))
        .groupBy("dimension", "bin_name")
        .agg(
            *columns(
                n_lots="count(*)",
                n_filled="count_if(amount IS NULL)",
                min_value="min(amount)",
                max_value="max(amount)",
            )
        )
    )


def estimate_bin_edges(
    lots: DataFrame, bands: Sequence[QuantileBands] = PEER_BANDS, accuracy: int = 5000
) -> DataFrame:
    """Estimate bin edges in one pass from approximate percentiles, ignoring nulls. Rank error is at most 1/accuracy."""
    agg_exprs = {}
    for band in bands:
        quantiles = ", ".join(map(double, band.fractions))
        agg_exprs[band.name] = f"""named_struct(
            'source_column', {quoted(band.source)},
            'estimates', approx_percentile({band.source}, array({quantiles}), {accuracy}),
            'lowest', min({band.source}),
            'highest', max({band.source}),
            'n_values', count({band.source}))"""
    edge_expr = case_when(
        [("edge_no = 0", "lowest"), ("edge_no = size(estimates) - 1", "highest")],
        "estimate",
    )
    return (
        lots.agg(*columns(**agg_exprs))
        .selectExpr(f"inline(array({', '.join(agg_exprs)}))")
        .selectExpr("*", "posexplode(estimates) AS (edge_no, estimate)")
        .selectExpr("source_column", "edge_no", f"{edge_expr} AS edge", "n_values")
    )
