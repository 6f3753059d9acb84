"""Quantile (equal-frequency) binning of numeric columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from lotlens.functions.expressions import (
    aliased,
    case_when,
    columns,
    double,
    quoted,
    stack,
)
from lotlens.operators.joins import join_lookup
from lotlens.operators.quantiles import (
    MEDIAN,
    large_group_quantiles,
    small_group_quantiles,
)
from lotlens.operators.ranking import fits_one_task
from lotlens.storage.workspace import materialize


@dataclass(frozen=True)
class QuantileBands:
    """Spec for binning column ``source`` into a new column ``name``, with ``labels`` ordered from low to high."""

    name: str
    source: str
    labels: tuple[str, ...]

    @property
    def fractions(self) -> list[Fraction]:
        """The quantile probabilities of the bin edges, from 0 to 1."""
        return [
            Fraction(index, len(self.labels)) for index in range(len(self.labels) + 1)
        ]


def with_quantile_bands(
    df: DataFrame,
    bands: Sequence[QuantileBands],
    scope: Sequence[str] = (),
    at_most: int | None = None,
) -> DataFrame:
    """Add one label column per entry in ``bands``, fitting bin edges separately for each ``scope`` group.

    Nulls are imputed with the column's median. Duplicate edges are dropped, leaving the highest labels unused.
    Bins include their upper edge, and the first bin also includes its lower edge. A constant or all-null column
    always gets the first label. ``at_most`` is an optional upper bound on the row count.
    """
    if not bands:
        return df
    edges_df = _fit_bin_edges(df, bands, scope, at_most)
    temp_cols = [name for name in edges_df.columns if name not in scope]
    if scope:
        with_edges_df = join_lookup(df, materialize(edges_df, "band-edges"), scope)
    else:
        with_edges_df = df.selectExpr(
            "*", *aliased(dict(zip(temp_cols, map(_sql_literal, edges_df.first()))))
        )
    return with_edges_df.selectExpr(
        "*", *aliased({band.name: _band_label_expr(band) for band in bands})
    ).drop(*temp_cols)


def _fit_bin_edges(
    df: DataFrame,
    bands: Sequence[QuantileBands],
    scope: Sequence[str],
    at_most: int | None,
) -> DataFrame:
    """Return one row per ``scope`` group with the null fill value and distinct bin edges for each spec."""
    keys = [*scope, "source"]
    source_cols = dict.fromkeys(band.source for band in bands)
    # Adding 0 normalizes -0 to 0, so the two cannot become separate edges.
    long_df = df.selectExpr(
        *scope,
        stack(
            ["source", "amount"],
            [(quoted(name), f"{name} + 0D") for name in source_cols],
        ),
    )
    quantile_fn = (
        small_group_quantiles
        if fits_one_task(df.sparkSession, at_most)
        else large_group_quantiles
    )
    medians_df = materialize(
        quantile_fn(long_df, keys, "amount", {"fill": MEDIAN}), "fills"
    )

    edge_names = {
        q: f"edge_{q.numerator}_of_{q.denominator}"
        for band in bands
        for q in band.fractions
    }
    fractions = {name: q for q, name in edge_names.items()}
    edges_df = quantile_fn(
        join_lookup(long_df, medians_df, keys),
        [*keys, "fill"],
        "coalesce(amount, fill)",
        fractions,
    )

    agg_exprs = {}
    for band in bands:
        source_filter = f"FILTER (WHERE source = {quoted(band.source)})"
        edge_cols = ", ".join(edge_names[q] for q in band.fractions)
        agg_exprs[f"_fill_{band.name}"] = f"first(fill) {source_filter}"
        agg_exprs[f"_edges_{band.name}"] = (
            f"first(array_distinct(array({edge_cols}))) {source_filter}"
        )
    return edges_df.groupBy(*scope).agg(*columns(**agg_exprs))


def _sql_literal(value: float | list | None) -> str:
    if isinstance(value, list):
        return f"array({', '.join(map(_sql_literal, value))})"
    return "NULL" if value is None else double(value)


def _band_label_expr(band: QuantileBands) -> str:
    imputed_value = f"coalesce({band.source}, _fill_{band.name})"
    edges = f"CAST(_edges_{band.name} AS array<double>)"
    branches = (
        (f"{imputed_value} <= get({edges}, {i})", quoted(label))
        for i, label in enumerate(band.labels, 1)
    )
    return case_when(branches, quoted(band.labels[0]))
