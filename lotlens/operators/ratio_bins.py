"""Equal-width binning of the ratio of two doubles, without floating-point errors at the bin edges."""

from fractions import Fraction

from pyspark.sql import DataFrame

from lotlens.functions.expressions import aliased, case_when, double

# Multiplying by 2**27 + 1 splits a double into two halves whose products with small integers are exact (Dekker, 1971).
_SPLITTER = double(2**27 + 1)


def with_ratio_bin(
    df: DataFrame, amount: str, base: str, bin_width: Fraction, n_bins: int
) -> DataFrame:
    """Add a zero-based ``bin_no`` for ``amount / base``. Bins include their lower edge; the last is unbounded.

    The bin is 0 unless both values are positive. Division is only used to find the nearest edge; an exact comparison
    then determines which side the ratio falls on. The numerator and denominator of ``bin_width`` must be small.
    """
    scale = case_when(
        [
            (f"{base} > 1e100", double(2.0**-500)),
            (f"{base} < 1e-100", double(2.0**500)),
        ],
        1,
    )
    projections = [
        {
            "_bins": f"IF({amount} > 0 AND {base} > 0, {amount} / {base} / {double(bin_width)}, 0)",
            "_scale": scale,
        },
        {
            "_bound": "rint(_bins)",
            "_amount": f"{amount} * _scale",
            "_base": f"{base} * _scale",
        },
        {
            f"{name}_high": f"{name} * {_SPLITTER} - ({name} * {_SPLITTER} - {name})"
            for name in ("_amount", "_base")
        },
    ]
    for projection in projections:
        df = df.selectExpr("*", *aliased(projection))
    amount_factor = bin_width.denominator
    base_factor = f"(_bound * {bin_width.numerator})"
    high_diff = f"{amount_factor} * _amount_high - {base_factor} * _base_high"
    is_below = f"{high_diff} < {base_factor} * (_base - _base_high) - {amount_factor} * (_amount - _amount_high)"
    bin_no = case_when(
        [("_bound < 1", 0), (f"_bound >= {n_bins}", n_bins - 1)],
        f"int(_bound) - int({is_below})",
    )
    return df.selectExpr("*", f"{bin_no} AS bin_no").drop(
        *(name for projection in projections for name in projection)
    )
