"""Backtest of the trend projection against actual assessments."""

from pyspark.sql import DataFrame

from lotlens.features.formulas import projected
from lotlens.features.history import History
from lotlens.functions.expressions import columns, quoted, stack
from lotlens.functions.numeric import or_zero
from lotlens.operators.quantiles import MEDIAN, exact_quantiles
from lotlens.schema import ASSESSED


def backtest_projection(lots: DataFrame) -> DataFrame:
    """Compute relative errors of the projection and a naive forecast (last year's value) per building class."""
    forecasts = {
        "projected": projected(ASSESSED),
        "naive": or_zero(History().last(ASSESSED)),
    }
    errors = [
        (quoted(name), f"abs({forecast} - {ASSESSED}) / {ASSESSED}")
        for name, forecast in forecasts.items()
    ]
    eligible_lots = lots.where(f"{ASSESSED} > 0 AND bldg_class IS NOT NULL")
    error_stats = exact_quantiles(
        eligible_lots.selectExpr("bldg_class", stack(["guess", "error"], errors)),
        ["bldg_class", "guess"],
        "error",
        {"median": MEDIAN},
        {"mean": "avg(error)", "n_lots": "count(*)"},
        at_most=lots.count(),
    )
    pivot_aggs = {
        f"{name}_{stat}_error": f"max({stat}) FILTER (WHERE guess = {quoted(name)})"
        for stat in ("median", "mean")
        for name in forecasts
    }
    return error_stats.groupBy("bldg_class").agg(
        *columns(n_lots="max(n_lots)", **pivot_aggs)
    )
