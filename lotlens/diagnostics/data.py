"""Data quality checks that do not require a model: label sanity and sales coverage."""

from pyspark.sql import DataFrame

from lotlens.features.sales import SaleRules, filter_qualifying_sales
from lotlens.functions.expressions import columns, over, quoted, stack
from lotlens.functions.numeric import sample_stddev, or_zero, per
from lotlens.functions.text import trimmed
from lotlens.operators.joins import join_lookup
from lotlens.operators.quantiles import MEDIAN, exact_quantiles
from lotlens.sampling.draws import SEED, SeededSampler
from lotlens.schema import ASSESSED, MARKET, OVER, TARGET, UNDER
from lotlens.storage.workspace import materialize

# Below this percentage of lots with a sale, the sale features are too sparse to be useful.
LOW_COVERAGE_PCT = 30
COVERAGE_SAMPLE_SIZE = 10_000


def compute_label_profiles(lots: DataFrame) -> DataFrame:
    """Summarize assessed value per square foot (``psf``) and the market-to-assessed ratio (``ratio``) by label.

    ``direction_ok`` is true when overvalued lots have a higher mean ``psf`` than undervalued lots.
    """
    measures = {"psf": per(ASSESSED, "gross_sqft"), "ratio": per(MARKET, ASSESSED)}
    unpivoted = lots.dropna(subset=[ASSESSED, MARKET]).selectExpr(
        TARGET,
        stack(
            ["measure", "amount"],
            [(quoted(name), expr) for name, expr in measures.items()],
        ),
    )
    moments = {
        "n_lots": "count(*)",
        "mean": "avg(amount)",
        "std": sample_stddev("amount"),
    }
    stats = exact_quantiles(
        unpivoted,
        [TARGET, "measure"],
        "amount",
        {"median": MEDIAN},
        moments,
        lots.count(),
    )
    pivot_exprs = {
        f"{name}_{stat}": f"max({stat}) FILTER (WHERE measure = {quoted(name)})"
        for name in measures
        for stat in ("mean", "median", "std")
    }
    over_psf, under_psf = (
        f"max(IF({TARGET} = {quoted(label)}, psf_mean, NULL)) {over()}"
        for label in (OVER, UNDER)
    )
    profiles = stats.groupBy(TARGET).agg(*columns(n_lots="max(n_lots)", **pivot_exprs))
    return profiles.selectExpr("*", f"{over_psf} > {under_psf} AS direction_ok")


def compute_mean_psf_by_label(lots: DataFrame) -> DataFrame:
    """Compute only the ``psf_mean`` column of :func:`compute_label_profiles`, in a single pass."""
    valid_lots = lots.dropna(subset=[ASSESSED, MARKET])
    return valid_lots.groupBy(TARGET).agg(
        *columns(psf_mean=f"avg({per(ASSESSED, 'gross_sqft')})")
    )


def _count_sale_matches(
    lots: DataFrame, sales: DataFrame, rules: SaleRules, *group_cols: str
) -> DataFrame:
    """Count total lots and lots with a qualifying sale, grouped by ``group_cols``.

    Lots are pre-aggregated by ``bbl`` to avoid skew on the join key.
    """
    bbl_counts = lots.groupBy(*group_cols, *columns(bbl=trimmed("bbl"))).count()
    sold_bbls = (
        filter_qualifying_sales(sales, rules).selectExpr("bbl", "1 AS sold").distinct()
    )
    agg_exprs = columns(
        n_lots=or_zero("sum(count)"), n_matched=or_zero("sum(count * sold)")
    )
    return (
        bbl_counts.join(sold_bbls, "bbl", "left").groupBy(*group_cols).agg(*agg_exprs)
    )


def compute_sales_coverage(
    lots: DataFrame, sales: DataFrame, rules: SaleRules = SaleRules()
) -> DataFrame:
    """Compute the percentage of lots with a qualifying sale, per borough and overall."""
    return _count_sale_matches(lots, sales, rules, "boro").selectExpr(
        "*",
        "100 * n_matched / n_lots AS match_pct",
        f"100 * n_matched / n_lots < {LOW_COVERAGE_PCT} AS low_coverage",
        f"100 * sum(n_matched) {over()} / sum(n_lots) {over()} AS overall_match_pct",
    )


def estimate_sales_coverage(
    lots: DataFrame,
    sales: DataFrame,
    size: int = COVERAGE_SAMPLE_SIZE,
    seed: int = SEED,
    rules: SaleRules = SaleRules(),
) -> DataFrame:
    """Estimate the percentage of lots with a qualifying sale from a random sample of ``size`` lots."""
    sample = materialize(
        SeededSampler(seed).sample(
            lots.selectExpr("row_id", f"{trimmed('bbl')} AS bbl"), size
        ),
        "sample",
    )
    matched_sales = join_lookup(sales, sample, {"bbl": trimmed("bbl")}, "left_semi")
    match_pct = "try_divide(100 * n_matched, n_sampled)"
    counts = _count_sale_matches(sample, matched_sales, rules).withColumnRenamed(
        "n_lots", "n_sampled"
    )
    return counts.selectExpr(
        f"{lots.count()}L AS n_lots",
        "n_sampled",
        f"{match_pct} AS match_pct",
        f"{match_pct} < {LOW_COVERAGE_PCT} AS low_coverage",
    )
