"""Aggregation of market sales per lot, and joins that attach the result to the lots."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotlens.functions.expressions import over
from lotlens.functions.text import trimmed
from lotlens.operators.joins import join_lookup
from lotlens.operators.quantiles import MEDIAN, exact_quantiles
from lotlens.schema import BASE_YEAR

_LOT_KEYS = ("row_id", "bbl")

# Pick the latest sale by reported year, then date, then price, so the result is independent of row order.
_LATEST_SALE = "max(struct(sale_year, sale_date, sale_price))"

# These aggregates can be merged from partial results, so a stream can also update them incrementally.
RUNNING_AGGREGATES = {
    "n_sales": "count(*)",
    "last_sale_price": f"{_LATEST_SALE}.sale_price",
    "last_sale_year": f"{_LATEST_SALE}.sale_year",
    "max_sale_price": "max(sale_price)",
    "sale_price_trend": "IF(min(sale_year) = max(sale_year), 0, regr_slope(sale_price, sale_year))",
}


@dataclass(frozen=True)
class SaleRules:
    """Criteria for qualifying sales. Sales after ``cutoff_year`` were unknown when the assessment roll was made."""

    min_price: float = 50_000
    cutoff_year: int = BASE_YEAR - 1


def filter_qualifying_sales(
    sales: DataFrame, rules: SaleRules = SaleRules()
) -> DataFrame:
    """Return the sales that satisfy ``rules``, with ``bbl`` trimmed."""
    qualifying_sales = sales.where(
        f"sale_price >= {rules.min_price} AND sale_year <= {rules.cutoff_year}"
    )
    return qualifying_sales.selectExpr(
        f"{trimmed('bbl')} AS bbl", "sale_year", "sale_date", "sale_price"
    )


def summarize_sales(sales: DataFrame, rules: SaleRules = SaleRules()) -> DataFrame:
    """Aggregate qualifying sales per lot: the count, the latest, maximum and median price, and the yearly trend."""
    qualifying_sales = filter_qualifying_sales(sales, rules)
    summary = exact_quantiles(
        qualifying_sales,
        ["bbl"],
        "sale_price",
        {"median_sale_price": MEDIAN},
        RUNNING_AGGREGATES,
        at_most=sales.count(),
    )
    *agg_columns, trend_column = RUNNING_AGGREGATES
    return summary.select("bbl", *agg_columns, "median_sale_price", trend_column)


def with_sale_summary(lots: DataFrame, summary: DataFrame) -> DataFrame:
    """Join the sales summary on trimmed ``bbl`` as the struct ``sold``, which is null for unmatched lots."""
    struct_fields = ", ".join(name for name in summary.columns if name != "bbl")
    return join_lookup(
        lots,
        summary.selectExpr("bbl", f"struct({struct_fields}) AS sold"),
        {"bbl": trimmed("bbl")},
    )


def match_lots_to_sales(lots: DataFrame, summary: DataFrame) -> DataFrame:
    """Return ``row_id``, ``bbl`` and ``sold`` for lots with a matching sales summary."""
    return with_sale_summary(lots.select(*_LOT_KEYS), summary).where("sold IS NOT NULL")


def repartition_with_sales(
    lots: DataFrame, matches: DataFrame, n_partitions: int
) -> DataFrame:
    """Repartition lots into ``n_partitions`` by ``row_id`` and add ``sold`` from :func:`match_lots_to_sales`.

    Joining a summary that is too large to broadcast would shuffle and sort the wide lot rows a second time. Instead,
    matches are unioned with the lots so one shuffle co-locates them. Keys may be duplicated or null.
    """
    unioned = lots.unionByName(
        matches.withColumnRenamed("sold", "_match"), allowMissingColumns=True
    )
    enriched = unioned.repartition(n_partitions, "row_id").selectExpr(
        "*", f"first(_match, true) {over(_LOT_KEYS)} AS sold"
    )
    return enriched.where("_match IS NULL").drop("_match")
