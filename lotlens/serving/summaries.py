"""Label counts and value distributions for the dashboard's borough pages."""

from collections.abc import Iterable, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame

from lotlens.functions.expressions import aliased, columns, over, quoted, stack
from lotlens.functions.numeric import or_zero, rounded_pct
from lotlens.operators.joins import join_lookup
from lotlens.operators.ratio_bins import with_ratio_bin
from lotlens.schema import ASSESSED, CLASSES, FAIR, OVER, TARGET, UNDER, UNKNOWN
from lotlens.storage.workspace import materialize

TOP_CLASSES = 15
# Histogram of assessed value per square foot. Values above the upper bound fall into the last bin.
HISTOGRAM_BINS = 60
HISTOGRAM_UPPER_BOUND = 500

_PERCENTAGE_COLUMNS = {"pct_over": OVER, "pct_fair": FAIR, "pct_under": UNDER}


def _label_count_exprs(labels: Iterable[str]) -> dict[str, str]:
    return {
        f"n_{label}": or_zero(f"sum(n_lots) FILTER (WHERE {TARGET} = {quoted(label)})")
        for label in labels
    }


def preaggregate_lot_counts(lots_df: DataFrame) -> DataFrame:
    """Build the input for all summaries: ``n_lots`` by borough, class, label and bin. Keys may not be unique.

    Lots are binned by assessed value per square foot, with missing values treated as 0.
    """
    binned_df = with_ratio_bin(
        lots_df,
        ASSESSED,
        "gross_sqft",
        Fraction(HISTOGRAM_UPPER_BOUND, HISTOGRAM_BINS),
        HISTOGRAM_BINS,
    )
    return binned_df.selectExpr("boro", "bldg_class", TARGET, "bin_no", "1 AS n_lots")


def with_borough_name(df: DataFrame, boroughs_df: DataFrame) -> DataFrame:
    """Add ``boro_name``, defaulting to 'Unknown' for borough codes missing from ``boroughs_df``."""
    return join_lookup(df, boroughs_df, ["boro"]).fillna({"boro_name": "Unknown"})


def summarize_borough_labels(
    lot_counts_df: DataFrame, boroughs_df: DataFrame
) -> DataFrame:
    """Return lot counts and percentages by label for each borough, along with the citywide percentages."""
    count_exprs = _label_count_exprs([*_PERCENTAGE_COLUMNS.values(), UNKNOWN])
    borough_pct_exprs = {
        name: rounded_pct(f"n_{label}", "n_total")
        for name, label in _PERCENTAGE_COLUMNS.items()
    }
    city_pct_exprs = {
        f"city_{name}": rounded_pct(
            f"sum(n_{label}) {over()}", f"sum(n_total) {over()}"
        )
        for name, label in _PERCENTAGE_COLUMNS.items()
    }
    per_borough_df = with_borough_name(
        lot_counts_df.groupBy("boro").agg(
            *columns(n_total="sum(n_lots)", **count_exprs)
        ),
        boroughs_df,
    )
    return per_borough_df.selectExpr(
        "boro",
        "boro_name",
        "n_total",
        *count_exprs,
        *aliased(borough_pct_exprs),
        *aliased(city_pct_exprs),
    )


def get_top_building_classes(
    lot_counts_df: DataFrame, top_n: int = TOP_CLASSES
) -> DataFrame:
    """Rank the most common building classes and count their lots by label. Ties are broken alphabetically."""
    count_exprs = _label_count_exprs([*CLASSES, UNKNOWN])
    top_classes_df = (
        lot_counts_df.where("bldg_class IS NOT NULL")
        .groupBy("bldg_class")
        .agg(*columns(n_total="sum(n_lots)", **count_exprs))
        .orderBy(["n_total", "bldg_class"], ascending=[False, True])
        .limit(top_n)
    )
    rank_expr = f"row_number() {over(order='n_total DESC, bldg_class')} AS class_rank"
    return top_classes_df.selectExpr("bldg_class", rank_expr, "n_total", *count_exprs)


def compute_borough_histograms(
    lot_counts_df: DataFrame, boroughs_df: DataFrame
) -> DataFrame:
    """Compute each borough's histogram of assessed value per square foot, including empty bins."""
    per_borough_df = (
        _sum_lot_counts(lot_counts_df, "boro", "bin_no")
        .groupBy("boro")
        .agg(
            *columns(
                counts="map_from_entries(collect_list(struct(bin_no, n_lots)))",
                n_total="sum(n_lots)",
            )
        )
    )
    n_lots_expr = or_zero("try_element_at(counts, bin_no)")
    bin_positions = {
        "lower_edge": "bin_no",
        "upper_edge": "(bin_no + 1)",
        "centre": "(bin_no + 0.5D)",
    }
    bin_exprs = {
        name: f"{position} * {HISTOGRAM_UPPER_BOUND} / {HISTOGRAM_BINS}"
        for name, position in bin_positions.items()
    }
    bin_exprs |= {"n_lots": n_lots_expr, "density": f"{n_lots_expr} / n_total"}
    return (
        with_borough_name(per_borough_df, boroughs_df)
        .selectExpr("*", f"explode(sequence(0, {HISTOGRAM_BINS - 1})) AS bin_no")
        .selectExpr("boro", "boro_name", "bin_no", *aliased(bin_exprs))
    )


def compute_dashboard_metrics(
    lot_counts_df: DataFrame, boroughs_df: DataFrame
) -> DataFrame:
    """Compute all borough page metrics as (section, group_name, item, amount) in a single scan of the lots."""
    counts_df = materialize(
        _sum_lot_counts(lot_counts_df, "boro", "bldg_class", TARGET, "bin_no"),
        "tallies",
    )
    enriched_df = with_borough_name(counts_df, boroughs_df)

    total_expr = or_zero("sum(n_lots)")
    exprs_by_label = dict(
        zip(
            _PERCENTAGE_COLUMNS.values(),
            _label_count_exprs(_PERCENTAGE_COLUMNS.values()).values(),
        )
    )
    summary_exprs = {
        "Total": total_expr,
        **{label.title(): count_expr for label, count_expr in exprs_by_label.items()},
        **{
            name: rounded_pct(exprs_by_label[label], total_expr)
            for name, label in _PERCENTAGE_COLUMNS.items()
        },
    }
    sections = {
        "boro_class": _sum_lot_counts(enriched_df, "boro_name", TARGET),
        "bldg_class": _sum_lot_counts(
            join_lookup(
                counts_df,
                get_top_building_classes(counts_df),
                ["bldg_class"],
                "left_semi",
            ),
            "bldg_class",
            TARGET,
        ),
        "hist_data": _sum_lot_counts(
            compute_borough_histograms(counts_df, boroughs_df), "boro_name", "bin_no"
        ),
        "summary": _aggregate_and_unpivot(enriched_df, ["boro_name"], summary_exprs),
        "totals": _aggregate_and_unpivot(
            counts_df, [], {**exprs_by_label, "total": total_expr}
        ).selectExpr("'all'", "*"),
    }
    metric_dfs = (
        section_df.toDF("group_name", "item", "amount").selectExpr(
            f"{quoted(section)} AS section",
            "group_name",
            "string(item) AS item",
            "double(amount) AS amount",
        )
        for section, section_df in sections.items()
    )
    return reduce(DataFrame.unionByName, metric_dfs)


def _sum_lot_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*columns(n_lots="sum(n_lots)"))


def _aggregate_and_unpivot(
    df: DataFrame, keys: Sequence[str], agg_exprs: dict[str, str]
) -> DataFrame:
    unpivot_expr = stack(
        ["item", "amount"], [(quoted(name), f"double({name})") for name in agg_exprs]
    )
    return df.groupBy(*keys).agg(*columns(**agg_exprs)).selectExpr(*keys, unpivot_expr)
