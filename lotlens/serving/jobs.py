"""Jobs that export the dashboard's JSON documents."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row

from lotlens.sampling.draws import SEED
from lotlens.schema import TARGET
from lotlens.serving.lots import DEMO_SIZE, demo_lots
from lotlens.serving.summaries import (
    HISTOGRAM_BINS,
    HISTOGRAM_UPPER_BOUND,
    compute_dashboard_metrics,
    preaggregate_lot_counts,
)
from lotlens.storage import files
from lotlens.storage.workspace import materialize


def export_summary(
    lots_df: DataFrame, boroughs_df: DataFrame, output_path: str
) -> DataFrame:
    """Write the summary JSON for the borough pages and return its metrics as a DataFrame.

    Only about 70 metrics per listed borough are collected to the driver, regardless of the number of lots.
    """
    metrics_df = materialize(
        compute_dashboard_metrics(preaggregate_lot_counts(lots_df), boroughs_df),
        "figures",
    )
    files.write_json(
        lots_df.sparkSession, output_path, _build_summary_document(metrics_df.collect())
    )
    return metrics_df


def _build_summary_document(metrics: Iterable[Row]) -> dict:
    sections = defaultdict(lambda: defaultdict(dict))
    for section, group, metric, value in sorted(metrics):
        sections[section][group][metric] = (
            value if metric.startswith("pct_") else int(value)
        )

    def get_label_counts(section: str, group_field: str) -> list[dict]:
        return [
            {group_field: group, TARGET: label, "count": count}
            for group, counts in sections[section].items()
            for label, count in counts.items()
        ]

    bin_edges = [
        bin_no * HISTOGRAM_UPPER_BOUND / HISTOGRAM_BINS
        for bin_no in range(HISTOGRAM_BINS + 1)
    ]
    return {
        "boro_class": get_label_counts("boro_class", "boro_name"),
        "bldg_class": get_label_counts("bldg_class", "bldg_class"),
        "hist_data": {
            borough: {
                "counts": [counts[str(bin_no)] for bin_no in range(HISTOGRAM_BINS)],
                "edges": bin_edges,
            }
            for borough, counts in sections["hist_data"].items()
        },
        "summary": [
            {"boro_name": borough, **stats}
            for borough, stats in sections["summary"].items()
        ],
        "totals": sections["totals"]["all"],
    }


def export_demo_lots(
    lots_df: DataFrame, output_path: str, size: int = DEMO_SIZE, seed: int = SEED
) -> DataFrame:
    """Write ``size`` demo lots as a JSON array and return them as a DataFrame."""
    demo_df = materialize(demo_lots(lots_df, size, seed), "demo-lots")
    records = sorted(
        (row.asDict() for row in demo_df.collect()), key=lambda record: record["row_id"]
    )
    files.write_json(lots_df.sparkSession, output_path, records)
    return demo_df
