"""Labelling queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lotlens.functions.labels import HAS_AREA
from lotlens.labeling import reports
from lotlens.labeling.bins import compute_bin_distribution, estimate_bin_edges
from lotlens.labeling.jobs import label_panel
from lotlens.labeling.labels import (
    BinnedLots,
    bin_lots,
    explain_labels,
    build_yearly_peer_groups,
)
from lotlens.schema import FLAG_COLUMNS, TARGET
from lotlens.sources.tables import read_table
from lotlens.storage.workspace import scratch_path

_DETAIL_COLUMNS = (
    "row_id",
    "value_per_sqft",
    "peer_level",
    "peer_count",
    "peer_median",
    "label",
)


def _load_binned_panel(spark: SparkSession, data_dir: str) -> BinnedLots:
    return bin_lots(read_table(spark, data_dir, "lot_panel"))


def peer_labeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's status flags for the six history years and its base-year label."""
    labelled = label_panel(
        read_table(spark, data_dir, "lot_panel"), scratch_path(spark, "labelled")
    )
    return labelled.select("row_id", "bbl", *FLAG_COLUMNS, TARGET)


def peer_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's decade, size bin and market value bin."""
    return _load_binned_panel(spark, data_dir).rows.select(
        "row_id", "decade", "size_bin", "market_bin"
    )


def peer_bin_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lot count and value range of each bin."""
    return compute_bin_distribution(_load_binned_panel(spark, data_dir).rows)


def approx_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size and market value bin edges in a single pass."""
    return estimate_bin_edges(read_table(spark, data_dir, "lot_panel").where(HAS_AREA))


def peer_label_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's base-year label with its peer level, group size and median."""
    return explain_labels(_load_binned_panel(spark, data_dir)).select(*_DETAIL_COLUMNS)


def approx_peer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return base-year labels, using approximate medians for large groups to avoid extra passes."""
    return explain_labels(_load_binned_panel(spark, data_dir), estimate=True).select(
        *_DETAIL_COLUMNS
    )


def peer_level_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lots resolved and remaining at each fallback level, per year."""
    lots = _load_binned_panel(spark, data_dir)
    return reports.audit_peer_levels(lots, build_yearly_peer_groups(lots))


def yearly_roll_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each year's roll independently. A single roll has no market history, so the market bin is omitted."""
    rolls = bin_lots(read_table(spark, data_dir, "assessments"), scope=["fiscal_year"])
    return explain_labels(rolls).select(
        "record_id", "bbl", "fiscal_year", "label", "peer_count"
    )


def peer_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count base-year labels for each combination of three fair-value thresholds and three minimum group sizes."""
    lots = _load_binned_panel(spark, data_dir)
    return reports.sweep_peer_settings(
        lots, thresholds_pct=(10, 15, 20), group_sizes=(5, 10, 30)
    )


def market_bin_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the labels produced with 5 and 20 market value bins."""
    return reports.compare_market_bands(
        read_table(spark, data_dir, "lot_panel"), band_counts=(5, 20)
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each stored label per year."""
    return reports.compute_label_distribution(
        read_table(spark, data_dir, "labeled_lots")
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year transitions between stored labels."""
    return reports.count_label_transitions(read_table(spark, data_dir, "labeled_lots"))
