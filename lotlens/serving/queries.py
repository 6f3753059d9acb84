"""Dashboard queries over a data directory, covering all labelled lots, including those labelled 'unknown'."""

from pyspark.sql import DataFrame, SparkSession

from lotlens.schema import ASSESSED, TARGET
from lotlens.serving import jobs, lots, peers, profiles, summaries
from lotlens.sources.tables import read_table
from lotlens.storage.workspace import materialize, scratch_path


def _lots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_lots")


def _read_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "boroughs")


def borough_summary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the borough summary and return its metrics."""
    output_path = f"{scratch_path(spark, 'dashboard')}/summary.json"
    return jobs.export_summary(
        _lots(spark, data_dir), _read_boroughs(spark, data_dir), output_path
    )


def demo_sample_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the demo lots and return them with their peer quartiles."""
    demo_df = jobs.export_demo_lots(
        _lots(spark, data_dir), f"{scratch_path(spark, 'dashboard')}/examples.json"
    )
    lot_cols = ("row_id", "bbl", *peers.PEER_KEYS, TARGET, "gross_sqft", ASSESSED)
    return demo_df.select(*lot_cols, "peer_size", *peers.QUARTILES, "quick_pick")


def borough_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return label counts and percentages per borough, along with citywide percentages."""
    return summaries.summarize_borough_labels(
        summaries.preaggregate_lot_counts(_lots(spark, data_dir)),
        _read_boroughs(spark, data_dir),
    )


def top_building_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most common building classes, broken down by label."""
    return summaries.get_top_building_classes(
        summaries.preaggregate_lot_counts(_lots(spark, data_dir))
    )


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of assessed value per square foot for each borough."""
    return summaries.compute_borough_histograms(
        summaries.preaggregate_lot_counts(_lots(spark, data_dir)),
        _read_boroughs(spark, data_dir),
    )


def peer_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles of assessed value per square foot for each borough and building class."""
    return peers.compute_peer_quartiles(_lots(spark, data_dir))


def approx_peer_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate :func:`peer_group_stats` in a single pass."""
    return peers.estimate_peer_quartiles(_lots(spark, data_dir))


def lot_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each lot with the median for its borough and building class."""
    stats_df = materialize(peer_group_stats(spark, data_dir), "peer-stats")
    comparison_df = peers.compare_with_peers(
        _lots(spark, data_dir).where("bldg_class IS NOT NULL"), stats_df
    )
    return comparison_df.select("row_id", *peers.COMPARISON_COLUMNS)


def peer_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a value histogram per borough and building class for the lookup page's peer chart."""
    stats_df = materialize(peer_group_stats(spark, data_dir), "peer-stats")
    return peers.compute_peer_histograms(_lots(spark, data_dir), stats_df)


def assessment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's assessed values as a yearly time series."""
    return lots.unpivot_assessment_history(_lots(spark, data_dir))


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's status for the six history years."""
    return lots.unpivot_status_history(_lots(spark, data_dir))


def lot_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one result row per deduplicated lookup request."""
    directory_df = lots.lot_directory(
        _lots(spark, data_dir), _read_boroughs(spark, data_dir)
    )
    return lots.resolve_lookup_requests(
        lots.deduplicate_requests(read_table(spark, data_dir, "lot_lookups")),
        directory_df,
    )


def lot_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the full lookup page profile for every lot."""
    return profiles.write_profiles(
        _lots(spark, data_dir),
        _read_boroughs(spark, data_dir),
        scratch_path(spark, "profiles"),
    )
