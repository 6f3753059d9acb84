"""Queries that run each streaming job by replaying its source table from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lotlens.models.saved import load_boosted_scorer
from lotlens.sources.tables import read_table
from lotlens.storage.workspace import scratch_path
from lotlens.streaming.arrivals import replay_table
from lotlens.streaming.base import StreamJob
from lotlens.streaming.lots import LookupStream, PeerScreenStream, ScoringStream
from lotlens.streaming.rolls import PanelStream, RollStream
from lotlens.streaming.sales import LotSalesStream, MonthlySalesStream


def _replay(
    spark: SparkSession,
    data_dir: str,
    job_class: type[StreamJob],
    *static_inputs: object
) -> DataFrame:
    job = job_class(spark, scratch_path(spark, "stream"), *static_inputs)
    return job.catch_up(replay_table(spark, data_dir, job.source_table))


def roll_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the yearly roll records in micro-batches."""
    return _replay(spark, data_dir, RollStream)


def panel_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide panel by upserting each micro-batch."""
    return _replay(spark, data_dir, PanelStream)


def sale_aggregates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running sales aggregates per lot."""
    return _replay(spark, data_dir, LotSalesStream)


def sales_by_month_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running sales volume by borough and sale month."""
    return _replay(spark, data_dir, MonthlySalesStream)


def new_record_peer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare incoming base-year records with the stored median for their borough and building class."""
    return _replay(
        spark, data_dir, PeerScreenStream, read_table(spark, data_dir, "labeled_lots")
    )


def lot_lookup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per distinct lookup request."""
    labelled_df, boroughs_df = (
        read_table(spark, data_dir, name) for name in ("labeled_lots", "boroughs")
    )
    return _replay(spark, data_dir, LookupStream, labelled_df, boroughs_df)


def scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict class probabilities for incoming lots with the saved boosted model."""
    return _replay(spark, data_dir, ScoringStream, load_boosted_scorer(spark, data_dir))
