"""Streaming peer comparison, scoring and lookups for individual lots, using static tables fixed at startup."""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lotlens.functions.expressions import columns
from lotlens.functions.text import trimmed
from lotlens.models.boosted_job import Scorer
from lotlens.panel.history import IS_BASE_RECORD
from lotlens.schema import CLASSES, TARGET, probability_column
from lotlens.serving.lots import resolve_lookup_requests, lot_directory
from lotlens.serving.peers import compare_with_peers, compute_peer_quartiles
from lotlens.storage.batches import AppendTable
from lotlens.storage.clustered import materialize_clustered, lookup_by_keys
from lotlens.storage.workspace import materialize
from lotlens.streaming.base import StatelessStreamJob, StreamJob


class PeerScreenStream(StatelessStreamJob):
    """Compares incoming base-year records with the peer medians of the labelled lots."""

    source_table = "assessments"
    layout = {
        "record_id": "bigint",
        "bbl": "string",
        "value_per_sqft": "double",
        "peer_size": "bigint",
        "peer_median": "double",
        "pct_vs_median": "double",
        "standing": "string",
    }

    def __init__(self, spark: SparkSession, folder: str, labelled: DataFrame):
        super().__init__(spark, folder)
        self._labelled = labelled

    def transform(self, stream_df: DataFrame) -> DataFrame:
        peer_stats_df = materialize(
            compute_peer_quartiles(self._labelled), "peer-stats"
        )
        return compare_with_peers(stream_df.where(IS_BASE_RECORD), peer_stats_df)


class ScoringStream(StreamJob):
    """Computes features for incoming lots and scores them with a saved model, without refitting."""

    source_table = "labeled_lots"
    layout = {
        "row_id": "bigint",
        TARGET: "string",
        **{probability_column(label): "double" for label in CLASSES},
        "predicted": "string",
        "confidence": "double",
        "borderline": "boolean",
    }

    def __init__(self, spark: SparkSession, folder: str, scorer: Scorer):
        super().__init__(spark, folder)
        self._scorer = scorer
        self._scores = AppendTable(spark, self.output, self.layout)

    @cached_property
    def _sale_summary(self) -> DataFrame | None:
        summary_df = self._scorer.builder.sale_summary
        return (
            None
            if summary_df is None
            else materialize_clustered(summary_df, "bbl", "sale-summary")
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.apply_batch)

    def read(self) -> DataFrame:
        return self._scores.read()

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score a micro-batch idempotently, looking up sales only for the lots it contains."""
        builder = self._scorer.builder
        if self._sale_summary is not None:
            batch_sales_df = lookup_by_keys(
                self._sale_summary, batch_df.selectExpr(f"{trimmed('bbl')} AS bbl")
            )
            builder = replace(builder, sale_summary=batch_sales_df)
        self._scores.append(
            replace(self._scorer, builder=builder).score(batch_df), batch_id
        )


class LookupStream(StreamJob):
    """Resolves each lookup request once. Spark's state store deduplicates retries, however late they arrive."""

    source_table = "lot_lookups"

    def __init__(
        self, spark: SparkSession, folder: str, labelled: DataFrame, boroughs: DataFrame
    ):
        super().__init__(spark, folder)
        self._directory = lot_directory(labelled, boroughs)
        lot_schema = dict(self._directory.drop("bbl").dtypes)
        self._requests = AppendTable(
            spark, f"{folder}/requests", {"request_id": "bigint", "bbl_text": "string"}
        )
        self._answers = AppendTable(
            spark,
            self.output,
            {"request_id": "bigint", "found": "boolean", **lot_schema},
        )

    @cached_property
    def _stored_directory(self) -> DataFrame:
        return materialize_clustered(self._directory, "bbl", "lot-directory")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            _deduplicate_request_stream(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply_batch)
        )

    def read(self) -> DataFrame:
        return self._answers.read()

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Resolve a micro-batch of new requests idempotently, looking up only the requested lots."""
        # Write the requests first and join them as a static table: stateful queries run without adaptive query
        # execution, so all requests for a hot key would end up in a single skewed task.
        requests_df = self._requests.append(batch_df, batch_id)
        lots_df = lookup_by_keys(
            self._stored_directory,
            requests_df.selectExpr(f"{trimmed('bbl_text')} AS bbl"),
        )
        self._answers.append(resolve_lookup_requests(requests_df, lots_df), batch_id)


def _deduplicate_request_stream(requests_df: DataFrame) -> DataFrame:
    """Emit each request only in the micro-batch where it first appears.

    Unlike ``dropDuplicates``, an aggregation combines bursts of retries before the shuffle. In a streaming query,
    ``current_timestamp()`` is the batch timestamp, even when the batch is replayed.
    """
    grouped = requests_df.selectExpr("*", "current_timestamp() AS batch_time").groupBy(
        "request_id", "bbl_text"
    )
    return grouped.agg(*columns(is_new="min(batch_time) = max(batch_time)")).where(
        "is_new"
    )
