"""Resumable pipeline that builds model features from raw rolls and sales."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lotlens.concurrency import run_concurrently
from lotlens.features.jobs import read_features, write_features
from lotlens.features.table import FeatureRules, FeatureTable
from lotlens.ingest.jobs import load_rolls, load_sales
from lotlens.ingest.roll_store import RollStore
from lotlens.labeling.jobs import label_panel
from lotlens.labeling.labels import PeerRules
from lotlens.panel.jobs import merge_panel
from lotlens.schema import TARGET
from lotlens.sources.raw import RollSource, SalesSource
from lotlens.storage import files
from lotlens.storage.workspace import scratch_scope

logger = logging.getLogger(__name__)

# The lineage columns trace each feature row to the earliest raw line that produces its record.
ROW_COLUMNS = ("row_id", "source_file", "line_no", "bbl", TARGET)


@dataclass(frozen=True)
class RebuildPipeline:
    """Build the ``rolls``, ``panel``, ``sales``, ``labelled`` and ``features`` stages in subdirectories of ``output``.

    Each stage reads the persisted output of its upstream stages and, on completion, records its inputs in a marker
    file. A stage is rebuilt only if its marker is missing or stale, so a rerun resumes after an interruption and
    also picks up newly delivered years.
    """

    spark: SparkSession
    rolls: RollSource
    sales: SalesSource
    output: str
    peer_rules: PeerRules = PeerRules()
    feature_rules: FeatureRules = FeatureRules()

    def run(self) -> FeatureTable:
        """Bring all stages up to date and return the feature table."""
        label_inputs, sales_inputs = run_concurrently(
            self.spark, self.update_labels, self.update_sales
        )
        path = f"{self.output}/features"

        def build_features(_: str) -> None:
            write_features(
                self._stored("labelled"),
                self._stored("sales"),
                path,
                ROW_COLUMNS,
                self.feature_rules,
            )

        self._update(
            "features/table",
            (label_inputs, sales_inputs, self.feature_rules),
            build_features,
        )
        return read_features(self.spark, path)

    def update_rolls(self) -> object:
        """Load any missing years. Like the other stages, return a fingerprint for downstream staleness checks."""
        store = RollStore(self.spark, f"{self.output}/rolls")
        with scratch_scope(self.spark):
            load_rolls(
                self.rolls.lines(self.spark, skip_years=store.finished_years()),
                store.folder,
            )
        return {
            year: files.fingerprint(self.spark, store.year_folder(year))
            for year in store.finished_years()
        }

    def update_panel(self) -> object:
        """Bring the rolls and the wide panel up to date."""
        store = RollStore(self.spark, f"{self.output}/rolls")
        return self._update(
            "panel", self.update_rolls(), lambda path: merge_panel(store.read(), path)
        )

    def update_labels(self) -> object:
        """Bring the labelled table and its upstream stages up to date."""
        rules = self.peer_rules
        inputs = (self.update_panel(), rules)
        return self._update(
            "labelled",
            inputs,
            lambda path: label_panel(self._stored("panel"), path, rules),
        )

    def update_sales(self) -> object:
        """Bring the cleaned sales table up to date."""
        inputs = (self.sales, files.fingerprint(self.spark, self.sales.path))
        return self._update(
            "sales",
            inputs,
            lambda path: load_sales(self.sales.sheets(self.spark), path),
        )

    def _stored(self, stage: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.output}/{stage}")

    def _update(
        self, stage: str, inputs: object, build_fn: Callable[[str], object]
    ) -> object:
        stage_path = f"{self.output}/{stage}"
        marker_path = f"{stage_path}/_BUILT_FROM"
        if files.exists(self.spark, marker_path) and files.read_text(
            self.spark, marker_path
        ) == repr(inputs):
            logger.info("stage %s is up to date", stage)
        else:
            logger.info("building stage %s", stage)
            with scratch_scope(self.spark):
                build_fn(stage_path)
            files.write_text(self.spark, marker_path, repr(inputs))
        return inputs
