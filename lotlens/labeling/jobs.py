"""The labelling job."""

import logging

from pyspark.sql import DataFrame

from lotlens.concurrency import run_concurrently
from lotlens.labeling.labels import (
    PeerRules,
    bin_lots,
    label_all_years,
    build_yearly_peer_groups,
)
from lotlens.labeling.reports import compute_label_distribution, summarize_peer_levels
from lotlens.reporting import log_report
from lotlens.storage.workspace import write_table

logger = logging.getLogger(__name__)


def label_panel(
    panel: DataFrame, output_path: str, rules: PeerRules = PeerRules()
) -> DataFrame:
    """Label every lot with a floor area for all years, write the labelled table and return it.

    Downstream jobs identify lots by ``row_id``. If it is missing, as in the merge job's output, ``record_id`` is
    renamed to ``row_id``.
    """
    lots = bin_lots(
        (
            panel
            if "row_id" in panel.columns
            else panel.withColumnRenamed("record_id", "row_id")
        ),
        rules,
    )
    groups = build_yearly_peer_groups(lots)
    labelled, _ = run_concurrently(
        panel.sparkSession,
        lambda: write_table(label_all_years(lots, groups), output_path),
        lambda: log_report(logger, "peer levels", summarize_peer_levels(groups)),
    )
    log_report(
        logger, "labels", compute_label_distribution(labelled, list(groups.comparisons))
    )
    return labelled
