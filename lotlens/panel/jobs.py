"""The job that builds the wide panel."""

import logging

from pyspark.sql import DataFrame

from lotlens.concurrency import run_concurrently
from lotlens.ingest.rolls import with_record_id
from lotlens.panel.history import (
    IS_PANEL_RECORD,
    build_wide_panel,
    compute_year_coverage,
)
from lotlens.reporting import log_report
from lotlens.schema import LABEL_YEARS, fiscal_year
from lotlens.storage.workspace import write_table

logger = logging.getLogger(__name__)


def merge_panel(records: DataFrame, output_path: str) -> DataFrame:
    """Build the wide panel from the yearly ``records``, write it to ``output_path`` and return it.

    If ``record_id`` is missing, as in the roll job's output, it is derived from each record's source line.
    """

    def write_panel() -> DataFrame:
        return write_table(
            build_wide_panel(
                records if "record_id" in records.columns else with_record_id(records)
            ),
            output_path,
        )

    def warn_missing_years() -> None:
        present_years = {
            row[0]
            for row in records.where(IS_PANEL_RECORD)
            .select("fiscal_year")
            .distinct()
            .collect()
        }
        for year in sorted(set(map(fiscal_year, LABEL_YEARS)) - present_years):
            logger.warning(
                "there are no %s records; the panel is built without them", year
            )

    panel_df, *_ = run_concurrently(
        records.sparkSession,
        write_panel,
        warn_missing_years,
        lambda: log_report(logger, "merged", compute_year_coverage(records)),
    )
    return panel_df
