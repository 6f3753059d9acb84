"""Ingestion jobs for assessment rolls and sales."""

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from lotlens.functions.expressions import columns, is_in, quoted
from lotlens.ingest import rolls, sales
from lotlens.ingest.roll_store import RollStore
from lotlens.operators.joins import join_lookup
from lotlens.reporting import log_report
from lotlens.schema import ASSESSED
from lotlens.sources.workbooks import parse_workbooks
from lotlens.storage.reports import create_small_dataframe
from lotlens.storage.workspace import materialize, write_table

logger = logging.getLogger(__name__)

# Path of the unreadable-file report within the sales output. Readers skip underscore-prefixed directories.
UNREADABLE_REPORT_PATH = "_reports/unreadable"


class NoReadableSalesError(ValueError):
    """Raised when none of the sales files can be read."""


def load_rolls(
    lines: DataFrame, output_path: str, only_years: Collection[str] | None = None
) -> dict[str, str]:
    """Incrementally load fiscal years into ``output_path`` and return the load status of each year.

    The status is ``loaded``, ``skipped`` if a previous run completed the year, or ``missing_file`` if either
    required file kind is missing. Partial output from an interrupted run is overwritten.
    """
    store = RollStore(lines.sparkSession, output_path)
    if only_years is not None:
        lines = lines.where(is_in("fiscal_year", only_years))
    file_metadata = rolls.materialize_file_metadata(lines)
    completed_years = store.finished_years()

    statuses = {}
    for year, missing_kinds in rolls.find_missing_file_kinds(file_metadata).items():
        if missing_kinds:
            logger.warning(
                "skipping %s: it has no %s file", year, " and no ".join(missing_kinds)
            )
        statuses[year] = (
            "missing_file"
            if missing_kinds
            else "skipped" if year in completed_years else "loaded"
        )

    pending = [year for year, status in statuses.items() if status == "loaded"]
    if pending:
        validated_df = rolls.validate_lines(
            lines.where(is_in("fiscal_year", pending)), file_metadata
        )
        store.write_years(rolls.extract_distinct_records(validated_df), pending)
        per_file = store.read(pending).groupingSets(
            [["source_file"], ["fiscal_year"]], "source_file", "fiscal_year"
        )
        log_report(logger, "rows kept", per_file.count())
    logger.info("roll years: %s", statuses)
    return statuses


def summarize_load(store: RollStore, statuses: Mapping[str, str]) -> DataFrame:
    """Return each year's load status with its stored record count, lot count and total assessed value."""
    totals = (
        store.read()
        .groupBy("fiscal_year")
        .agg(
            *columns(
                n_rows="count(*)",
                n_lots="count(DISTINCT bbl)",
                total_assessed=f"sum({ASSESSED})",
            )
        )
    )
    status_df = create_small_dataframe(
        store.spark, statuses.items(), {"fiscal_year": "string", "outcome": "string"}
    )
    return join_lookup(status_df, totals, ["fiscal_year"]).fillna(0)


def audit_rolls(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write rejected lines and their reasons to ``quarantine_path`` and return the line counts per file."""
    summary_df = materialize(
        rolls.summarize_line_validation(
            rolls.validate_lines(lines, rolls.materialize_file_metadata(lines))
        ),
        "verdicts",
    )
    write_table(rolls.get_rejected_lines(summary_df), quarantine_path)
    return rolls.audit_lines(summary_df)


def load_sales(
    sheets: DataFrame, output_path: str, nominal_price: float = sales.NOMINAL_SALE_PRICE
) -> DataFrame:
    """Clean the sales sheet rows, write them to ``output_path`` and return them.

    Unreadable files are logged, and the full list with errors is written to ``UNREADABLE_REPORT_PATH``.
    """
    headers = materialize(
        sales.find_headers(sheets.where(sales.IS_SALES_FILE)), "sheet-headers"
    )
    all_readable = _check_headers(headers)
    cleaned_df = write_table(
        sales.clean_sales(sheets, headers, nominal_price), output_path
    )
    if not all_readable:
        write_table(
            sales.find_unreadable_files(headers),
            f"{output_path}/{UNREADABLE_REPORT_PATH}",
        )
    log_report(logger, "sales", sales.profile_sales_quality(cleaned_df))
    return cleaned_df


def load_sales_workbooks(
    workbooks: DataFrame,
    output_path: str,
    nominal_price: float = sales.NOMINAL_SALE_PRICE,
) -> DataFrame:
    """Parse ``.xlsx`` and ``.xls`` files and load them with :func:`load_sales`."""
    return load_sales(
        parse_workbooks(workbooks.where(sales.IS_SALES_FILE)),
        output_path,
        nominal_price,
    )


def _check_headers(headers: DataFrame) -> bool:
    """Return whether all files are readable, raising ``NoReadableSalesError`` if none are.

    Logs warnings for unreadable files and for expected columns missing from every file.
    """
    presence_exprs = ", ".join(
        f"bool_or(array_contains(column_names, {quoted(name)}))"
        for name in sales.EXPECTED_HEADERS
    )
    summary = headers.agg(
        *columns(
            n_files="count(*)",
            n_readable="count_if(readable)",
            found=f"array({presence_exprs})",
        )
    ).first()
    if summary.n_readable < summary.n_files:
        log_report(
            logger,
            "skipping unreadable sales file",
            sales.find_unreadable_files(headers),
            logging.WARNING,
        )
    if not summary.n_readable:
        raise NoReadableSalesError(
            f"none of the {summary.n_files} sales files can be read"
        )
    if missing_cols := [
        name
        for name, is_found in zip(sales.EXPECTED_HEADERS, summary.found)
        if not is_found
    ]:
        logger.warning("no sales file has the columns %s", ", ".join(missing_cols))
    return summary.n_readable == summary.n_files
