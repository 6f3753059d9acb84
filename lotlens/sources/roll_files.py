"""Reader for raw assessment rolls: headerless, unquoted, tab-separated Latin-1 files."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from lotlens.functions.expressions import columns, is_in, over, quoted
from lotlens.functions.text import extract_file_name
from lotlens.operators.joins import join_lookup
from lotlens.reporting import log_report
from lotlens.storage.workspace import materialize

logger = logging.getLogger(__name__)

# File names encode the file kind and year, e.g. roll_fy2026_tc1_001.txt, fy26_tc234.txt or TC1_T2026.TXT.
_FILE_KIND_PATTERN = r"(?i)(tc234|tc1)(?![0-9])"
_FISCAL_YEAR_PATTERN = r"(?i)fy(?:20)?([0-9]{2})(?![0-9])"
_BARE_YEAR_PATTERN = r"(?<![0-9])20([0-9]{2})(?![0-9])"

_FILE_NAME_EXPR = extract_file_name("file_path")


def _extract_from_file_name(pattern: str) -> str:
    return f"nullif(regexp_extract({_FILE_NAME_EXPR}, {quoted(pattern)}), '')"


def read_roll_files(
    spark: SparkSession, directory: str, skip_years: Collection[str] = ()
) -> DataFrame:
    """Read the files under ``directory`` into the ``roll_lines`` schema. Files for ``skip_years`` are not opened.

    Files are split across tasks, so lines are numbered within each split and then offset by the line count of the
    preceding splits. The lines are materialized first, because a second scan might split the files differently.
    """
    year_expr = f"int(coalesce({_extract_from_file_name(_FISCAL_YEAR_PATTERN)}, {_extract_from_file_name(_BARE_YEAR_PATTERN)})) + 2000"
    is_skipped = is_in(f"concat('FY', {year_expr})", skip_years)
    lines_df = materialize(
        spark.read.schema("value string")
        .text(directory, recursiveFileLookup=True)
        .selectExpr(
            "_metadata.file_path AS file_path",
            "_metadata.file_block_start AS split_start",
            "decode(CAST(value AS binary), 'ISO-8859-1') AS line_text",
        )
        .where(f"NOT coalesce({is_skipped}, false)")
        .selectExpr("*", "monotonically_increasing_id() AS read_order"),
        "roll-lines",
    )
    splits_df = materialize(
        lines_df.groupBy("file_path", "split_start")
        .agg(
            *columns(
                source_file=_FILE_NAME_EXPR,
                first_read="min(read_order)",
                n_lines="count(*)",
            )
        )
        .selectExpr(
            "*",
            f"sum(n_lines) {over(['source_file'], 'split_start')} - n_lines AS lines_before",
            f"min(file_path) {over(['source_file'])} <> file_path AS name_is_taken",
            f"{year_expr} AS year",
            f"lower({_extract_from_file_name(_FILE_KIND_PATTERN)}) AS file_kind",
        ),
        "roll-splits",
    )
    _validate_file_names(splits_df)
    return join_lookup(
        lines_df,
        splits_df.dropna(subset=["year", "file_kind"]),
        ["file_path", "split_start"],
        "inner",
    ).selectExpr(
        "source_file",
        "lines_before + read_order - first_read + 1 AS line_no",
        "line_text",
        "concat('FY', year) AS fiscal_year",
        "concat(year - 1, '/', substring(year, 3)) AS tax_year",
        "file_kind",
    )


def _validate_file_names(splits_df: DataFrame) -> None:
    """Raise on duplicate file names, and warn about names that lack a fiscal year or file kind."""
    if (
        duplicate_path := splits_df.where("name_is_taken")
        .selectExpr("min(file_path)")
        .first()[0]
    ):
        raise ValueError(f"another roll file has the same name as {duplicate_path}")
    invalid_names_df = (
        splits_df.where("year IS NULL OR file_kind IS NULL")
        .select("file_path")
        .distinct()
    )
    log_report(
        logger,
        "skipping a file whose name does not tell the fiscal year and kind",
        invalid_names_df,
        logging.WARNING,
    )
