"""Parse, validate and deduplicate roll file lines into typed records."""

from pyspark.sql import DataFrame

from lotlens.functions.expressions import case_when, columns, quoted, stack
from lotlens.functions.text import (
    as_number,
    as_type,
    as_whole_number,
    is_missing,
    lot_key,
    trimmed,
)
from lotlens.operators.joins import join_lookup
from lotlens.operators.ranking import highest, with_position
from lotlens.operators.spreading import ensure_parallelism
from lotlens.operators.steps import with_expensive_columns
from lotlens.schema import RECORD_COLUMNS
from lotlens.storage.workspace import materialize

# Record layout: the total field count and the 1-based positions of the fields used.
LAYOUT_WIDTH = 140
RECORD_TYPE_FIELD = 7
KEY_FIELDS = {"boro": 2, "block": 3, "lot": 4}
MEASURE_FIELDS = {
    "pyactland": 15,
    "pyacttot": 16,
    "finmkttot": 47,
    "finactland": 48,
    "finacttot": 49,
    "lot_frt": 81,
    "lot_dep": 82,
    "bld_story": 87,
    "land_area": 89,
    "num_bldgs": 90,
    "yrbuilt": 91,
    "coop_apts": 98,
    "units": 99,
    "gross_sqft": 122,
    "residential_area_gross": 125,
}
TEXT_FIELDS = {
    "fintaxclass": 56,
    "bldg_class": 72,
    "zoning": 74,
    "street_name": 77,
    "zip_code": 78,
    "lot_irreg": 83,
}

REAL_PROPERTY_RECORD_TYPE = "1"
# A line that exceeds its file's width by more than this many fields is treated as malformed.
MAX_EXTRA_FIELDS = 20
# A complete roll needs both tax class 1 (small homes) and tax class 2-4 (all other property) files.
FILE_KINDS = frozenset({"tc1", "tc234"})

# Source location of a record's first occurrence. Sorting by these columns gives the load order.
LINEAGE_COLUMNS = {"file_kind": "string", "source_file": "string", "line_no": "bigint"}

_FILE_KEYS = ("source_file", "fiscal_year", "file_kind")
FILE_METADATA_SCHEMA = {
    **dict.fromkeys(_FILE_KEYS, "string"),
    "first_line_no": "bigint",
    "first_line_fields": "int",
}
_LINE_STATUSES = ("too_long", "other_type", "bad_key", "kept")
_IS_VALID_LINE = "verdict = 'kept'"


def describe_files(lines: DataFrame) -> DataFrame:
    """Return one ``FILE_METADATA_SCHEMA`` row per file, with its year, kind and first line's field count."""
    n_fields = (
        "octet_length(line_text) - octet_length(replace(line_text, '\t', '')) + 1"
    )
    return (
        lines.selectExpr("*", f"{n_fields} AS n_fields")
        .groupBy(*_FILE_KEYS)
        .agg(
            *columns(
                first_line_no="min(line_no)",
                first_line_fields="min_by(n_fields, line_no)",
            )
        )
    )


def materialize_file_metadata(lines: DataFrame) -> DataFrame:
    """Materialize :func:`describe_files` without reading the text of every line.

    Filtering on the largest first-line number across files lets the scan skip the remaining lines.
    """
    first_lines = lines.groupBy(*_FILE_KEYS).agg(*columns(first_line_no="min(line_no)"))
    return materialize(
        describe_files(
            lines.where(f"line_no <= {highest(first_lines, 'first_line_no')}")
        ),
        "roll-files",
    )


def get_file_widths(file_metadata: DataFrame) -> DataFrame:
    """Return each file's ``width``: the field count of its first line, capped at ``LAYOUT_WIDTH``."""
    width = f"least(min_by(first_line_fields, first_line_no), {LAYOUT_WIDTH})"
    return file_metadata.groupBy("source_file").agg(*columns(width=width))


def find_missing_file_kinds(file_metadata: DataFrame) -> dict[str, list[str]]:
    """Return the missing file kinds for each fiscal year, ordered by year."""
    years = (
        file_metadata.groupBy("fiscal_year")
        .agg(*columns(kinds="collect_set(file_kind)"))
        .collect()
    )
    return {year: sorted(FILE_KINDS - set(kinds)) for year, kinds in sorted(years)}


def _field(position: int) -> str:
    """Extract the field at a 1-based position; null beyond the end of the line or the file's width."""
    return f"IF(width >= {position}, get(fields, {position - 1}), NULL)"


def validate_lines(lines: DataFrame, file_metadata: DataFrame) -> DataFrame:
    """Add the file ``width``, split ``fields``, key columns and validation status (``verdict``) to each line."""
    status_expr = case_when(
        [
            (f"size(fields) > width + {MAX_EXTRA_FIELDS}", "'too_long'"),
            (
                f"NOT {trimmed(_field(RECORD_TYPE_FIELD))} <=> {quoted(REAL_PROPERTY_RECORD_TYPE)}",
                "'other_type'",
            ),
            (" OR ".join(f"{name} IS NULL" for name in KEY_FIELDS), "'bad_key'"),
        ],
        "'kept'",
    )
    with_width_df = join_lookup(
        ensure_parallelism(lines), get_file_widths(file_metadata), ["source_file"]
    )
    split_df = with_expensive_columns(
        with_width_df, {"fields": "split(line_text, '\t')"}
    )
    keyed_df = with_expensive_columns(
        split_df,
        {name: as_whole_number(_field(pos)) for name, pos in KEY_FIELDS.items()},
    )
    return keyed_df.selectExpr("*", f"{status_expr} AS verdict")


def extract_distinct_records(validated_df: DataFrame) -> DataFrame:
    """Parse valid lines into deduplicated records, keeping the lineage of each record's first occurrence."""
    field_exprs = {
        name: as_type(_field(position), RECORD_COLUMNS[name])
        for name, position in (MEASURE_FIELDS | TEXT_FIELDS).items()
    }
    typed_df = with_expensive_columns(
        validated_df.where(_IS_VALID_LINE),
        {**field_exprs, "bbl": lot_key(*KEY_FIELDS)},
        per_step=8,
    )
    records = typed_df.groupBy(*RECORD_COLUMNS).agg(
        *columns(origin=f"min(struct({', '.join(LINEAGE_COLUMNS)}))")
    )
    return records.select(*RECORD_COLUMNS, "origin.*")


def with_record_id(records: DataFrame) -> DataFrame:
    """Add ``record_id``: the record's first line number as if all files were concatenated in load order."""
    file_keys = ["file_kind", "source_file"]
    file_lengths = materialize(
        records.groupBy(*file_keys).agg(*columns(n_lines="max(line_no)")),
        "file-lengths",
    )
    keyed_df = file_lengths.selectExpr("*", f"struct({', '.join(file_keys)}) AS file")
    offsets = with_position(
        keyed_df, [], "file", weight="n_lines", at_most=file_lengths.count()
    )
    return join_lookup(records, offsets, file_keys).selectExpr(
        "position + line_no AS record_id", *records.columns
    )


def summarize_line_validation(validated_df: DataFrame) -> DataFrame:
    """Summarize validation results for auditing: count valid lines and retain rejected lines in full."""
    rejected_exprs = {
        name: f"IF({_IS_VALID_LINE}, NULL, {name})" for name in ("line_no", "line_text")
    }
    grouped = validated_df.groupBy(
        "source_file",
        "width",
        "verdict",
        *columns(is_short="size(fields) < width", **rejected_exprs),
    )
    return grouped.agg(*columns(n_lines="count(*)"))


def get_rejected_lines(summary_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their rejection reasons."""
    return summary_df.where(f"NOT {_IS_VALID_LINE}").selectExpr(
        "source_file", "line_no", "verdict AS reason", "line_text"
    )


def audit_lines(summary_df: DataFrame) -> DataFrame:
    """Count each file's lines by validation status, plus valid lines with fewer fields than the file's width."""
    conditions = {
        "n_lines": "true",
        **{f"n_{status}": f"verdict = {quoted(status)}" for status in _LINE_STATUSES},
        "n_short": f"{_IS_VALID_LINE} AND is_short",
    }
    counts = {
        name: f"sum(IF({condition}, n_lines, 0))"
        for name, condition in conditions.items()
    }
    return summary_df.groupBy("source_file", "width").agg(*columns(**counts))


def audit_numbers(validated_df: DataFrame) -> DataFrame:
    """Profile valid lines by year and measure: numeric, missing and invalid counts, plus min and max."""
    unpivot_expr = stack(
        ["field_name", "text"],
        [(quoted(name), _field(pos)) for name, pos in MEASURE_FIELDS.items()],
    )
    return (
        validated_df.where(_IS_VALID_LINE)
        .selectExpr("fiscal_year", unpivot_expr)
        .selectExpr(
            "fiscal_year",
            "field_name",
            f"{as_number('text')} AS number",
            f"{is_missing('text')} AS absent",
        )
        .groupBy("fiscal_year", "field_name")
        .agg(
            *columns(
                n_numbers="count(number)",
                n_missing="count_if(absent)",
                n_invalid="count_if(number IS NULL AND NOT absent)",
                min_value="min(number)",
                max_value="max(number)",
            )
        )
    )
