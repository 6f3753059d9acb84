"""DuckDB reference SQL for the ingestion and audit queries."""

from lotlens.functions.text import MISSING_MARKERS
from lotlens.ingest.rolls import MEASURE_FIELDS, TEXT_FIELDS
from lotlens.ingest.sales import EXPECTED_HEADERS
from lotlens.schema import RECORD_COLUMNS, SALE_COLUMNS
from lotlens.sql_fragments import render_each, strip

_NULL_MARKERS_SQL = render_each("'{0}'", MISSING_MARKERS)
_RECORD_COLUMNS_SQL = ", ".join(RECORD_COLUMNS)


def _parse_text(cell: str) -> str:
    return f"if({cell} IN ({_NULL_MARKERS_SQL}), NULL, {cell})"


def _parse_number(cell: str) -> str:
    parsed = f"try_cast({strip(cell)} AS DOUBLE)"
    is_numeric = rf"regexp_full_match({strip(cell)}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"if({is_numeric} AND isfinite({parsed}), {parsed}, NULL)"


def _parse_integer(cell: str) -> str:
    return f"try_cast(trunc({_parse_number(cell)}) AS BIGINT)"


def _parse_date(cell: str) -> str:
    return rf"""if(regexp_full_match({strip(cell)}, '\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d/\d\d/\d{{4}}'),
                   try_strptime({strip(cell)}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%m/%d/%Y']), NULL)"""


_VALIDATED_LINES = f"""(
    SELECT *, CASE WHEN n_fields > width + 20 THEN 'too_long'
                   WHEN {strip('f[7]')} IS DISTINCT FROM '1' THEN 'other_type'
                   WHEN boro IS NULL OR block IS NULL OR lot IS NULL THEN 'bad_key'
                   ELSE 'kept' END AS verdict
    FROM (SELECT *, {_parse_integer('f[2]')} AS boro, {_parse_integer('f[3]')} AS block, {_parse_integer('f[4]')} AS lot
          FROM (SELECT *, len(parts) AS n_fields, parts[1:width] AS f
                FROM (SELECT *, least(arg_min(len(parts), line_no) OVER (PARTITION BY source_file), 140) AS width
                      FROM (SELECT *, string_split(line_text, chr(9)) AS parts FROM roll_lines)))))"""

RECORDS_WITH_LINEAGE = f"""(
    SELECT * FROM (
        SELECT printf('%d%05d%04d', boro, block, lot) AS bbl, boro, block, lot, fiscal_year, tax_year,
               {', '.join(f"{_parse_number(f'f[{index}]')} AS {name}" for name, index in MEASURE_FIELDS.items())},
               {', '.join(f"{_parse_text(f'f[{index}]')} AS {name}" for name, index in TEXT_FIELDS.items())},
               file_kind, source_file, line_no
        FROM {_VALIDATED_LINES}
        WHERE verdict = 'kept'
          AND fiscal_year IN (SELECT fiscal_year FROM roll_lines WHERE file_kind = 'tc1')
          AND fiscal_year IN (SELECT fiscal_year FROM roll_lines WHERE file_kind = 'tc234'))
    QUALIFY row_number() OVER (PARTITION BY {_RECORD_COLUMNS_SQL} ORDER BY file_kind, source_file, line_no) = 1)"""

ROLL_INGEST = f"SELECT {_RECORD_COLUMNS_SQL} FROM {RECORDS_WITH_LINEAGE}"

ROLL_LINE_AUDIT = f"""
SELECT source_file, width::INTEGER AS width, count(*) AS n_lines,
       {render_each("count(*) FILTER (WHERE verdict = '{0}') AS n_{0}", ("too_long", "other_type", "bad_key", "kept"))},
       count(*) FILTER (WHERE verdict = 'kept' AND n_fields < width) AS n_short
FROM {_VALIDATED_LINES} GROUP BY source_file, width"""

ROLL_NUMBER_AUDIT = f"""
SELECT fiscal_year, field_name, count(x) AS n_numbers, count(*) - count(t) AS n_missing,
       count(t) - count(x) AS n_invalid, min(x) AS min_value, max(x) AS max_value
FROM (SELECT fiscal_year, field_name, {_parse_text('f[place]')} AS t, {_parse_number('f[place]')} AS x
      FROM {_VALIDATED_LINES}, (VALUES {render_each("{0}", MEASURE_FIELDS.items())}) AS measures(field_name, place)
      WHERE verdict = 'kept')
GROUP BY fiscal_year, field_name"""

SALES_HEADER_REPORT = rf"""
WITH found AS (
    SELECT source_file,
           min(row_no) FILTER (WHERE row_no < 10 AND upper(array_to_string(cells, ' ')) LIKE '%BOROUGH%'
                                                 AND upper(array_to_string(cells, ' ')) LIKE '%BLOCK%') AS hit
    FROM sale_sheets GROUP BY source_file),
headers AS (
    SELECT f.source_file, coalesce(hit, 4) AS header_row, hit IS NOT NULL AS header_found,
           [coalesce(upper(regexp_replace({strip('c')}, '[ \t\r\n]+', ' ', 'g')), '')
            FOR c IN coalesce(s.cells, [])] AS column_names
    FROM found AS f LEFT JOIN sale_sheets AS s ON s.source_file = f.source_file AND s.row_no = coalesce(hit, 4))
SELECT *, [name FOR name IN {sorted(EXPECTED_HEADERS)} IF NOT list_contains(column_names, name)] AS missing_names,
       (SELECT count(*) FROM sale_sheets AS s
        WHERE s.source_file = h.source_file AND s.row_no > h.header_row) AS n_data_rows
FROM headers AS h"""


def _sale_value(name: str) -> str:
    column = name.lower().replace(" ", "_")
    parser = {
        "string": _parse_text,
        "double": _parse_number,
        "bigint": _parse_integer,
        "timestamp_ntz": _parse_date,
    }[SALE_COLUMNS[column]]
    value = parser(f"cells[list_position(column_names, '{name}')]")
    return (
        f"coalesce({strip(value)}, '') AS {column}"
        if column == "apartment_number"
        else f"{value} AS {column}"
    )


SALES_INGEST = rf"""
SELECT DISTINCT {', '.join(SALE_COLUMNS)}
FROM (SELECT *, printf('%d%05d%04d', borough, block, lot) AS bbl, try_cast(source_file[1:4] AS INTEGER) AS sale_year
      FROM (SELECT source_file, {', '.join(map(_sale_value, EXPECTED_HEADERS))}
            FROM sale_sheets JOIN ({SALES_HEADER_REPORT}) USING (source_file)
            WHERE row_no > header_row AND regexp_full_match(source_file, '20[0-9][0-9].*\.xlsx?')))
WHERE bbl IS NOT NULL AND sale_price > 10000"""

_NULL_COUNTS = render_each(
    "SELECT 'nulls', '{0}', count(*) - count({0}) FROM property_sales",
    SALE_COLUMNS,
    " UNION ALL ",
)

SALES_QUALITY_REPORT = f"""
SELECT * FROM (
    SELECT 'sale_year' AS measure, sale_year::VARCHAR AS item, count(*) AS n_rows FROM property_sales GROUP BY ALL
    UNION ALL SELECT 'bbl_length', length(bbl)::VARCHAR, count(*) FROM property_sales GROUP BY ALL
    UNION ALL {_NULL_COUNTS})
WHERE n_rows > 0"""
