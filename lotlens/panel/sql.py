"""DuckDB reference SQL for the panel queries."""

from lotlens.sql_fragments import SERIES, YEARS, clip, render_each

_FIRST_RECORDS = """(
    SELECT * FROM assessments QUALIFY row_number() OVER (PARTITION BY bbl, fiscal_year ORDER BY record_id) = 1)"""

PANEL_MERGE = f"""
WITH firsts AS {_FIRST_RECORDS}
SELECT b.*, {', '.join(f'h{year}.{series} AS {series}_fy{year}' for year in YEARS for series in SERIES)}
FROM assessments AS b
{render_each("LEFT JOIN firsts AS h{0} ON h{0}.bbl = b.bbl AND h{0}.fiscal_year = 'FY{0}'", YEARS, " ")}
WHERE b.fiscal_year = 'FY2026'"""

PANEL_YEAR_COVERAGE = render_each(
    """SELECT 'FY{0}' AS fiscal_year, coalesce(sum(h.n), 0)::BIGINT AS n_records, count(h.bbl) AS n_lots,
              count(h.bbl || b.bbl) AS n_matched, count(*) - count(b.bbl) AS n_history_only,
              count(*) - count(h.bbl) AS n_base_only
       FROM (SELECT bbl, count(*) AS n FROM assessments WHERE fiscal_year = 'FY{0}' GROUP BY bbl) AS h
       FULL JOIN (SELECT DISTINCT bbl FROM assessments WHERE fiscal_year = 'FY2026') AS b ON h.bbl = b.bbl""",
    YEARS,
    " UNION ALL ",
)

REPEATED_LOT_REPORT = """
SELECT fiscal_year, bbl, count(*) AS n_records, count(DISTINCT [finacttot, finactland, finmkttot]) AS n_versions,
       min(record_id) AS first_record_id, first(finacttot ORDER BY record_id) AS first_finacttot,
       max(finacttot) AS max_finacttot
FROM assessments GROUP BY fiscal_year, bbl HAVING count(*) > 1"""

_RELATIVE_CHANGE_EXPR = "(coalesce(y.finacttot, 0) - coalesce(p.finacttot, 0)) / greatest(coalesce(p.finacttot, 0), 1)"

YEARLY_CHANGES = f"""
WITH yearly AS (
    SELECT bbl, try_cast(fiscal_year[3:] AS INTEGER) AS roll_year, finacttot
    FROM {_FIRST_RECORDS} WHERE regexp_full_match(fiscal_year, 'FY[0-9]{{4}}')),
changes AS (
    SELECT y.*, if(p.bbl IS NULL, NULL, {clip(_RELATIVE_CHANGE_EXPR, -1, 5)}) AS assess_yoy
    FROM yearly AS y LEFT JOIN yearly AS p ON p.bbl = y.bbl AND p.roll_year = y.roll_year - 1)
SELECT y.*, {clip('y.assess_yoy - p.assess_yoy', -5, 5)} AS assess_accel
FROM changes AS y LEFT JOIN changes AS p ON p.bbl = y.bbl AND p.roll_year = y.roll_year - 1"""
