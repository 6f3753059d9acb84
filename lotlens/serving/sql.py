"""DuckDB reference SQL for the dashboard queries."""

from lotlens.sql_fragments import YEARS, render_each, exact_median, strip

_LOTS_WITH_BOROUGH_NAME = """(
    SELECT l.*, coalesce(boro_name, 'Unknown') AS boro_name FROM labeled_lots AS l LEFT JOIN boroughs USING (boro))"""
_VALUED_LOTS = """(
    SELECT *, finacttot / gross_sqft AS v FROM labeled_lots
    WHERE finacttot > 0 AND gross_sqft > 0 AND bldg_class IS NOT NULL)"""
_LABEL_COUNT_TEMPLATE = "count(*) FILTER (WHERE target_2026 = '{0}')"
_LABELS_BY_SHORT_NAME = {
    "over": "overvalued",
    "fair": "fairly_valued",
    "under": "undervalued",
}


def _label_percentages_sql(prefix: str) -> str:
    return ", ".join(
        f"floor(1000 * {_LABEL_COUNT_TEMPLATE.format(label)} / count(*) + 0.5) / 10 AS {prefix}_{short_name}"
        for short_name, label in _LABELS_BY_SHORT_NAME.items()
    )


BOROUGH_LABEL_SUMMARY = f"""
SELECT * FROM
    (SELECT boro, boro_name, count(*) AS n_total, {render_each(_LABEL_COUNT_TEMPLATE + ' AS n_{0}', (*_LABELS_BY_SHORT_NAME.values(), 'unknown'))},
            {_label_percentages_sql('pct')}
     FROM {_LOTS_WITH_BOROUGH_NAME} GROUP BY boro, boro_name),
    (SELECT {_label_percentages_sql('city_pct')} FROM labeled_lots)"""

TOP_BUILDING_CLASSES = f"""
SELECT bldg_class, row_number() OVER (ORDER BY count(*) DESC, bldg_class)::INTEGER AS class_rank, count(*) AS n_total,
       {render_each(_LABEL_COUNT_TEMPLATE + ' AS n_{0}', ('undervalued', 'fairly_valued', 'overvalued', 'unknown'))}
FROM labeled_lots WHERE bldg_class IS NOT NULL GROUP BY bldg_class QUALIFY class_rank <= 15"""

VALUE_HISTOGRAM = f"""
SELECT boro, boro_name, k::INTEGER AS bin_no, k * 500 / 60 AS lower_edge, (k + 1) * 500 / 60 AS upper_edge,
       (2 * k + 1) * 500 / 120 AS centre, count(*) FILTER (WHERE inside) AS n_lots,
       count(*) FILTER (WHERE inside) / count(*) AS density
FROM (SELECT *, if(finacttot > 0 AND gross_sqft > 0,
                   finacttot * 60 >= k * 500 * gross_sqft AND (k = 59 OR finacttot * 60 < (k + 1) * 500 * gross_sqft),
                   k = 0) AS inside
      FROM {_LOTS_WITH_BOROUGH_NAME}, range(60) AS bins(k))
GROUP BY boro, boro_name, k"""

BOROUGH_SUMMARY_EXPORT = f"""
SELECT 'boro_class' AS section, boro_name AS group_name, target_2026 AS item, count(*)::DOUBLE AS amount
FROM {_LOTS_WITH_BOROUGH_NAME} GROUP BY ALL
UNION ALL
SELECT 'bldg_class', bldg_class, target_2026, count(*)
FROM labeled_lots SEMI JOIN ({TOP_BUILDING_CLASSES}) USING (bldg_class) GROUP BY ALL
UNION ALL
SELECT 'hist_data', boro_name, bin_no::VARCHAR, sum(n_lots) FROM ({VALUE_HISTOGRAM}) GROUP BY ALL
UNION ALL
SELECT 'summary', * FROM (
    SELECT boro_name, count(*) AS Total, {_LABEL_COUNT_TEMPLATE.format('overvalued')} AS Overvalued,
           {_LABEL_COUNT_TEMPLATE.format('fairly_valued')} AS Fairly_Valued, {_LABEL_COUNT_TEMPLATE.format('undervalued')} AS Undervalued,
           {_label_percentages_sql('pct')}
    FROM {_LOTS_WITH_BOROUGH_NAME} GROUP BY boro_name) UNPIVOT (amount FOR item IN (COLUMNS(* EXCLUDE (boro_name))))
UNION ALL
SELECT 'totals', 'all', * FROM (
    SELECT {render_each(_LABEL_COUNT_TEMPLATE + ' AS {0}', _LABELS_BY_SHORT_NAME.values())}, count(*) AS total FROM labeled_lots)
    UNPIVOT (amount FOR item IN (COLUMNS(*)))"""

PEER_GROUP_STATS = f"""
SELECT boro, bldg_class, count(*) AS peer_size, quantile_cont(v, 0.25) AS peer_p25, {exact_median('v')} AS peer_median,
       quantile_cont(v, 0.75) AS peer_p75
FROM {_VALUED_LOTS} GROUP BY boro, bldg_class"""

PEER_COMPARISON = """
bbl, v AS value_per_sqft, peer_size, peer_median, (v / peer_median - 1) * 100 AS pct_vs_median,
CASE WHEN peer_size IS NULL THEN 'no_peers' WHEN v > peer_median * 1.15::DOUBLE THEN 'above'
     WHEN v < peer_median * 0.85::DOUBLE THEN 'below' ELSE 'within' END AS standing"""

LOT_VS_PEERS = f"""
SELECT row_id, {PEER_COMPARISON} FROM {_VALUED_LOTS} JOIN ({PEER_GROUP_STATS}) USING (boro, bldg_class)"""

PEER_VALUE_HISTOGRAM = f"""
SELECT boro, bldg_class, bin_no, peer_median * bin_no / 10 AS lower_edge,
       peer_median * (bin_no + 1) / 10 AS upper_edge, count(*) AS n_lots, count(*) / peer_size AS share
FROM (SELECT *, least(floor(v / peer_median * 10), 39)::INTEGER AS bin_no
      FROM {_VALUED_LOTS} JOIN ({PEER_GROUP_STATS}) USING (boro, bldg_class))
GROUP BY boro, bldg_class, bin_no, peer_median, peer_size"""

ASSESSMENT_HISTORY = f"""
SELECT row_id, bbl, y::INTEGER AS roll_year, [{render_each('finacttot_fy{0}', YEARS)}, finacttot][y - 2019] AS assessed_value
FROM labeled_lots, range(2020, 2027) AS years(y) WHERE assessed_value <> 0"""

STATUS_HISTORY = render_each(
    """SELECT row_id, bbl, {0} AS label_year,
              CASE WHEN overvalued_{0} = 1 THEN 'overvalued' WHEN undervalued_{0} = 1 THEN 'undervalued'
                   ELSE 'fairly_valued' END AS shown_status,
              1 IN (overvalued_{0}, undervalued_{0}, fairly_valued_{0}) AS was_labelled
       FROM labeled_lots""",
    YEARS,
    " UNION ALL ",
)

LOT_LOOKUP = f"""
SELECT request_id, row_id IS NOT NULL AS found, row_id, boro_name, bldg_class, {strip('zip_code')} AS zip_code,
       gross_sqft, yrbuilt, finacttot, target_2026
FROM lot_lookups LEFT JOIN {_LOTS_WITH_BOROUGH_NAME} ON {strip('bbl')} = {strip('bbl_text')}
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY row_id DESC) = 1"""

LOT_PROFILES = f"""
WITH newest AS (
    SELECT * FROM {_LOTS_WITH_BOROUGH_NAME} QUALIFY row_number() OVER (PARTITION BY {strip('bbl')} ORDER BY row_id DESC) = 1),
points AS (
    SELECT row_id, list(roll_year ORDER BY roll_year) AS years, list(assessed_value ORDER BY roll_year) AS amounts
    FROM ({ASSESSMENT_HISTORY}) GROUP BY row_id),
shown AS (SELECT row_id, list(shown_status ORDER BY label_year) AS statuses FROM ({STATUS_HISTORY}) GROUP BY row_id),
compared AS (
    SELECT row_id, peer_p25, peer_p75, {PEER_COMPARISON}
    FROM {_VALUED_LOTS} JOIN ({PEER_GROUP_STATS}) USING (boro, bldg_class))
SELECT {strip('newest.bbl')} AS bbl, row_id, boro_name, bldg_class, {strip('zip_code')} AS zip_code, gross_sqft,
       yrbuilt, units, num_bldgs, bld_story, target_2026, coalesce(years, []) AS history_years,
       coalesce(amounts, []) AS history_values, statuses, peer_size, peer_p25, peer_median, peer_p75, value_per_sqft,
       pct_vs_median, standing
FROM newest LEFT JOIN points USING (row_id) JOIN shown USING (row_id) LEFT JOIN compared USING (row_id)"""
