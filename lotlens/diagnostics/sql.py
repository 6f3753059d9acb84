"""DuckDB SQL equivalents of the diagnostic queries."""

from lotlens.features.sql import LOT_FEATURE_VALUES, SALE_FEATURES
from lotlens.sql_fragments import KNOWN_LOTS, render_each, exact_median

COLLINEAR_PAIRS = f"""
WITH varying AS MATERIALIZED (
    SELECT * FROM {LOT_FEATURE_VALUES}
    QUALIFY min(x) OVER (PARTITION BY feature) < max(x) OVER (PARTITION BY feature))
SELECT a.feature AS feature_a, b.feature AS feature_b, abs(corr(a.x, b.x)) AS abs_correlation
FROM varying AS a JOIN varying AS b ON a.row_id = b.row_id AND a.feature < b.feature
GROUP BY a.feature, b.feature HAVING abs_correlation > 0.97"""

_STATS_TEMPLATE = f"avg({{0}}) AS {{0}}_mean, {exact_median('{0}')} AS {{0}}_median, stddev_samp({{0}}) AS {{0}}_std"

LABEL_SANITY = f"""
WITH profiles AS (
    SELECT target_2026, count(*) AS n_lots, {render_each(_STATS_TEMPLATE, ('psf', 'ratio'))}
    FROM (SELECT target_2026, finacttot / greatest(gross_sqft, 1) AS psf, finmkttot / greatest(finacttot, 1) AS ratio
          FROM {KNOWN_LOTS} WHERE finacttot IS NOT NULL AND finmkttot IS NOT NULL)
    GROUP BY target_2026)
SELECT *, (SELECT psf_mean FROM profiles WHERE target_2026 = 'overvalued')
        > (SELECT psf_mean FROM profiles WHERE target_2026 = 'undervalued') AS direction_ok
FROM profiles"""

SALES_MATCH_RATE = f"""
SELECT boro, count(*) AS n_lots, sum(has_recent_sale)::BIGINT AS n_matched, 100 * n_matched / n_lots AS match_pct,
       match_pct < 30 AS low_coverage, (SELECT 100 * avg(has_recent_sale) FROM ({SALE_FEATURES})) AS overall_match_pct
FROM labeled_lots JOIN ({SALE_FEATURES}) USING (row_id) GROUP BY boro"""
