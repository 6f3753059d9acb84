"""DuckDB reference SQL for feature scaling, the only modelling query with a closed-form result."""

from lotlens.features.sql import ALL_FEATURE_VALUES

FEATURE_SCALING = f"""
SELECT row_id, list(z ORDER BY feature) AS features
FROM (SELECT *, if(min(x) OVER same = max(x) OVER same, 0, (x - avg(x) OVER same) / stddev_pop(x) OVER same) AS z
      FROM {ALL_FEATURE_VALUES} WINDOW same AS (PARTITION BY feature))
GROUP BY row_id"""
