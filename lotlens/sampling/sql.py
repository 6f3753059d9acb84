"""DuckDB reference SQL for class weights, the only sampling query that involves no randomness."""

from lotlens.sql_fragments import KNOWN_LOTS

CLASS_WEIGHTS = f"""
WITH counts AS (SELECT target_2026, count(*) AS n_lots FROM {KNOWN_LOTS} GROUP BY target_2026)
SELECT *, (SELECT avg(n_lots) FROM counts) / n_lots AS weight,
       n_lots = (SELECT max(n_lots) FROM counts) AS is_majority,
       (SELECT max(n_lots) / sum(n_lots) FROM counts) AS baseline
FROM counts"""
