"""DuckDB reference SQL for the output of each streaming job after all data has been processed."""

from lotlens.features.sql import SALE_AGGREGATES
from lotlens.ingest.sql import ROLL_INGEST
from lotlens.panel.sql import PANEL_MERGE
from lotlens.serving.sql import LOT_LOOKUP, PEER_COMPARISON, PEER_GROUP_STATS

ROLL_INGEST_STREAM = ROLL_INGEST

PANEL_UPSERT_STREAM = PANEL_MERGE

LOT_LOOKUP_STREAM = LOT_LOOKUP

SALE_AGGREGATES_STREAM = (
    f"SELECT * EXCLUDE (median_sale_price) FROM ({SALE_AGGREGATES})"
)

SALES_BY_MONTH_STREAM = """
SELECT borough, date_trunc('month', sale_date)::DATE AS sale_month, count(*) AS n_sales,
       sum(sale_price) AS total_price, max(sale_price) AS max_price,
       count(*) FILTER (WHERE sale_year > year(sale_date)) AS n_late
FROM property_sales WHERE sale_date IS NOT NULL GROUP BY ALL"""

NEW_RECORD_PEER_STREAM = f"""
SELECT record_id, {PEER_COMPARISON}
FROM (SELECT *, finacttot / gross_sqft AS v FROM assessments
      WHERE fiscal_year = 'FY2026' AND gross_sqft > 0 AND finacttot > 0)
LEFT JOIN ({PEER_GROUP_STATS}) USING (boro, bldg_class)"""
