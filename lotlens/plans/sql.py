"""DuckDB reference SQL for the full rebuild. Each stage is a CTE named after the table the next stage reads."""

from lotlens.features.sql import FEATURE_TABLE
from lotlens.ingest.sql import RECORDS_WITH_LINEAGE, SALES_INGEST
from lotlens.labeling.sql import PEER_LABELING
from lotlens.panel.sql import PANEL_MERGE

FULL_REBUILD = f"""
WITH assessments AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY file_kind, source_file, line_no) AS record_id, * FROM {RECORDS_WITH_LINEAGE}),
lot_panel AS MATERIALIZED (SELECT record_id AS row_id, * FROM ({PANEL_MERGE})),
labeled_lots AS MATERIALIZED (SELECT * FROM lot_panel JOIN ({PEER_LABELING}) USING (row_id, bbl)),
property_sales AS MATERIALIZED ({SALES_INGEST})
SELECT source_file, line_no, f.bbl, target_2026, features FROM lot_panel JOIN ({FEATURE_TABLE}) AS f USING (row_id)"""
