"""DuckDB reference SQL for the labelling queries."""

from lotlens.sql_fragments import YEARS, render_each, exact_median, sorted_values

_LEVELS = (
    "boro, bldg_class, fintaxclass, decade, size_bin, market_bin",
    "boro, bldg_class, fintaxclass, decade, market_bin",
    "boro, bldg_class, fintaxclass, market_bin",
    "boro, bldg_class, fintaxclass",
    "boro, bldg_class",
)
_ROLL_LEVELS = (
    "boro, bldg_class, fintaxclass, decade, size_bin",
    "boro, bldg_class, fintaxclass, decade",
    "boro, bldg_class, fintaxclass",
    "boro, bldg_class",
)
_LABELS = ("overvalued", "undervalued", "fairly_valued")
_SIZE_NAME = "['xs', 'sm', 'md', 'lg', 'xl'][sizes.band]"
_DECADE = "CAST(floor(coalesce(yrbuilt, 0) / 10) * 10 AS BIGINT)"


def _band_numbers(column: str, n_bands: int) -> str:
    """Build a subquery that assigns each row of ``lots`` a 1-based quantile bin, partitioned by ``part``."""
    return f"""(
        WITH filled AS (
            SELECT row_id, part, coalesce({column}, m) AS x
            FROM lots JOIN (SELECT part, {exact_median(column)} AS m FROM lots GROUP BY part) USING (part)),
        ordered AS (SELECT part, {sorted_values('x')} AS xs, count(*) AS n FROM filled GROUP BY part),
        around AS (
            SELECT part, xs[(n - 1) * k // {n_bands} + 1] AS a, xs[(n - 1) * k // {n_bands} + 2] AS b,
                   (n - 1) * k % {n_bands} AS rest
            FROM ordered, range({n_bands + 1}) AS steps(k)),
        edges AS (SELECT DISTINCT part, if(rest = 0, a, a + (b - a) * rest / {n_bands}) AS edge FROM around)
        SELECT row_id, greatest(count(*) FILTER (WHERE edge < x), 1) AS band
        FROM filled JOIN edges USING (part) GROUP BY row_id)"""


def _binned_panel(n_market_bands: int = 20) -> str:
    return f"""(
        WITH lots AS (SELECT *, 0 AS part FROM lot_panel WHERE gross_sqft > 0)
        SELECT lots.*, {_DECADE} AS decade, {_SIZE_NAME} AS size_bin, 'q' || markets.band AS market_bin
        FROM lots
        JOIN {_band_numbers('residential_area_gross', 5)} AS sizes USING (row_id)
        JOIN {_band_numbers('finmkttot_fy2025', n_market_bands)} AS markets USING (row_id))"""


def _labelled(
    source: str,
    levels=_LEVELS,
    min_size: int = 10,
    upper: float = 1.15,
    lower: float = 0.85,
) -> str:
    """Build a subquery that labels each ``amount`` in ``source`` per ``run``, falling back through the peer levels."""
    ctes = []
    for level, keys in enumerate(levels):
        ctes.append(
            f"""
            taken_{level} AS MATERIALIZED (
                SELECT run, row_id, {level} AS peer_level, peer_count, peer_median, first_row
                FROM waiting_{level} JOIN (
                    SELECT run, {keys}, count(*) AS peer_count, {exact_median('ratio')} AS peer_median,
                           min(row_id) AS first_row
                    FROM waiting_{level} GROUP BY run, {keys} HAVING count(*) >= {min_size}
                ) USING (run, {keys})),
            waiting_{level + 1} AS MATERIALIZED (
                SELECT * FROM waiting_{level} ANTI JOIN taken_{level} USING (run, row_id))"""
        )
    return f"""(
        WITH rated AS MATERIALIZED (SELECT *, if(amount > 0, amount / gross_sqft, NULL) AS ratio FROM {source}),
        waiting_0 AS (SELECT * FROM rated WHERE ratio IS NOT NULL),
        {', '.join(ctes)}
        SELECT *, CASE WHEN peer_level IS NULL THEN 'unknown'
                       WHEN ratio > peer_median * {upper}::DOUBLE THEN 'overvalued'
                       WHEN ratio < peer_median * {lower}::DOUBLE THEN 'undervalued'
                       ELSE 'fairly_valued' END AS label
        FROM rated
        LEFT JOIN ({render_each('SELECT * FROM taken_{0}', range(len(levels)), ' UNION ALL ')}) USING (run, row_id))"""


def _current_year_lots(n_market_bands: int = 20) -> str:
    return f"(SELECT *, 2026 AS run, finacttot AS amount FROM {_binned_panel(n_market_bands)})"


_ALL_YEARS = _labelled(f"""(
    SELECT *, [{render_each('finacttot_fy{0}', YEARS)}, finacttot][run - 2019] AS amount
    FROM {_binned_panel()}, range(2020, 2027) AS runs(run))""")

_STORED_LABELS = "({} UNION ALL SELECT row_id, 2026, target_2026 FROM labeled_lots)".format(
    render_each(
        """SELECT row_id, {0} AS label_year,
                  CASE WHEN overvalued_{0} = 1 THEN 'overvalued' WHEN undervalued_{0} = 1 THEN 'undervalued'
                       WHEN fairly_valued_{0} = 1 THEN 'fairly_valued' ELSE 'unknown' END AS label
           FROM labeled_lots""",
        YEARS,
        " UNION ALL ",
    )
)

_FLAGS = ", ".join(
    f"max(run = {year} AND label = '{label}')::INTEGER AS {label}_{year}"
    for year in YEARS
    for label in _LABELS
)

PEER_BINS = f"SELECT row_id, decade, size_bin, market_bin FROM {_binned_panel()}"

PEER_BIN_DISTRIBUTION = f"""
WITH binned AS {_binned_panel()}
SELECT dimension, bin_name, count(*) AS n_lots, count(*) - count(x) AS n_filled,
       min(x) AS min_value, max(x) AS max_value
FROM (SELECT 'decade' AS dimension, decade::VARCHAR AS bin_name, yrbuilt AS x FROM binned
      UNION ALL SELECT 'size_bin', size_bin, residential_area_gross FROM binned
      UNION ALL SELECT 'market_bin', market_bin, finmkttot_fy2025 FROM binned)
GROUP BY dimension, bin_name"""

PEER_LABELING = f"""
SELECT row_id, bbl, {_FLAGS}, max(label) FILTER (WHERE run = 2026) AS target_2026
FROM {_ALL_YEARS} GROUP BY row_id, bbl"""

PEER_LABEL_DETAIL = f"""
SELECT row_id, ratio AS value_per_sqft, peer_level, peer_count, peer_median, label FROM {_labelled(_current_year_lots())}"""

PEER_LEVEL_AUDIT = f"""
SELECT y::INTEGER AS label_year, step::INTEGER AS peer_level,
       count(DISTINCT first_row) FILTER (WHERE l.peer_level = step) AS n_groups,
       count(*) FILTER (WHERE l.peer_level = step) AS n_resolved,
       {render_each("count(*) FILTER (WHERE l.peer_level = step AND label = '{0}') AS n_{0}", _LABELS)},
       count(ratio) FILTER (WHERE coalesce(l.peer_level, 5) > step) AS n_remaining
FROM (SELECT * FROM range(2020, 2027) AS years(y), range(5) AS steps(step))
LEFT JOIN {_ALL_YEARS} AS l ON run = y
GROUP BY y, step"""

_BINNED_ROLLS = f"""(
    WITH lots AS (SELECT *, record_id AS row_id, fiscal_year AS part FROM assessments WHERE gross_sqft > 0)
    SELECT lots.*, part AS run, finacttot AS amount, {_DECADE} AS decade, {_SIZE_NAME} AS size_bin
    FROM lots JOIN {_band_numbers('residential_area_gross', 5)} AS sizes USING (row_id))"""

YEARLY_ROLL_LABELS = f"""
SELECT record_id, bbl, fiscal_year, label, peer_count FROM {_labelled(_BINNED_ROLLS, _ROLL_LEVELS)}"""

PEER_SETTING_SWEEP = f"WITH current AS MATERIALIZED {_current_year_lots()} " + " UNION ALL ".join(
    f"""SELECT {pct} AS threshold_pct, {size} AS min_group_size,
               {render_each("count(*) FILTER (WHERE label = '{0}') AS n_{0}", (*_LABELS, 'unknown'))}
        FROM {_labelled('current', _LEVELS, size, upper, lower)}"""
    for pct, upper, lower in ((10, 1.1, 0.9), (15, 1.15, 0.85), (20, 1.2, 0.8))
    for size in (5, 10, 30)
)

MARKET_BIN_COMPARISON = f"""
SELECT a.label AS label_5, b.label AS label_20, count(*) AS n_lots, count(*) / sum(count(*)) OVER () AS share
FROM {_labelled(_current_year_lots(5))} AS a JOIN {_labelled(_current_year_lots(20))} AS b USING (row_id)
GROUP BY a.label, b.label"""

LABEL_DISTRIBUTION = f"""
SELECT *, n_lots / sum(n_lots) OVER (PARTITION BY label_year) AS share,
       if(label = 'unknown', NULL,
          n_lots / sum(n_lots) FILTER (WHERE label <> 'unknown') OVER (PARTITION BY label_year)) AS known_share
FROM (SELECT label_year, label, count(*) AS n_lots FROM {_STORED_LABELS} GROUP BY ALL)"""

STATUS_TRANSITIONS = f"""
SELECT *, n_lots / sum(n_lots) OVER (PARTITION BY label_year, from_label) AS share
FROM (SELECT b.label_year, a.label AS from_label, b.label AS to_label, count(*) AS n_lots
      FROM {_STORED_LABELS} AS a
      JOIN {_STORED_LABELS} AS b ON a.row_id = b.row_id AND a.label_year + 1 = b.label_year
      GROUP BY ALL)"""
