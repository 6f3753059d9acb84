"""DuckDB SQL defining the expected results of the feature queries."""

from lotlens.sql_fragments import (
    KNOWN_LOTS,
    SERIES,
    YEARS,
    clip,
    render_each,
    exact_median,
    strip,
)

_HISTORY_COLUMNS = [f"{series}_fy{year}" for series in SERIES for year in YEARS]
_FILLED_LOTS = f"(SELECT * REPLACE ({render_each('coalesce({0}, 0) AS {0}', _HISTORY_COLUMNS)}) FROM {KNOWN_LOTS})"
_AGE = clip("2026 - yrbuilt", 0, 200)
_NO_LOWER_BOUND = "'-inf'::DOUBLE"


def _log1p(value: str) -> str:
    return f"if({value} > -1, ln(1 + {value}), NULL)"


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"{numerator} / if({denominator} < 1, 1, {denominator})"


def _growth(series: str, year: int, base_year: int, cap: int) -> str:
    return clip(
        f"({series}_fy{year} - {series}_fy{base_year}) / greatest({series}_fy{base_year}, 1)",
        -1,
        cap,
    )


STRUCTURE_FEATURES = f"""
SELECT row_id, {_log1p('coalesce(gross_sqft, 0)')} AS log_gross_sqft, {_log1p('coalesce(land_area, 0)')} AS log_land_area,
       num_bldgs, units, coop_apts, bld_story, lot_frt * lot_dep AS lot_area,
       {clip(_safe_divide('gross_sqft', 'units'), _NO_LOWER_BOUND, 50000)} AS sqft_per_unit,
       {clip(_safe_divide('gross_sqft', 'land_area'), _NO_LOWER_BOUND, 50)} AS coverage_ratio,
       {_AGE} AS building_age,
       if(yrbuilt <= 2030, len([e FOR e IN [0, 1900, 1940, 1960, 1980, 2000, 2010] IF e < yrbuilt]), 0)::INTEGER
           AS building_era
FROM {KNOWN_LOTS}"""

SNAPSHOT_FEATURES = f"""
SELECT row_id, {_log1p('p')} AS log_assess_per_sqft, r AS mkt_to_assess, ln(1 + r) AS log_mkt_to_assess,
       {clip(f'p * {_AGE}', _NO_LOWER_BOUND, 1000000)} AS age_x_assess_per_sqft
FROM (SELECT *, coalesce(finacttot_fy2025, 0) / greatest(gross_sqft, 1) AS p,
             {clip(_safe_divide('coalesce(finmkttot_fy2025, 0)', 'finacttot_fy2025'), 0, 20)} AS r
      FROM {KNOWN_LOTS})"""


def _group_stats(column: str) -> str:
    return f"""(
        SELECT {column}, avg(finacttot_fy2025) AS mean, {exact_median('finacttot_fy2025')} AS median,
               coalesce(stddev_samp(finacttot_fy2025), 0) AS std
        FROM {KNOWN_LOTS} GROUP BY {column})"""


def _ratio_to_median(median: str) -> str:
    return clip(_safe_divide("coalesce(finacttot_fy2025, 0)", median), 0, 10)


_GROUP_JOINS = f"""
LEFT JOIN {_group_stats('zip_code')} AS z USING (zip_code)
LEFT JOIN {_group_stats('bldg_class')} AS c USING (bldg_class)"""

GROUP_VALUE_FEATURES = f"""
SELECT row_id, z.mean AS zip_mean_assess, z.median AS zip_median_assess, z.std AS zip_assess_std,
       {_ratio_to_median('z.median')} AS assess_vs_zip_median, c.mean AS bldg_class_mean_assess,
       c.median AS bldg_class_median_assess, {_ratio_to_median('c.median')} AS assess_vs_bldg_class_median
FROM {KNOWN_LOTS} {_GROUP_JOINS}"""

YEARLY_LEVEL_FEATURES = f"""
SELECT row_id, {render_each(_log1p('{0}') + ' AS log_{0}', _HISTORY_COLUMNS)},
       {render_each('finacttot_fy{0} / greatest(gross_sqft, 1) AS assess_per_sqft_fy{0}', YEARS)},
       {render_each(clip('finactland_fy{0} / greatest(finacttot_fy{0}, 1)', 0, 1) + ' AS land_ratio_fy{0}', YEARS)}
FROM {_FILLED_LOTS}"""

_YOY_CHANGES = ", ".join(
    f"{_growth(series, year, year - 1, 5)} AS {name}_yoy_fy{year}"
    for name, series in zip(("assess", "land", "mkt"), SERIES)
    for year in YEARS[1:]
)
_ACCELERATIONS = ", ".join(
    f"{clip(f'assess_yoy_fy{year} - assess_yoy_fy{year - 1}', -5, 5)} AS assess_accel_fy{year}"
    for year in YEARS[2:]
)

YOY_FEATURES = f"""
SELECT *, {render_each(clip('mkt_yoy_fy{0} - assess_yoy_fy{0}', -5, 5) + ' AS mkt_assess_gap_yoy_fy{0}', YEARS[1:])},
       {_ACCELERATIONS},
       list_stddev_samp([{render_each('assess_yoy_fy{0}', YEARS[1:])}]) AS assess_volatility,
       (assess_yoy_fy2025 BETWEEN 0.04::DOUBLE AND 0.07::DOUBLE)::INTEGER AS assess_at_cap
FROM (SELECT row_id, {_YOY_CHANGES} FROM {_FILLED_LOTS})"""

_CUMULATIVE = ", ".join(
    f"{_growth(series, year, 2020, 10)} AS {name}_fy{year}"
    for name, series in (
        ("cumul_growth", "finacttot"),
        ("cumul_mkt_growth", "finmkttot"),
    )
    for year in YEARS[1:]
)

TREND_FEATURES = f"""
SELECT *, cumul_growth_fy2025 AS assess_trend, cumul_mkt_growth_fy2025 AS mkt_trend,
       {clip('cumul_mkt_growth_fy2025 - cumul_growth_fy2025', -10, 10)} AS mkt_vs_assess_trend_spread
FROM (SELECT row_id, {_CUMULATIVE} FROM {_FILLED_LOTS})"""


def _projection(series: str) -> str:
    mean = f"({render_each(series + '_fy{0}', YEARS, ' + ')}) / 6"
    slope = (
        f"({render_each('({0} - 2022.5) * ' + series + '_fy{0}', YEARS, ' + ')}) / 17.5"
    )
    projected = f"greatest({mean} + {slope} * 3.5, 0)"
    latest = f"{series}_fy2025"
    return f"""{projected} AS proj_{series}_fy2026,
               if({latest} > 0, {clip(f'{projected} / {latest}', 0, 5)}, 1) AS proj_ratio_{series}_fy2026,
               {clip(f'{projected} - {latest}', -10000000, 10000000)} AS proj_resid_{series}_fy2026"""


PROJECTION_FEATURES = (
    f"SELECT row_id, {', '.join(map(_projection, SERIES))} FROM {_FILLED_LOTS}"
)

STATUS_FEATURES = f"""
SELECT *, CASE WHEN consistent_overvalued >= greatest(consistent_undervalued, consistent_fair) THEN 0
               WHEN consistent_undervalued >= consistent_fair THEN 1 ELSE 2 END AS dominant_class
FROM (SELECT row_id, {render_each('overvalued_{0}, undervalued_{0}, fairly_valued_{0}', YEARS)},
             {render_each('overvalued_{0}', YEARS, ' + ')} AS consistent_overvalued,
             {render_each('undervalued_{0}', YEARS, ' + ')} AS consistent_undervalued,
             {render_each('fairly_valued_{0}', YEARS, ' + ')} AS consistent_fair
      FROM {KNOWN_LOTS})"""

_CATEGORICAL_COLUMNS = ("boro", "bldg_class", "zip_code", "zoning")
_CODE_JOINS = render_each(
    f"""LEFT JOIN (SELECT v, (row_number() OVER (ORDER BY v) - 1)::INTEGER AS {{0}}_code
                   FROM (SELECT DISTINCT coalesce({{0}}::VARCHAR, 'Unknown') AS v FROM {KNOWN_LOTS})) AS codes_{{0}}
        ON codes_{{0}}.v = coalesce(l.{{0}}::VARCHAR, 'Unknown')""",
    _CATEGORICAL_COLUMNS,
    " ",
)

CATEGORY_CODES = f"SELECT row_id, {render_each('{0}_code', _CATEGORICAL_COLUMNS)} FROM {KNOWN_LOTS} AS l {_CODE_JOINS}"

SAVED_ENCODERS_APPLY = f"""
SELECT row_id, {render_each('{0}_code', _CATEGORICAL_COLUMNS)},
       {_ratio_to_median('z.median')} AS assess_vs_zip_median, {_ratio_to_median('c.median')} AS assess_vs_bldg_class_median
FROM lot_panel AS l {_CODE_JOINS} {_GROUP_JOINS}
WHERE gross_sqft > 0"""

SALE_AGGREGATES = f"""
SELECT {strip('bbl')} AS bbl, count(*) AS n_sales,
       last(sale_price ORDER BY sale_year, sale_date NULLS FIRST, sale_price) AS last_sale_price,
       max(sale_year) AS last_sale_year, max(sale_price) AS max_sale_price,
       {exact_median('sale_price')} AS median_sale_price,
       if(count(DISTINCT sale_year) = 1, 0, regr_slope(sale_price, sale_year)) AS sale_price_trend
FROM property_sales WHERE sale_price >= 50000 AND sale_year <= 2025 GROUP BY 1"""

SALE_FEATURES = f"""
SELECT row_id, (n_sales IS NOT NULL)::INTEGER AS has_recent_sale, coalesce(n_sales, 0) AS n_sales,
       price AS last_sale_price, ln(1 + price) AS log_last_sale_price, coalesce(last_sale_year, 0) AS last_sale_year,
       if(last_sale_year > 0, 2026 - last_sale_year, 26) AS years_since_sale,
       {render_each('coalesce({0}, 0) AS {0}', ('max_sale_price', 'median_sale_price', 'sale_price_trend'))},
       least(price / greatest(gross_sqft, 1), 50000) AS sale_price_per_sqft,
       ratio AS sale_to_assess_ratio, ln(1 + ratio) AS log_sale_to_assess
FROM (SELECT row_id, gross_sqft, s.*, coalesce(last_sale_price, 0) AS price,
             {clip('price / greatest(coalesce(finacttot_fy2025, 1), 1)', 0, 50)} AS ratio
      FROM {KNOWN_LOTS} AS l LEFT JOIN ({SALE_AGGREGATES}) AS s ON s.bbl = {strip('l.bbl')})"""

_LOT_GROUPS = (
    CATEGORY_CODES,
    STRUCTURE_FEATURES,
    SNAPSHOT_FEATURES,
    GROUP_VALUE_FEATURES,
    PROJECTION_FEATURES,
    STATUS_FEATURES,
    YEARLY_LEVEL_FEATURES,
    YOY_FEATURES,
    TREND_FEATURES,
)


def _unpivot_features(queries) -> str:
    unpivoted = (
        f"""SELECT row_id, feature, coalesce(x, 0) AS x
            FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::DOUBLE FROM ({query}))
            UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (row_id))))"""
        for query in queries
    )
    return f"({' UNION ALL '.join(unpivoted)})"


LOT_FEATURE_VALUES = _unpivot_features(_LOT_GROUPS)
ALL_FEATURE_VALUES = _unpivot_features((*_LOT_GROUPS, SALE_FEATURES))

FEATURE_TABLE = f"""
SELECT row_id, bbl, target_2026, list(x ORDER BY feature) AS features
FROM {KNOWN_LOTS} JOIN {ALL_FEATURE_VALUES} USING (row_id) GROUP BY row_id, bbl, target_2026"""

PROJECTION_BACKTEST = f"""
SELECT bldg_class, count(*) AS n_lots, {exact_median('a')} AS projected_median_error, {exact_median('b')} AS naive_median_error,
       avg(a) AS projected_mean_error, avg(b) AS naive_mean_error
FROM (SELECT bldg_class, abs(proj_finacttot_fy2026 - finacttot) / finacttot AS a,
             abs(coalesce(finacttot_fy2025, 0) - finacttot) / finacttot AS b
      FROM labeled_lots JOIN ({PROJECTION_FEATURES}) USING (row_id)
      WHERE finacttot > 0 AND bldg_class IS NOT NULL)
GROUP BY bldg_class"""
