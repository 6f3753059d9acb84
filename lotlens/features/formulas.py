"""Model feature definitions, organized by feature group.

Each group maps feature names to SQL expressions. To avoid target leakage, no formula reads target-year values,
since the label is computed from those.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise
from math import lcm

from lotlens.features.history import History
from lotlens.functions.expressions import case_when, double
from lotlens.functions.numeric import (
    clip,
    clip_nullable,
    difference,
    ratio_nulls_as_zero,
    growth,
    or_zero,
    per,
)
from lotlens.panel.history import MAX_GROWTH_CHANGE, MAX_YEARLY_GROWTH
from lotlens.schema import (
    ASSESSED,
    FAIR,
    FLAG_LABELS,
    LAND,
    MARKET,
    OVER,
    UNDER,
    VALUE_SERIES,
    flag_column_name,
    history_column_name,
)

Formulas = dict[str, str]

# The last construction year of each building era.
ERA_ENDS = (1900, 1940, 1960, 1980, 2000, 2010, 2030)
# Yearly growth in this range suggests that the assessment is limited by the legal cap.
CAPPED_GROWTH = (0.04, 0.07)
# Default years_since_sale for lots with no sales.
YEARS_IF_NEVER_SOLD = 26

# Clipping bounds that keep data errors from dominating a feature.
MAX_AGE = 200
MAX_SQFT_PER_UNIT = 50_000
MAX_COVERAGE = 50
MAX_MARKET_RATIO = 20
MAX_AGE_INTERACTION = 1_000_000
MAX_GROUP_RATIO = 10
MAX_TOTAL_GROWTH = 10
MAX_PROJECTION_RATIO = 5
MAX_PROJECTION_GAP = 10_000_000
MAX_PRICE_PER_SQFT = 50_000
MAX_SALE_RATIO = 50


def _age(history: History) -> str:
    return clip_nullable(f"({history.target_year} - yrbuilt)", 0, MAX_AGE)


def structure(history: History = History()) -> Formulas:
    """Build the size, density and age features."""
    eras = [
        ("yrbuilt <= 0", 0),
        *((f"yrbuilt <= {end}", era) for era, end in enumerate(ERA_ENDS, 1)),
    ]
    return {
        "log_gross_sqft": f"log1p({or_zero('gross_sqft')})",
        "log_land_area": f"log1p({or_zero('land_area')})",
        **{name: name for name in ("num_bldgs", "units", "coop_apts", "bld_story")},
        "lot_area": "lot_frt * lot_dep",
        "sqft_per_unit": clip_nullable(
            per("gross_sqft", "units"), high=MAX_SQFT_PER_UNIT
        ),
        "coverage_ratio": clip_nullable(
            per("gross_sqft", "land_area"), high=MAX_COVERAGE
        ),
        "building_age": _age(history),
        "building_era": case_when(eras, 0),
    }


def snapshot(history: History = History()) -> Formulas:
    """Build features relating last year's assessment to floor area, market value and age."""
    assess_per_sqft = ratio_nulls_as_zero(history.last(ASSESSED), "gross_sqft")
    market_ratio = clip_nullable(
        per(or_zero(history.last(MARKET)), history.last(ASSESSED)), 0, MAX_MARKET_RATIO
    )
    return {
        "log_assess_per_sqft": f"log1p({assess_per_sqft})",
        "mkt_to_assess": market_ratio,
        "log_mkt_to_assess": f"log1p({market_ratio})",
        "age_x_assess_per_sqft": clip_nullable(
            f"{assess_per_sqft} * {_age(history)}", high=MAX_AGE_INTERACTION
        ),
    }


def group_values(history: History = History()) -> Formulas:
    """Build features comparing last year's assessment to group statistics, which must already be joined."""
    formulas = {}
    for group in ("zip", "bldg_class"):
        formulas[f"{group}_mean_assess"] = f"{group}_stats.mean"
        formulas[f"{group}_median_assess"] = f"{group}_stats.median"
        if group == "zip":
            formulas[f"{group}_assess_std"] = f"{group}_stats.std"
        ratio = per(or_zero(history.last(ASSESSED)), f"{group}_stats.median")
        formulas[f"assess_vs_{group}_median"] = clip_nullable(ratio, 0, MAX_GROUP_RATIO)
    return formulas


def yearly_levels(history: History = History()) -> Formulas:
    """Build the log value, assessment per square foot and land ratio features for each year."""
    assessed_columns = {
        year: history_column_name(ASSESSED, year) for year in history.years
    }
    value_columns = [
        history_column_name(series, year)
        for series in VALUE_SERIES
        for year in history.years
    ]
    return {
        **{f"log_{column}": f"log1p({or_zero(column)})" for column in value_columns},
        **_flatten_yearly_formulas(
            assess_per_sqft={
                year: ratio_nulls_as_zero(assessed_columns[year], "gross_sqft")
                for year in assessed_columns
            },
            land_ratio={
                year: clip(
                    ratio_nulls_as_zero(
                        history_column_name(LAND, year), assessed_columns[year]
                    ),
                    0,
                    1,
                )
                for year in assessed_columns
            },
        ),
    }


def yearly_changes(history: History = History()) -> Formulas:
    """Build features for growth between available years, its acceleration and volatility, and the latest cap flag."""
    assessed_yoy, land_yoy, market_yoy = (
        {
            year: _growth(series, year, prev_year, MAX_YEARLY_GROWTH)
            for prev_year, year in pairwise(history.years_of(series))
        }
        for series in VALUE_SERIES
    )
    gaps = {
        year: difference(market_yoy[year], assessed_yoy[year], MAX_GROWTH_CHANGE)
        for year in assessed_yoy
        if year in market_yoy
    }
    accelerations = {
        year: difference(assessed_yoy[year], assessed_yoy[prev_year], MAX_GROWTH_CHANGE)
        for prev_year, year in pairwise(assessed_yoy)
    }
    formulas = _flatten_yearly_formulas(
        assess_yoy=assessed_yoy,
        land_yoy=land_yoy,
        mkt_yoy=market_yoy,
        mkt_assess_gap_yoy=gaps,
        assess_accel=accelerations,
    )
    if len(assessed_yoy) > 1:
        formulas["assess_volatility"] = _sample_stddev(list(assessed_yoy.values()))
    if assessed_yoy:
        low, high = map(double, CAPPED_GROWTH)
        formulas["assess_at_cap"] = (
            f"int({assessed_yoy[max(assessed_yoy)]} >= {low} AND {assessed_yoy[max(assessed_yoy)]} <= {high})"
        )
    return formulas


def _growth(series: str, year: int, start_year: int, cap: float) -> str:
    return growth(
        history_column_name(series, year), history_column_name(series, start_year), cap
    )


def _flatten_yearly_formulas(**yearly_formulas: Mapping[int, str]) -> Formulas:
    return {
        f"{name}_fy{year}": formula
        for name, by_year in yearly_formulas.items()
        for year, formula in by_year.items()
    }


def _sample_stddev(values: Sequence[str]) -> str:
    mean = f"({' + '.join(values)}) / {len(values)}"
    sum_of_squares = " + ".join(f"pow({value} - {mean}, 2)" for value in values)
    return f"sqrt(({sum_of_squares}) / {len(values) - 1})"


def trends(history: History = History()) -> Formulas:
    """Build cumulative growth features for assessed and market value, from each series' first available year."""
    assessed_growth, market_growth = (
        {year: _growth(series, year, years[0], MAX_TOTAL_GROWTH) for year in years[1:]}
        for series, years in (
            (series, history.years_of(series)) for series in (ASSESSED, MARKET)
        )
    )
    overall = {
        name: by_year[max(by_year)]
        for name, by_year in (
            ("assess_trend", assessed_growth),
            ("mkt_trend", market_growth),
        )
        if by_year
    }
    if assessed_growth and market_growth:
        spread = difference(
            overall["mkt_trend"], overall["assess_trend"], MAX_TOTAL_GROWTH
        )
        overall["mkt_vs_assess_trend_spread"] = spread
    return (
        _flatten_yearly_formulas(
            cumul_growth=assessed_growth, cumul_mkt_growth=market_growth
        )
        | overall
    )


def projected(series: str, history: History = History()) -> str:
    """Build a one-step-ahead linear least-squares forecast, floored at 0, treating available years as evenly spaced.

    The forecast is a fixed weighted sum of the history. Integer weights over a common denominator keep it
    exact for whole dollars, so a constant series projects to exactly the same value.
    """
    years = history.years_of(series)
    offsets = [step - Fraction(len(years) - 1, 2) for step in range(len(years))]
    sum_of_squares = sum(offset**2 for offset in offsets)
    weights = [
        Fraction(1, len(years)) + offset * (offsets[-1] + 1) / sum_of_squares
        for offset in offsets
    ]
    denominator = lcm(*(weight.denominator for weight in weights))
    terms = (
        f"{weight * denominator} * {or_zero(history_column_name(series, year))}"
        for weight, year in zip(weights, years)
    )
    return f"greatest(({' + '.join(terms)}) / {denominator}, 0)"


def projections(history: History = History()) -> Formulas:
    """Extrapolate each series with at least two years to the target year and compare it to its latest value."""
    formulas = {}
    for series in (
        series for series in VALUE_SERIES if len(history.years_of(series)) > 1
    ):
        name = f"{series}_fy{history.target_year}"
        forecast = projected(series, history)
        latest = or_zero(history_column_name(series, history.years_of(series)[-1]))
        formulas[f"proj_{name}"] = forecast
        formulas[f"proj_ratio_{name}"] = (
            f"IF({latest} > 0, {clip(f'{forecast} / {latest}', 0, MAX_PROJECTION_RATIO)}, 1)"
        )
        formulas[f"proj_resid_{name}"] = difference(
            forecast, latest, MAX_PROJECTION_GAP
        )
    return formulas


def statuses(history: History = History()) -> Formulas:
    """Build the yearly status flags, the count of each status, and the most frequent status (first on ties)."""
    if not (years := history.flagged_years):
        return {}
    feature_names = {
        OVER: "consistent_overvalued",
        UNDER: "consistent_undervalued",
        FAIR: "consistent_fair",
    }
    status_counts = {
        feature_names[label]: " + ".join(
            flag_column_name(label, year) for year in years
        )
        for label in FLAG_LABELS
    }
    max_count = f"greatest({', '.join(status_counts.values())})"
    return {
        **{
            flag_column_name(label, year): flag_column_name(label, year)
            for year in years
            for label in FLAG_LABELS
        },
        **status_counts,
        "dominant_class": case_when(
            (f"{count} = {max_count}", code)
            for code, count in enumerate(status_counts.values())
        ),
    }


def sales(history: History = History()) -> Formulas:
    """Build the sale features, with defaults for lots with no sales. Requires the ``sold`` summary struct."""
    price = or_zero("sold.last_sale_price")
    year = or_zero("sold.last_sale_year")
    sale_ratio = clip(
        ratio_nulls_as_zero(price, history.last(ASSESSED)), 0, MAX_SALE_RATIO
    )
    return {
        "has_recent_sale": "int(sold IS NOT NULL)",
        "n_sales": or_zero("sold.n_sales"),
        "last_sale_price": price,
        "log_last_sale_price": f"log1p({price})",
        "last_sale_year": year,
        "years_since_sale": f"IF({year} > 0, {history.target_year} - {year}, {YEARS_IF_NEVER_SOLD})",
        "max_sale_price": or_zero("sold.max_sale_price"),
        "median_sale_price": or_zero("sold.median_sale_price"),
        "sale_price_trend": or_zero("sold.sale_price_trend"),
        "sale_price_per_sqft": f"least({ratio_nulls_as_zero(price, 'gross_sqft')}, {MAX_PRICE_PER_SQFT})",
        "sale_to_assess_ratio": sale_ratio,
        "log_sale_to_assess": f"log1p({sale_ratio})",
    }


SALE_FEATURES = tuple(sales())
