"""SQL expressions for assigning and decoding the three valuation classes."""

from lotlens.functions.expressions import case_when, double, quoted
from lotlens.schema import (
    ASSESSED,
    BASE_YEAR,
    CLASSES,
    FLAG_LABELS,
    TARGET,
    UNKNOWN,
    flag_column_name,
    probability_column,
)

FAIR_BAND_PCT = 15
BORDERLINE_CONFIDENCE = 0.5

HAS_AREA = "gross_sqft > 0"
HAS_LABEL = f"{TARGET} <> {quoted(UNKNOWN)}"

# The highest class probability and its class. Ties resolve to the first class alphabetically.
CONFIDENCE = f"greatest({', '.join(map(probability_column, CLASSES))})"
PREDICTED = case_when(
    (f"{probability_column(label)} = {CONFIDENCE}", quoted(label))
    for label in sorted(CLASSES)
)


def value_per_sqft(value: str = ASSESSED) -> str:
    """Compute value per square foot for comparing lots; null unless both value and floor area are positive."""
    return f"IF({value} > 0 AND {HAS_AREA}, {value} / gross_sqft, NULL)"


def classify_against_median(
    ratio: str,
    median: str,
    threshold_pct: float = FAIR_BAND_PCT,
    names: tuple[str, str, str] = CLASSES,
    default_label: str = UNKNOWN,
) -> str:
    """Classify ``ratio`` as below, within or above the band around ``median``, using the labels in ``names``.

    The bounds are inclusive. If the ratio or median is null, the result is ``default_label``.
    """
    below, within, above = map(quoted, names)
    return case_when(
        [
            (f"{ratio} IS NULL OR {median} IS NULL", quoted(default_label)),
            (f"{ratio} > {median} * {double((100 + threshold_pct) / 100)}", above),
            (f"{ratio} < {median} * {double((100 - threshold_pct) / 100)}", below),
        ],
        within,
    )


def stored_label(year: int, default_label: str = UNKNOWN) -> str:
    """Build an expression that reads a row's label for ``year`` from the labeled table."""
    if year == BASE_YEAR:
        return TARGET
    return case_when(
        (
            (f"{flag_column_name(label, year)} = 1", quoted(label))
            for label in FLAG_LABELS
        ),
        quoted(default_label),
    )
