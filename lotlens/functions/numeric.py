"""Arithmetic expressions with explicit handling of nulls and small denominators."""


def or_zero(value: str) -> str:
    """Replace a null ``value`` with 0."""
    return f"coalesce({value}, 0)"


def clip(value: str, low: float, high: float) -> str:
    """Clip ``value`` to [low, high]. Assumes the input is non-null."""
    return f"least(greatest({value}, {low}), {high})"


def clip_nullable(
    value: str, low: float | None = None, high: float | None = None
) -> str:
    """Clip ``value`` to the given bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    lower_clause = "" if low is None else f"WHEN {value} < {low} THEN {low} "
    upper_clause = "" if high is None else f"WHEN {value} > {high} THEN {high} "
    return f"CASE {lower_clause}{upper_clause}ELSE {value} END"


def per(numerator: str, denominator: str) -> str:
    """Divide with the denominator clipped to a minimum of 1; null if either operand is null."""
    return f"({numerator} / {clip_nullable(denominator, low=1)})"


def ratio_nulls_as_zero(numerator: str, denominator: str) -> str:
    """Divide as in :func:`per`, treating nulls as 0."""
    return f"({or_zero(numerator)} / greatest({denominator}, 1))"


def growth(new: str, old: str, cap: float) -> str:
    """Compute the relative change from ``old`` to ``new``, clipped to [-1, cap], treating nulls as 0."""
    return clip(f"({or_zero(new)} - {or_zero(old)}) / greatest({old}, 1)", -1, cap)


def difference(left: str, right: str, cap: float) -> str:
    """Compute ``left - right``, clipped to [-cap, cap]. Assumes both inputs are non-null."""
    return clip(f"{left} - {right}", -cap, cap)


def share(part: str, total: str) -> str:
    """Compute ``part / total``, or 0 if the total is 0."""
    return or_zero(f"try_divide({part}, {total})")


def sample_stddev(value: str) -> str:
    """Build a sample standard deviation aggregate: null for one value, exactly 0 for multiple identical values."""
    return f"stddev_samp({value}) * int(min({value}) < max({value}))"


def rounded_pct(part: str, total: str) -> str:
    """Compute a percentage from counts to one decimal place. Integer arithmetic ensures exact half-up rounding."""
    return f"((2000 * {part} + {total}) DIV (2 * {total})) / 10"
