"""SQL fragments shared by the ``sql`` modules.

Those modules provide a reference implementation of each query in plain DuckDB SQL, independent of the Spark code
and not designed to scale. The tests compare the two implementations.
"""

from collections.abc import Iterable

YEARS = range(2020, 2026)
SERIES = ("finacttot", "finactland", "finmkttot")
KNOWN_LOTS = "(SELECT * FROM labeled_lots WHERE target_2026 <> 'unknown')"


def render_each(template: str, items: Iterable, separator: str = ", ") -> str:
    """Render ``template`` with each item substituted for ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(item) for item in items)


def strip(expr: str) -> str:
    """Return SQL that trims spaces, tabs and line breaks."""
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(13))"


def clip(expr: str, low: object, high: object) -> str:
    """Return SQL that clips a value to [``low``, ``high``], preserving nulls."""
    return f"CASE WHEN ({expr}) IS NOT NULL THEN least(greatest({expr}, {low}), {high}) END"


def sorted_values(expr: str) -> str:
    """Return a SQL aggregate that collects a group's non-null values into a sorted list."""
    return f"list({expr} ORDER BY {expr}) FILTER (WHERE {expr} IS NOT NULL)"


def exact_median(expr: str) -> str:
    """Return a SQL aggregate for the exact median, averaging the two middle values when the count is even."""
    sorted_expr = sorted_values(expr)
    count_expr = f"count({expr})"
    return f"((({sorted_expr})[({count_expr} + 1) // 2] + ({sorted_expr})[{count_expr} // 2 + 1]) / 2)"
