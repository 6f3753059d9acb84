"""Small helpers for composing SQL expressions.

Formulas are SQL strings rather than ``Column`` trees because every ``Column`` operation is a call into the
JVM, which adds seconds to a projection of more than a hundred features.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def double(number: float) -> str:
    """Format a SQL double literal. Without the ``D`` suffix, Spark parses a literal such as 1.5 as a decimal."""
    return f"{float(number)!r}D"


def is_in(value: str, options: Iterable[str]) -> str:
    """Build an IN predicate over string literals, or ``false`` if ``options`` is empty."""
    literals = ", ".join(map(quoted, options))
    return f"{value} IN ({literals})" if literals else "false"


def case_when(
    branches: Iterable[tuple[str, object]], otherwise: object = "NULL"
) -> str:
    """Build a CASE expression from (condition, result) pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END"


def over(keys: Sequence[str] = (), order: str | None = None) -> str:
    """Build an OVER clause partitioned by ``keys``. The frame is cumulative with ``order``, otherwise unbounded."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    order_clause = f" ORDER BY {order} ROWS UNBOUNDED PRECEDING" if order else ""
    return f"OVER ({partition_clause}{order_clause})"


def stack(names: Sequence[str], rows: Iterable[Sequence[object]]) -> str:
    """Build a generator that expands each input row into one row per entry of ``rows``, with columns ``names``."""
    entries = [", ".join(map(str, row)) for row in rows]
    return f"stack({len(entries)}, {', '.join(entries)}) AS ({', '.join(names)})"


def aliased(expressions: Mapping[str, object]) -> list[str]:
    """Convert named expressions to aliased SQL strings for ``selectExpr``."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def columns(**expressions: str) -> list[Column]:
    """Convert named expressions to aliased columns for ``agg`` or ``groupBy``."""
    return [F.expr(expression) for expression in aliased(expressions)]
