"""Job progress reporting through the ``lotlens`` loggers."""

import logging

from pyspark.sql import DataFrame

MAX_LOG_LINES = 1_000


def log_report(
    logger: logging.Logger, title: str, report_df: DataFrame, level: int = logging.INFO
) -> None:
    """Collect an aggregated DataFrame in one parallel job and log up to ``MAX_LOG_LINES`` rows, noting truncation."""
    rows = report_df.orderBy(*report_df.columns).take(MAX_LOG_LINES + 1)
    for row in rows[:MAX_LOG_LINES]:
        logger.log(
            level,
            "%s: %s",
            title,
            ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
        )
    if len(rows) > MAX_LOG_LINES:
        logger.log(level, "%s: only the first %d rows are logged", title, MAX_LOG_LINES)
