"""Many-to-one lookup joins for enriching rows with group-level statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_SETTING = "spark.lotlens.maxBroadcastKeys"
DEFAULT_BROADCAST_LIMIT = 1_000_000


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized key table if within the row limit; otherwise joins shuffle."""
    max_rows = int(
        keys_df.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    return F.broadcast(keys_df) if keys_df.count() <= max_rows else keys_df


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, dropping the lookup's join key columns.

    ``on`` lists join keys common to both sides, or maps each lookup key column to an expression over ``df``.
    The join is null-safe, so filter null keys out of the lookup if null means "no group".

    No broadcast hint is added: Spark broadcasts the lookup only if its size is below the session's
    threshold. Above it, adaptive query execution (AQE) splits skewed partitions. This requires both sides
    to come directly from a shuffle, which the null-safe condition ensures even when the lookup was just
    aggregated by the same key.
    """
    join_keys = on if isinstance(on, Mapping) else {key: key for key in on}
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    condition = " AND ".join(
        f"{expression} <=> {key_aliases[key]}" for key, expression in join_keys.items()
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())
