"""Row deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lotlens.functions.expressions import over


def get_latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key.

    Spark also applies the row number limit before the shuffle, so a hot key shuffles only one row per task.
    """
    ranked_df = df.selectExpr(
        "*", f"row_number() {over(keys, f'{order_by} DESC')} AS _recency"
    )
    return ranked_df.where("_recency = 1").drop("_recency")
