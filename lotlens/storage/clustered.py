"""Tables clustered by a hash of their key, so that selective lookups read only a few Parquet pages."""

from pyspark.sql import DataFrame, DataFrameWriter

from lotlens.operators.joins import join_lookup, broadcast_if_small
from lotlens.storage import files
from lotlens.storage.workspace import scratch_path

BUCKET_COLUMN = "_key_part"

_N_BUCKETS = 1 << 16
_PAGE_ROWS = 500
# A lookup spanning more buckets than this reads nearly every page, so a bucket filter would not help.
_MAX_FILTER_BUCKETS = 2_000


def _bucket_expr(key: str) -> str:
    return f"int(pmod(xxhash64({key}), {_N_BUCKETS})) AS {BUCKET_COLUMN}"


def sort_by_bucket(df: DataFrame, key: str, *partition_columns: str) -> DataFrame:
    """Add ``BUCKET_COLUMN`` and sort within partitions by ``partition_columns``, then bucket. Does not shuffle."""
    return (
        df.drop(BUCKET_COLUMN)
        .selectExpr("*", _bucket_expr(key))
        .sortWithinPartitions(*partition_columns, BUCKET_COLUMN)
    )


def with_small_pages(writer: DataFrameWriter) -> DataFrameWriter:
    """Limit the number of rows per Parquet page so that lookups can skip most pages."""
    return writer.option("parquet.page.row.count.limit", _PAGE_ROWS)


def write_clustered(df: DataFrame, key: str, path: str, completes: bool = True) -> None:
    """Write ``df`` as a clustered table for :func:`lookup_by_keys`."""
    with_small_pages(
        files.create_overwrite_writer(sort_by_bucket(df, key), path, completes)
    ).parquet(path)


def materialize_clustered(df: DataFrame, key: str, name: str) -> DataFrame:
    """Materialize ``df`` as a clustered scratch table for :func:`lookup_by_keys`."""
    path = scratch_path(df.sparkSession, name)
    write_clustered(df, key, path)
    return df.sparkSession.read.schema(
        df.selectExpr("*", _bucket_expr(key)).schema
    ).parquet(path)


def lookup_by_keys(table_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key appears in the single-column ``keys_df``, which should be cheap to recompute.

    If the keys are small enough to broadcast, only matching rows leave the scan stage. For a clustered table, the scan
    also skips pages with no matching keys. Files written without ``BUCKET_COLUMN`` are scanned in full.
    """
    (key,) = keys_df.columns
    if BUCKET_COLUMN in table_df.columns:
        buckets = (
            keys_df.selectExpr(_bucket_expr(key))
            .distinct()
            .take(_MAX_FILTER_BUCKETS + 1)
        )
        if len(buckets) <= _MAX_FILTER_BUCKETS:
            bucket_list_sql = ", ".join(str(row[0]) for row in buckets) or "NULL"
            table_df = table_df.where(
                f"{BUCKET_COLUMN} IN ({bucket_list_sql}) OR {BUCKET_COLUMN} IS NULL"
            )
    return join_lookup(
        table_df.drop(BUCKET_COLUMN), broadcast_if_small(keys_df), [key], "left_semi"
    )
