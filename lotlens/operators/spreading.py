"""Repartitioning of inputs that have too few files to use all cores."""

from pyspark.sql import DataFrame

from lotlens.storage.files import count_input_files

# A shuffle is only worth its cost if it increases parallelism by at least this factor.
_MIN_PARALLELISM_GAIN = 2


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file scan that would leave most cores idle. Use before expensive per-row work.

    A Parquet file of up to a million rows is often a single row group, which only one task can read. Inputs are
    returned unchanged if they have many files, are large enough to be split, are not file-based or are streaming.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    has_few_files = (
        not df.isStreaming
        and 0 < count_input_files(df) * _MIN_PARALLELISM_GAIN <= n_cores
    )
    return (
        df.repartition(n_cores)
        if has_few_files and df.rdd.getNumPartitions() <= n_cores
        else df
    )
