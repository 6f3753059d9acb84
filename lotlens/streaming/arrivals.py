"""Streaming sources that read Parquet files from a directory."""

from pyspark.sql import DataFrame, SparkSession

from lotlens.schema import to_ddl
from lotlens.sources.tables import TABLE_SCHEMAS, read_table, table_path
from lotlens.storage.files import count_input_files
from lotlens.storage.workspace import scratch_path

REPLAY_BATCHES = 3


def read_file_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files under ``source_dir`` as a stream, using the schema of ``table``."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table])).option(
        "recursiveFileLookup", "true"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(source_dir)


def replay_table(
    spark: SparkSession, data_dir: str, table: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table in ``n_batches`` or slightly more micro-batches to backfill a streaming job.

    A table with enough files is streamed in place. Otherwise it is first hash-partitioned into more files.
    """
    df = read_table(spark, data_dir, table)
    source_dir = table_path(data_dir, table)
    n_files = count_input_files(df)
    if n_files < n_batches:
        source_dir = scratch_path(spark, "arrivals")
        partitioned_df = df.selectExpr(
            "*", f"pmod(xxhash64(*), {n_batches}) AS delivery"
        )
        partitioned_df.write.partitionBy("delivery").parquet(source_dir)
        n_files = count_input_files(spark.read.schema(df.schema).parquet(source_dir))
    return read_file_stream(spark, source_dir, table, max(n_files // n_batches, 1))
