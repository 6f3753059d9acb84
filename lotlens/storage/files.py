"""Small-file I/O and directory listing helpers for any Hadoop-compatible file system."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"

_SPARK_OUTPUT_PATTERN = re.compile(r"part-.*|\w+=.*|_.*|\..*\.crc|\.spark-staging-.*")


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df`` without copying the file list out of the JVM, which already holds it."""
    return len(df._jdf.inputFiles())


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``file_path`` of each input file, including empty files, without copying the list into Python."""
    spark = df.sparkSession
    paths = Column(spark._jvm.org.apache.spark.sql.functions.lit(df._jdf.inputFiles()))
    return spark.range(0, 1, 1, 1).select(F.explode(paths).alias("file_path"))


def fingerprint(spark: SparkSession, path: str) -> tuple[int, ...]:
    """Return (total bytes, file count, modification time) for change detection, or ``()`` if ``path`` does not exist.

    The modification time comes from a file, since directories have none on object stores.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ()
    summary = file_system.getContentSummary(hadoop_path)
    file_statuses = file_system.listFiles(hadoop_path, True)
    modified_at = (
        file_statuses.next().getModificationTime() if file_statuses.hasNext() else 0
    )
    return summary.getLength(), summary.getFileCount(), modified_at


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document on a single line."""
    write_text(spark, path, json.dumps(document) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    return json.loads(read_text(spark, path))


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has a ``_SUCCESS`` marker, indicating a completed write."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def mark_complete(spark: SparkSession, directory: str) -> None:
    """Write a ``_SUCCESS`` marker to a directory where Spark does not create one."""
    write_text(spark, f"{directory}/{SUCCESS_MARKER}", "")


def create_overwrite_writer(
    df: DataFrame, path: str, completes: bool = True
) -> DataFrameWriter:
    """Return a writer that overwrites previous output at ``path`` and writes ``_SUCCESS`` if ``completes`` is true.

    Raises ``FileExistsError`` if the path contains anything other than Spark output.
    """
    unexpected_names = [
        name
        for name in list_names(df.sparkSession, path)
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} is not an earlier output, since it holds {unexpected_names[0]}"
        )
    return df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", completes
    )


class TemporaryFolder:
    """A randomly named temporary directory, created on construction and deleted on request or at application exit."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self.path = f"{parent_dir}/run-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._file_system.delete(self._location, True)
