"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lotlens.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPE_PROPERTY = "lotlens.scratchScope"
_lock = threading.RLock()
_run_folders: dict[tuple[str, str], str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """This library's part of the folder named by ``spark.checkpoint.dir``.

    Only a session on one machine may leave the setting out; it then gets a temporary folder that ends with it.
    """
    sc = spark.sparkContext
    with _lock:
        root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not root and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                root or files.TemporaryFolder(spark, tempfile.gettempdir()).path
            )
            root = root or sc.getCheckpointDir()
    return f"{root.rstrip('/')}/lotlens"


def _get_run_folder(spark: SparkSession) -> str:
    """Get or create this application's temporary directory, which is deleted when the application exits."""
    shared_dir = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    with _lock:
        if cache_key not in _run_folders:
            _run_folders[cache_key] = files.TemporaryFolder(spark, shared_dir).path
        return _run_folders[cache_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, valid until the enclosing :func:`scratch_scope` (or, if none, the application) exits."""
    scratch_dir = spark.sparkContext.getLocalProperty(
        _SCOPE_PROPERTY
    ) or _get_run_folder(spark)
    return f"{scratch_dir}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables created by the block and by any threads it starts."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    temp_dir = files.TemporaryFolder(spark, _get_run_folder(spark))
    sc.setLocalProperty(_SCOPE_PROPERTY, temp_dir.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        temp_dir.remove()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    files.create_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    Besides truncating lineage, this gives the optimizer the actual size: a table below the session's broadcast
    threshold is broadcast without shuffling the other side of a join, and a larger one is not.
    """
    return write_table(df, scratch_path(df.sparkSession, prefix))


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Return a reliable checkpoint of ``df`` for Spark ML, whose many small jobs each serialize the full lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
