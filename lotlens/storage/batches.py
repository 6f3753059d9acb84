"""Parquet tables written incrementally in numbered batches.

A single writer adds batches in order. Each batch has its own directory and becomes visible only once committed, so
retrying the last batch after an interruption is idempotent: no rows are lost or duplicated.

Every few batches, the most recent directories are compacted into a snapshot. An older snapshot is included only if it
is small or at most four times the size of the data being merged, so both write amplification and the number of
directories a reader opens grow logarithmically with table size.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lotlens.operators.dedupe import get_latest_per_key
from lotlens.schema import to_ddl
from lotlens.storage import files
from lotlens.storage.clustered import BUCKET_COLUMN, lookup_by_keys, write_clustered
from lotlens.storage.reports import create_small_dataframe

SNAPSHOT_INTERVAL = 16
SMALL_SNAPSHOT_BYTES = 16 << 20

_FIRST_BATCH = "_FIRST_BATCH"


def numbered_folder(parent_dir: str, prefix: str, version: int) -> str:
    """Return the directory path for the given prefix and version."""
    return f"{parent_dir}/{prefix}-{version:08d}"


def list_committed_versions(
    spark: SparkSession, parent_dir: str, prefix: str
) -> list[int]:
    """List the directory versions for ``prefix`` in ascending order, up to the last committed one."""
    matches = (
        re.fullmatch(rf"{prefix}-(\d+)", name)
        for name in files.list_names(spark, parent_dir)
    )
    versions = sorted(int(match[1]) for match in matches if match)
    while versions and not files.is_complete(
        spark, numbered_folder(parent_dir, prefix, versions[-1])
    ):
        versions.pop()
    return versions


class _BatchTable:
    """Base class for tables of batch and snapshot directories. ``condense`` drops obsolete rows during compaction."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Mapping[str, str],
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
        cluster_by: str | None = None,
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ):
        self.spark = spark
        self.folder = folder
        self.layout = schema
        self._condense = condense
        self._cluster_by = cluster_by
        self._snapshot_every = snapshot_every

    def _path(self, prefix: str, batch_no: int) -> str:
        return numbered_folder(self.folder, prefix, batch_no)

    def _last_batch(self) -> int:
        version_lists = (
            list_committed_versions(self.spark, self.folder, prefix)
            for prefix in ("batch", "snapshot")
        )
        return max((versions[-1] for versions in version_lists if versions), default=-1)

    def _live_folders(self, batch_no: int) -> Iterator[tuple[int, str]]:
        """Yield (first batch number, path) for each active directory up to ``batch_no``, newest first."""
        while batch_no >= 0:
            if files.is_complete(self.spark, path := self._path("snapshot", batch_no)):
                batch_no = int(files.read_text(self.spark, f"{path}/{_FIRST_BATCH}"))
                yield batch_no, path
            elif files.is_complete(self.spark, path := self._path("batch", batch_no)):
                yield batch_no, path
            batch_no -= 1

    def _read(self, paths: Sequence[str], include_bucket: bool = False) -> DataFrame:
        schema = (
            {**self.layout, BUCKET_COLUMN: "int"} if include_bucket else self.layout
        )
        reader = self.spark.read.schema(to_ddl(schema))
        return (
            reader.parquet(*paths)
            if paths
            else create_small_dataframe(self.spark, [], schema)
        )

    def _write(self, df: DataFrame, path: str, completes: bool = True) -> None:
        if self._cluster_by:
            write_clustered(df.select(*self.layout), self._cluster_by, path, completes)
        else:
            files.create_overwrite_writer(
                df.select(*self.layout), path, completes
            ).parquet(path)

    def _is_due(self, batch_no: int) -> bool:
        return (batch_no + 1) % self._snapshot_every == 0

    def _write_snapshot(self, df: DataFrame, batch_no: int) -> None:
        first_batch = batch_no
        merge_paths = []
        merge_bytes = 0
        for start_batch, path in self._live_folders(batch_no - 1):
            size_bytes = files.fingerprint(self.spark, path)[0]
            if start_batch <= batch_no - self._snapshot_every and size_bytes > max(
                4 * merge_bytes, SMALL_SNAPSHOT_BYTES
            ):
                break
            first_batch = start_batch
            merge_paths = [*merge_paths, path]
            merge_bytes = merge_bytes + size_bytes
        snapshot_path = self._path("snapshot", batch_no)
        self._write(
            self._condense(df.unionByName(self._read(merge_paths))),
            snapshot_path,
            completes=False,
        )
        files.write_text(
            self.spark, f"{snapshot_path}/{_FIRST_BATCH}", str(first_batch)
        )
        files.mark_complete(self.spark, snapshot_path)


class AppendTable(_BatchTable):
    """An append-only table with exactly-once batch writes."""

    def append(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Write a batch and return it as read back from storage."""
        self._write(df, self._path("batch", batch_no))
        stored_df = self._read([self._path("batch", batch_no)])
        if self._is_due(batch_no):
            self._write_snapshot(stored_df, batch_no)
        return stored_df

    def read(self, last_batch: int | None = None) -> DataFrame:
        """Read all batches up to ``last_batch`` (default: the latest). Passing it avoids a directory listing."""
        active_dirs = self._live_folders(
            self._last_batch() if last_batch is None else last_batch
        )
        return self._read([path for _, path in active_dirs])

    def lookup(self, keys_df: DataFrame, last_batch: int) -> DataFrame:
        """Return the rows whose ``cluster_by`` value appears in ``keys_df``."""
        return lookup_by_keys(
            self._read([path for _, path in self._live_folders(last_batch)], True),
            keys_df,
        )


class KeyedTable(_BatchTable):
    """A merge-on-read table with one row per key. Each batch stores only the rows it upserts."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Mapping[str, str],
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ):
        def deduplicate(df: DataFrame) -> DataFrame:
            return get_latest_per_key(df, keys, "_batch_no")

        super().__init__(
            spark,
            folder,
            {**schema, "_batch_no": "bigint"},
            deduplicate,
            snapshot_every=snapshot_every,
        )

    def upsert(self, changes_df: DataFrame, batch_no: int | None = None) -> None:
        """Upsert a batch, which must have at most one row per key. ``batch_no`` defaults to the next batch number."""
        if batch_no is None:
            batch_no = self._last_batch() + 1
        batch_df = changes_df.selectExpr("*", f"{batch_no}L AS _batch_no").select(
            *self.layout
        )
        if self._is_due(batch_no):
            self._write_snapshot(batch_df, batch_no)
        else:
            self._write(batch_df, self._path("batch", batch_no))

    def read(self) -> DataFrame:
        """Return the latest row for each key, or an empty DataFrame if nothing has been written."""
        active_paths = [path for _, path in self._live_folders(self._last_batch())]
        return (
            self._condense(self._read(active_paths))
            if len(active_paths) > 1
            else self._read(active_paths)
        ).drop("_batch_no")
