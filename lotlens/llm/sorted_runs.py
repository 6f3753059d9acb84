"""An append-only set of line hashes, stored as LSM-style levels of sorted runs.

A run is an immutable Parquet table of (``line_hash``, ``owner``), bucketed and sorted by hash. Each batch adds one run
at level 0. Once a level has ``fanout`` runs, they are compacted into one run at the next level, so each batch joins
against only a logarithmic number of runs. All runs use the same bucketing, so a lookup shuffles only the batch.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.session import get_shuffle_partitions
from lotlens.storage import files

FANOUT = 3

_RUN_SCHEMA = "line_hash binary, owner bigint"
_RUN_NAME_PATTERN = re.compile(r"batches-(\d+)-(\d+)-level-(\d+)")


class Run(NamedTuple):
    """Identifies a sorted run containing the hashes first seen in a range of batches."""

    first: int
    last: int
    level: int

    @property
    def name(self) -> str:
        """The run's directory name."""
        return f"batches-{self.first:08}-{self.last:08}-level-{self.level}"


class SortedRunStore:
    """Manages the sorted runs in a directory. All state is persisted there, so another session can resume from it.

    ``n_buckets`` applies only to a new store and defaults to the session's shuffle partition count. Incomplete runs
    from interrupted writes are ignored and rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        n_buckets: int | None = None,
        fanout: int = FANOUT,
    ):
        if fanout < 2:
            raise ValueError("a merge needs at least two runs")
        self._spark = spark
        self._folder = store_dir
        self._fanout = fanout
        layout_path = f"{store_dir}/layout.json"
        if not self._finished():
            files.write_json(
                spark,
                layout_path,
                {"n_buckets": n_buckets or get_shuffle_partitions(spark)},
            )
        self._n_buckets = files.read_json(spark, layout_path)["n_buckets"]

    def _path(self, run: Run) -> str:
        return f"{self._folder}/{run.name}"

    def _finished(self) -> list[Run]:
        matches = map(
            _RUN_NAME_PATTERN.fullmatch, files.list_names(self._spark, self._folder)
        )
        runs = [Run(*map(int, match.groups())) for match in matches if match]
        return [run for run in runs if files.is_complete(self._spark, self._path(run))]

    def live(self) -> list[Run]:
        """Return the runs not superseded by compaction, oldest first. The rest are needed only to replay batches."""
        runs: list[Run] = []
        for run in sorted(self._finished(), key=lambda run: (run.first, -run.level)):
            if not runs or run.first > runs[-1].last:
                runs.append(run)
        return runs

    def next_batch(self) -> int:
        """Return the last committed batch number plus one, or 0 if the store is empty."""
        return max((run.last + 1 for run in self.live()), default=0)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Bucketing requires a catalog table. The table is external, so dropping it does not delete its files.
        """
        table_name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def read(self, run: Run) -> DataFrame:
        """Read a run as a bucketed table."""
        with self._table_name() as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
                f"SORTED BY (line_hash) INTO {self._n_buckets} BUCKETS LOCATION {{path}}",
                path=self._path(run),
            )
            return self._spark.table(table_name)

    def _write(self, run: Run, bucketed_df: DataFrame) -> None:
        writer = (
            files.create_overwrite_writer(bucketed_df, self._path(run))
            .bucketBy(self._n_buckets, "line_hash")
            .sortBy("line_hash")
        )
        with self._table_name() as table_name:
            writer.saveAsTable(table_name, format="parquet", path=self._path(run))

    def compact(self) -> None:
        """Merge the runs of each full level into a single run at the next level."""
        level = 0
        while (
            len(runs := [run for run in self.live() if run.level == level])
            >= self._fanout
        ):
            merged_df = self._spark.read.schema(_RUN_SCHEMA).parquet(
                *map(self._path, runs)
            )
            self._write(
                Run(runs[0].first, runs[-1].last, level + 1),
                merged_df.repartition(self._n_buckets, "line_hash"),
            )
            level += 1

    def admit(self, batch_id: int, lines_df: DataFrame) -> DataFrame:
        """Insert a batch's unseen hashes and return them as (``line_hash``, ``owner``), with each hash's minimum owner.

        Batches must arrive in increasing order. Replaying a committed batch is idempotent and returns the same result.
        """
        run = Run(batch_id, batch_id, 0)
        if not files.is_complete(self._spark, self._path(run)):
            if batch_id < self.next_batch():
                raise ValueError(f"batch {batch_id} comes after a later one")
            self.compact()
            new_hashes_df = lines_df.groupBy("line_hash").agg(
                F.min("owner").alias("owner")
            )
            new_hashes_df = new_hashes_df.repartition(self._n_buckets, "line_hash")
            for existing_run in self.live():
                new_hashes_df = new_hashes_df.join(
                    self.read(existing_run).hint("merge"), "line_hash", "left_anti"
                )
            self._write(run, new_hashes_df)
        return self.read(run)
