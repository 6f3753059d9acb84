"""Test helpers for building small tables and comparing results."""

import csv
import json
import math
import os
import statistics
import tempfile
import uuid
from collections import defaultdict
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from lotlens.sources.tables import TABLE_SCHEMAS, table_path
from lotlens.storage.reports import create_small_dataframe

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "INTEGER[]": "array<int>",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def counted_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    group_id, job_ids = uuid.uuid4().hex, []
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += spark.sparkContext.statusTracker().getJobIdsForGroup(group_id)


@dataclass
class TaskMetrics:
    """Total input and shuffle write row counts, plus each task's shuffle read row count grouped by stage.

    The byte counts cover shuffle writes, table output and task results.
    """

    n_read: int = 0
    n_shuffled: int = 0
    bytes_shuffled: int = 0
    bytes_written: int = 0
    bytes_returned: int = 0
    received: dict[int, list[int]] = field(default_factory=lambda: defaultdict(list))


@contextmanager
def measured_work(spark):
    """Yield the block's :class:`TaskMetrics`, populated from a Spark event log on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    totals = TaskMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield totals
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        lines = Path(log_dir, "events").read_bytes().splitlines()
    for event in map(json.loads, lines):
        if metrics := event.get("Task Metrics"):
            totals.n_read += metrics["Input Metrics"]["Records Read"]
            totals.n_shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            totals.bytes_shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            totals.bytes_written += metrics["Output Metrics"]["Bytes Written"]
            totals.bytes_returned += metrics["Result Size"]
            totals.received[event["Stage ID"]].append(
                metrics["Shuffle Read Metrics"]["Total Records Read"]
            )


def make_table(spark, table_name, rows):
    """Build a DataFrame from dicts using the schema of ``table_name``; missing columns are null."""
    schema = TABLE_SCHEMAS[table_name]
    assert all(set(row) <= set(schema) for row in rows)
    return create_small_dataframe(
        spark, [[row.get(column) for column in schema] for row in rows], schema
    )


def write_tables(spark, data_dir, **tables):
    """Write lists of dicts to ``data_dir``, one Parquet file per table, and return the directory path."""
    os.makedirs(data_dir, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_table(spark, name, rows).toArrow(), table_path(data_dir, name)
        )
    return str(data_dir)


def run_sql(data_dir, query):
    """Run a DuckDB query on the tables in ``data_dir`` and return its (column, type) pairs and rows."""
    with duckdb.connect() as conn:
        for name in (*TABLE_SCHEMAS, "documents"):
            path = table_path(data_dir, name)
            if os.path.exists(path):
                source = f"{path}/*.parquet" if os.path.isdir(path) else path
                conn.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
                )
        result = conn.sql(query)
        dtypes = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, dtypes)), result.fetchall()


def _is_close(left, right, tolerance):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def assert_same_rows(actual, expected, tolerance=1e-7):
    """Assert that both inputs have the same rows, ignoring order and comparing floats within a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row}\ninstead of\n{expected_row}"


def assert_matches_sql(df, data_dir, query, tolerance=1e-7):
    """Assert that a DataFrame has the same schema and rows as the result of a DuckDB query."""
    schema, rows = run_sql(data_dir, query)
    assert df.dtypes == schema, f"{df.dtypes}\ninstead of\n{schema}"
    assert_same_rows(df.collect(), rows, tolerance)


def collect_by_key(df, *keys):
    """Collect a DataFrame into a dict of rows by key, asserting that the keys are unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_file_mtimes(directory):
    """Return the modification time of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def read_csv_folder(directory):
    """Read the rows of the single CSV part file in a directory."""
    (path,) = Path(directory).glob("part-*.csv")
    return list(csv.DictReader(path.read_text().splitlines()))


def macro_f1(actual, predicted):
    """Compute macro F1 for two equal-length label sequences, as a pure-Python reference implementation."""
    actual, predicted = list(actual), list(predicted)
    return statistics.mean(
        2
        * sum(a == p == label for a, p in zip(actual, predicted))
        / (actual.count(label) + predicted.count(label))
        for label in {*actual, *predicted}
    )


def assert_near_rank(estimate, values, quantile, error):
    """Assert that an approximate quantile has a relative rank error of at most ``error``."""
    sorted_values = sorted(values)
    target_rank = (len(sorted_values) - 1) * quantile
    rank_tolerance = error * len(sorted_values) + 1
    assert sorted_values[max(math.floor(target_rank - rank_tolerance), 0)] <= estimate
    assert (
        estimate
        <= sorted_values[
            min(math.ceil(target_rank + rank_tolerance), len(sorted_values) - 1)
        ]
    )
