"""Tests for intermediate tables, output overwrites and incrementally updated tables."""

from types import SimpleNamespace

import pytest

from lotlens.concurrency import run_concurrently
from lotlens.storage import files
from lotlens.storage.batches import AppendTable, KeyedTable, numbered_folder
from lotlens.storage.reports import read_csv, create_small_dataframe, write_csv
from lotlens.storage.workspace import (
    materialize,
    scratch_scope,
    get_shared_folder,
    write_table,
)
from tests.support import assert_same_rows

SCHEMA = {"key": "string", "n": "int"}


def make_fake_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: checkpoint_dir)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_folder_uses_cluster_checkpoint_dir():
    assert (
        get_shared_folder(make_fake_session("yarn", "hdfs:///checkpoints/"))
        == "hdfs:///checkpoints/lotlens"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn", None))


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3), "test")
    assert materialized_df.count() == 3
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_write_table_only_overwrites_previous_output(spark, tmp_path):
    write_table(spark.range(5), f"{tmp_path}/out")
    assert write_table(spark.range(2), f"{tmp_path}/out").count() == 2
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(2), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def write_scratch_file():
        return materialize(spark.range(3), "test").inputFiles()[0]

    existing_path = write_scratch_file()
    with scratch_scope(spark):
        scoped_paths = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        assert all(files.exists(spark, path) for path in scoped_paths)
    assert [
        files.exists(spark, path)
        for path in (existing_path, *scoped_paths, write_scratch_file())
    ] == [True, False, False, True]


def test_csv_and_json_round_trip(spark, tmp_path):
    rows = [(' a, "b"\nc ', 1), ("é", None)]
    write_csv(create_small_dataframe(spark, rows, SCHEMA), f"{tmp_path}/report")
    assert [
        tuple(row) for row in read_csv(spark, f"{tmp_path}/report", SCHEMA).collect()
    ] == rows
    files.write_json(spark, f"{tmp_path}/doc.json", {"é": [0.1, None]})
    assert files.read_json(spark, f"{tmp_path}/doc.json") == {"é": [0.1, None]}


def test_append_table_is_idempotent_and_ignores_partial_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    for batch_no in (0, 1, 1):
        table.append(create_small_dataframe(spark, [("a", batch_no)], SCHEMA), batch_no)
    files.write_text(
        spark,
        f"{numbered_folder(str(tmp_path), 'batch', 2)}/part-0.parquet",
        "cut off by a stop",
    )
    assert_same_rows(table.read().collect(), [("a", 0), ("a", 1)])


def test_upserts_are_preserved_across_snapshots_and_replays(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=3)
    expected = {}
    for batch_no, keys in [
        (0, "ab"),
        (1, "bc"),
        (2, "d"),
        (2, "d"),
        (3, ""),
        (4, "a"),
        (4, "a"),
        (5, "e"),
    ]:
        changes = dict.fromkeys(keys, batch_no)
        table.upsert(create_small_dataframe(spark, changes.items(), SCHEMA), batch_no)
        expected |= changes
        assert_same_rows(table.read().collect(), expected.items())
    assert all("snapshot-00000005" in path for path in table.read().inputFiles())


def test_compaction_does_not_rewrite_much_larger_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lotlens.storage.batches.SMALL_SNAPSHOT_BYTES", 0)
    table = AppendTable(
        spark, str(tmp_path), SCHEMA, cluster_by="key", snapshot_every=2
    )
    for batch_no, n_rows in enumerate([20_000, 1, 1, 1, 1, 1, 1]):
        table.append(
            spark.range(0, n_rows, 1, 1).selectExpr(
                "string(id) AS key", f"{batch_no} AS n"
            ),
            batch_no,
        )
    active_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert (
        active_dirs == {"snapshot-00000001", "snapshot-00000005", "batch-00000006"}
        and table.read().count() == 20_006
    )
    assert sorted(
        row.n for row in table.lookup(spark.sql("SELECT '0' AS key"), 6).collect()
    ) == list(range(7))
