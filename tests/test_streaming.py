"""Tests for streaming jobs under restarts, batch replays and out-of-order data."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lotlens.ingest.jobs import load_rolls
from lotlens.ingest.roll_store import AppendableRollStore
from lotlens.sources.tables import read_table, table_path
from lotlens.storage.batches import KeyedTable
from lotlens.streaming import sql
from lotlens.streaming.arrivals import read_file_stream, replay_table
from lotlens.streaming.lots import LookupStream, PeerScreenStream
from lotlens.streaming.rolls import PanelStream, RollStream
from lotlens.streaming.sales import LotSalesStream, MonthlySalesStream
from tests.rows import (
    make_labelled_lot,
    record,
    make_roll_file_rows,
    make_roll_line,
    sale,
)
from tests.stream_costs import N_STORED, measure_batch_cost, replicate_row
from tests.support import assert_matches_sql, assert_same_rows, settings, make_table

JOBS = {
    RollStream: ((), sql.ROLL_INGEST_STREAM),
    PanelStream: ((), sql.PANEL_UPSERT_STREAM),
    LotSalesStream: ((), sql.SALE_AGGREGATES_STREAM),
    MonthlySalesStream: ((), sql.SALES_BY_MONTH_STREAM),
    PeerScreenStream: (("labeled_lots",), sql.NEW_RECORD_PEER_STREAM),
    LookupStream: (("labeled_lots", "boroughs"), sql.LOT_LOOKUP_STREAM),
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes an Arrow table as a new input file and runs a job on all pending files."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_process(job, arrow_table):
        pq.write_table(
            arrow_table, input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
        )
        return job.catch_up(read_file_stream(spark, str(input_dir), job.source_table))

    return write_and_process


@pytest.mark.parametrize("kind", JOBS)
def test_restarted_job_matches_batch_result(spark, odd_dir, tmp_path, deliver, kind):
    static_table_names, reference_sql = JOBS[kind]
    static_dfs = [read_table(spark, odd_dir, name) for name in static_table_names]
    rows = pq.read_table(table_path(odd_dir, kind.source_table))
    deliver(kind(spark, f"{tmp_path}/job", *static_dfs), rows[len(rows) * 4 // 7 :])
    result_df = deliver(
        kind(spark, f"{tmp_path}/job", *static_dfs), rows[: len(rows) * 4 // 7]
    )
    assert_matches_sql(result_df, odd_dir, reference_sql, tolerance=1e-6)


def test_roll_year_requires_both_file_kinds_and_handles_late_first_line(
    spark, tmp_path
):
    line_texts = [
        make_roll_line(100, lot=1),
        make_roll_line(lot=2),
        make_roll_line(110, lot=3),
        make_roll_line(110, lot=4),
    ]
    first, second, third, fourth = make_roll_file_rows(2026, "tc1", line_texts)
    job = RollStream(spark, str(tmp_path))

    def apply_and_get_lots(batch_no, *lines):
        job.apply_batch(make_table(spark, "roll_lines", lines), batch_no)
        return sorted(row.lot for row in job.read().collect())

    assert apply_and_get_lots(0, second) == []
    assert apply_and_get_lots(
        1, *make_roll_file_rows(2026, "tc234", [make_roll_line(lot=3)])
    ) == [2, 3]
    assert (
        apply_and_get_lots(2, third, fourth)
        == apply_and_get_lots(2, third, fourth)
        == [2, 3, 4]
    )
    assert apply_and_get_lots(3, first) == apply_and_get_lots(3, first) == [1, 3, 4]


def test_late_first_record_overwrites_history_even_with_nulls(spark, tmp_path):
    job = PanelStream(spark, str(tmp_path))

    def apply_and_get_history(batch_no, *records):
        job.apply_batch(make_table(spark, "assessments", records), batch_no)
        return dict(job.read().select("record_id", "finacttot_fy2025").collect())

    assert apply_and_get_history(0, record(5, 2025, "a", finacttot=7.0)) == {}
    assert apply_and_get_history(
        1, record(8, 2026, "a"), record(9, 2026, "a"), record(10, 2026, "b")
    ) == {8: 7, 9: 7, 10: None}
    late_record = record(1, 2025, "a", finacttot=None)
    assert (
        apply_and_get_history(2, late_record)
        == apply_and_get_history(2, late_record)
        == {8: None, 9: None, 10: None}
    )


def test_crash_between_write_and_commit_does_not_double_count(
    spark, tmp_path, deliver, monkeypatch
):
    original_upsert = KeyedTable.upsert

    def upsert_then_crash(table, changes, batch_no):
        original_upsert(table, changes, batch_no)
        raise OSError("made-up loss of the application")

    def ingest_sale(price):
        sales = make_table(spark, "property_sales", [sale("1", price, 2020)]).toArrow()
        return deliver(LotSalesStream(spark, f"{tmp_path}/job"), sales)

    ingest_sale(100_000)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_crash)
        ingest_sale(300_000)
    assert_same_rows(
        ingest_sale(200_000).collect(), [("1", 3, 300_000.0, 2020, 300_000.0, 0.0)]
    )


@pytest.mark.parametrize("n_files", [1, 6])
def test_replay_table_produces_multiple_micro_batches(
    spark, odd_dir, tmp_path, n_files
):
    sales_df = read_table(spark, odd_dir, "property_sales")
    sales_df.repartition(n_files).write.parquet(table_path(tmp_path, "property_sales"))
    query = MonthlySalesStream(spark, f"{tmp_path}/job").start(
        replay_table(spark, str(tmp_path), "property_sales")
    )
    query.awaitTermination()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3


def test_running_job_compacts_changes_into_snapshot(spark, odd_dir, tmp_path):
    read_table(spark, odd_dir, "property_sales").repartition(18).write.parquet(
        f"{tmp_path}/inbox"
    )
    job = LotSalesStream(spark, f"{tmp_path}/job")
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        query = job.start(
            read_file_stream(spark, f"{tmp_path}/inbox", job.source_table, 1),
            interval="10 milliseconds",
        )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert (tmp_path / "job" / "table" / "snapshot-00000015").exists()
    assert_matches_sql(job.read(), odd_dir, sql.SALE_AGGREGATES_STREAM, tolerance=1e-6)


def test_panel_batch_avoids_full_scan_and_large_shuffle(spark, tmp_path):
    job = PanelStream(spark, str(tmp_path))
    job.apply_batch(
        replicate_row(
            spark, "assessments", record(0, 2025, ""), record_id="id", bbl="string(id)"
        ),
        0,
    )
    n_read, n_shuffled = measure_batch_cost(
        spark, job, [record(-1, 2026, "17"), record(-2, 2026, "2900")], 1
    )
    assert n_read < N_STORED / 10 and n_shuffled < 50
    assert [row.finacttot_fy2025 for row in job.read().collect()] == [100_000] * 2


def test_roll_batch_avoids_full_scan_and_large_shuffle(spark, tmp_path):
    job, (line,) = RollStream(spark, str(tmp_path)), make_roll_file_rows(
        2026, "tc1", [make_roll_line(block="#")]
    )
    lines_df = replicate_row(
        spark, "roll_lines", line, line_no="id", line_text="replace(line_text, '#', id)"
    )
    job.apply_batch(
        lines_df.union(
            make_table(
                spark,
                "roll_lines",
                make_roll_file_rows(2026, "tc234", [make_roll_line()]),
            )
        ),
        0,
    )
    late_lines = make_roll_file_rows(
        2026, "tc1", [make_roll_line(block=5), make_roll_line(lot=2)], name="late.txt"
    )
    n_read, n_shuffled = measure_batch_cost(spark, job, late_lines, 1)
    assert n_read < N_STORED / 5 and n_shuffled < 50
    assert job.read().count() == N_STORED + 1


def test_small_file_compaction_recovers_from_interruption(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lotlens.ingest.roll_store.SPARE_FILES", 2)
    job = RollStream(spark, str(tmp_path))

    def apply_and_count_files(batch_no, file_kind="tc1"):
        lines = make_roll_file_rows(
            2026, file_kind, [make_roll_line(lot=batch_no + 1)], name=f"{batch_no}.txt"
        )
        job.apply_batch(make_table(spark, "roll_lines", lines), batch_no)
        return len(list(tmp_path.glob("table/fiscal_year=FY2026/part-*")))

    def raise_interrupt(*_):
        raise InterruptedError

    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        assert [
            apply_and_count_files(0, "tc234"),
            apply_and_count_files(1),
            apply_and_count_files(2),
            apply_and_count_files(3),
        ] == [0, 1, 2, 3]
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(AppendableRollStore, "_writer", raise_interrupt)
            apply_and_count_files(4)
        assert apply_and_count_files(4) == 1
    assert sorted(row.lot for row in job.read().collect()) == [1, 2, 3, 4, 5]


def test_add_records_deduplicates_against_unclustered_data(spark, tmp_path):
    lines = [
        *make_roll_file_rows(2026, "tc1", [make_roll_line(lot=1)]),
        *make_roll_file_rows(2026, "tc234", [make_roll_line(lot=2)]),
    ]
    load_rolls(make_table(spark, "roll_lines", lines), str(tmp_path))
    store = AppendableRollStore(spark, str(tmp_path))
    store.add_records(store.read(), ["FY2026"])
    assert store.read().count() == 2


def test_lookup_batch_avoids_full_scan_and_large_shuffle(spark, tmp_path):
    lots_df = replicate_row(
        spark, "labeled_lots", make_labelled_lot(0), row_id="id", bbl="string(id)"
    )
    job = LookupStream(spark, str(tmp_path), lots_df, make_table(spark, "boroughs", []))
    job.apply_batch(make_table(spark, "lot_lookups", []), 0)
    n_read, n_shuffled = measure_batch_cost(
        spark, job, [{"request_id": 1, "bbl_text": " 17 "}, {"request_id": 2}], 1
    )
    assert n_read < N_STORED / 5 and n_shuffled < 50
    assert sorted(job.read().select("request_id", "row_id").collect()) == [
        (1, 17),
        (2, None),
    ]
