import pytest

from lotlens.llm import queries, sql
from lotlens.llm.line_dedup import drop_duplicate_lines
from lotlens.llm.sorted_runs import Run, SortedRunStore
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    assert_colliding_columns_preserved,
    assert_matches_document_sql,
    documents,
)
from tests.support import assert_same_rows, get_final_plan

FOOTER = "All rights reserved"


def lines(spark, *hash_values, owner=1):
    return spark.createDataFrame(
        [(bytes([value]), owner) for value in hash_values],
        "line_hash binary, owner bigint",
    )


def collect_admitted_hashes(store, batch_no, batch_df):
    return sorted(row.line_hash[0] for row in store.admit(batch_no, batch_df).collect())


def test_deduplication_matches_hand_computed_results(spark):
    cases = [
        (
            3,
            f"{FOOTER}\nshort\n{FOOTER}\nÉlan vital été",
            f"{FOOTER}\nshort\n{FOOTER}\nÉlan vital été",
            4,
            0,
        ),
        (
            5,
            f"short\n \t{FOOTER.upper()}\r\n\n{FOOTER}\nélan vital été\n",
            "short\n\nélan vital été\n",
            6,
            2,
        ),
        (7, FOOTER, "", 1, 1),
        (7, FOOTER, "", 1, 1),
        (7, f"ten chars!\nééééééééé\n{FOOTER}", "ten chars!\nééééééééé", 3, 1),
        (2**62, f"ééééééééé\nTEN CHARS!\n {FOOTER}", f"ééééééééé\n {FOOTER}", 3, 1),
        (None, FOOTER, FOOTER, 1, 0),
        (-1, None, None, 1, 0),
        (1, "", "", 1, 0),
    ]
    doc_ids, texts, *_ = zip(*cases)
    result_df = drop_duplicate_lines(
        documents(spark, texts, doc_ids, (*COLLIDING_COLUMNS, "n_lines"))
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        *COLLIDING_COLUMNS,
        "n_lines",
        "n_dropped",
    ]
    assert_same_rows(
        result_df.drop(*COLLIDING_COLUMNS).collect(),
        [(doc_id, *expected) for doc_id, _, *expected in cases],
    )
    assert_colliding_columns_preserved(result_df)


def test_handles_long_documents_and_high_frequency_line(spark):
    unique_lines = [f"line number {i}" for i in range(200_000)]
    texts = [
        "\n".join(unique_lines[::2]),
        "\n".join(unique_lines),
        *(f"{FOOTER}\nbody of {i:04}" for i in range(600)),
    ]
    rows = sorted(drop_duplicate_lines(documents(spark, texts), n_batches=2).collect())
    assert [row.n_dropped for row in rows] == [0, 100_000, 0, *[1] * 599] and rows[
        1
    ].text == "\n".join(unique_lines[1::2])


def test_handles_empty_input(spark):
    assert drop_duplicate_lines(documents(spark, [])).collect() == []


def test_incremental_batches_are_deduplicated_against_earlier_batches(spark, tmp_path):
    def deduplicate(text, doc_id, **options):
        store = SortedRunStore(spark, str(tmp_path / "runs"), n_buckets=2)
        return (
            drop_duplicate_lines(
                documents(spark, [text], [doc_id]), store, n_batches=1, **options
            )
            .first()
            .text
        )

    assert deduplicate(FOOTER, 10) == FOOTER
    assert deduplicate(f"{FOOTER}\nsomething new", 1) == "something new"
    assert deduplicate(f"{FOOTER}\nsomething new", 1, first_batch=1) == "something new"


def test_runs_are_compacted_by_level_and_batches_can_be_replayed(spark, tmp_path):
    store = SortedRunStore(spark, str(tmp_path / "it's here"), n_buckets=2, fanout=2)
    assert [
        collect_admitted_hashes(store, i, lines(spark, *range(i + 1))) for i in range(6)
    ] == [[i] for i in range(6)]
    assert store.live() == [Run(0, 3, 2), Run(4, 4, 0), Run(5, 5, 0)]
    assert collect_admitted_hashes(store, 1, lines(spark, 0, 1)) == [1]

    plan = get_final_plan(
        store.read(store.live()[0]).join(
            store.read(store.live()[1]).hint("merge"), "line_hash", "left_anti"
        )
    )
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]


def test_incomplete_run_is_rewritten(spark, tmp_path):
    store = SortedRunStore(spark, str(tmp_path), n_buckets=2)
    store.admit(1, lines(spark, 1))
    no_marker_writer = lines(spark, 2, 9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(str(tmp_path / Run(2, 2, 0).name))
    assert collect_admitted_hashes(
        SortedRunStore(spark, str(tmp_path), n_buckets=5), 2, lines(spark, 1, 2, 3)
    ) == [2, 3]
    with pytest.raises(ValueError, match="after a later one"):
        store.admit(0, lines(spark, 4))


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_document_sql(
        queries.line_dedup(spark, data_dir), data_dir, sql.LINE_DEDUP
    )
