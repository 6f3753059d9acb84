"""Loading rolls from lines and from raw files, and resuming a load. The lines are made up for the tests."""

from collections import defaultdict

import pytest

from lotlens.ingest.jobs import audit_rolls, load_rolls, summarize_load
from lotlens.ingest.roll_store import RollStore
from lotlens.panel.jobs import merge_panel
from lotlens.sources.roll_files import read_roll_files
from lotlens.sources.tables import read_table
from lotlens.storage import files
from tests.rows import make_roll_file_rows, make_roll_line
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_file_mtimes,
    settings,
    make_table,
)


def make_complete_year(year, *line_texts):
    return make_roll_file_rows(year, "tc1", line_texts) + make_roll_file_rows(
        year, "tc234", [make_roll_line(rectype="2")]
    )


def test_load_parses_and_deduplicates_records(spark, tmp_path):
    full_line = make_roll_line(
        boro=4,
        block=12,
        lot=7,
        street_name='CAFÉ "X',
        zoning="NA",
        gross_sqft=" 12 ",
        units="1,000",
    )
    lines = [
        *make_roll_file_rows(
            2026,
            "tc234",
            [
                full_line,
                make_roll_line(160, lot=2),
                make_roll_line(161, lot=3),
                make_roll_line(7, lot=4),
            ],
        ),
        *make_roll_file_rows(
            2026,
            "tc1",
            [
                make_roll_line(121, rectype="2"),
                make_roll_line(lot=5, gross_sqft=9, units=3),
            ],
        ),
        *make_roll_file_rows(
            2026, "tc1", [make_roll_line(block="abc"), full_line], name="z.txt"
        ),
    ]
    assert load_rolls(make_table(spark, "roll_lines", lines), str(tmp_path)) == {
        "FY2026": "loaded"
    }
    records = collect_by_key(RollStore(spark, str(tmp_path)).read(), "bbl")

    assert set(records) == {"4000120007", "1000010002", "1000010004", "1000010005"}
    record = records["4000120007"]
    assert (record.street_name, record.zoning, record.gross_sqft, record.units) == (
        'CAFÉ "X',
        None,
        12.0,
        None,
    )
    assert (record.source_file, record.line_no) == ("z.txt", 2)
    assert (records["1000010005"].units, records["1000010005"].gross_sqft) == (
        3.0,
        None,
    )


def test_resumed_load_skips_completed_years_and_overwrites_partial_years(
    spark, tmp_path, caplog
):
    rows = [
        *make_roll_file_rows(2022, "tc1", [make_roll_line()]),
        *make_complete_year(
            2023, make_roll_line(finacttot=5), make_roll_line(finacttot=6)
        ),
        *make_complete_year(2024, make_roll_line(finacttot=7)),
        *make_complete_year(2025, make_roll_line(rectype="3")),
    ]
    lines_df = make_table(spark, "roll_lines", rows)
    store = RollStore(spark, str(tmp_path))
    load_rolls(lines_df, store.folder, only_years=["FY2023"])
    completed_year_mtimes = get_file_mtimes(store.year_folder("FY2023"))
    for year in ("FY2024", "FY2025"):
        files.write_text(
            spark, f"{store.year_folder(year)}/part-0.parquet", "cut off by a stop"
        )
    assert store.finished_years() == ["FY2023"]

    summary_df = summarize_load(store, load_rolls(lines_df, store.folder))
    assert_same_rows(
        summary_df.collect(),
        [
            ("FY2022", "missing_file", 0, 0, 0.0),
            ("FY2023", "skipped", 2, 1, 11.0),
            ("FY2024", "loaded", 1, 1, 7.0),
            ("FY2025", "loaded", 0, 0, 0.0),
        ],
    )
    assert get_file_mtimes(store.year_folder("FY2023")) == completed_year_mtimes
    assert "FY2022: it has no tc234 file" in caplog.text

    all_mtimes = get_file_mtimes(tmp_path)
    assert "loaded" not in load_rolls(lines_df, store.folder).values()
    assert get_file_mtimes(tmp_path) == all_mtimes


def test_rejected_lines_are_quarantined_with_reason(spark, tmp_path):
    line_texts = [
        make_roll_line(),
        make_roll_line(170, rectype="2"),
        "",
        make_roll_line(lot=""),
    ]
    audit_rolls(
        make_table(spark, "roll_lines", make_roll_file_rows(2026, "tc1", line_texts)),
        str(tmp_path),
    )
    rejected = (
        spark.read.parquet(str(tmp_path))
        .select("line_no", "reason", "line_text")
        .collect()
    )
    assert_same_rows(
        rejected,
        [
            (2, "too_long", line_texts[1]),
            (3, "other_type", ""),
            (4, "bad_key", line_texts[3]),
        ],
    )


def test_read_roll_files_is_independent_of_input_splits(spark, data_dir, tmp_path):
    lines = read_table(spark, data_dir, "roll_lines").collect()
    texts_by_file = defaultdict(list)
    for line in sorted(lines):
        texts_by_file[line.source_file].append(line.line_text)
    for i, (file_name, line_texts) in enumerate(texts_by_file.items()):
        line_ending = "\r\n" if i % 2 else "\n"
        (tmp_path / file_name).write_bytes(
            "".join(text + line_ending for text in line_texts).encode("latin-1")
        )

    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 20_000,
            "spark.sql.files.openCostInBytes": 100,
        },
    ):
        assert_same_rows(read_roll_files(spark, str(tmp_path)).collect(), lines)
        filtered_df = read_roll_files(
            spark, str(tmp_path), skip_years=["FY2020"]
        ).where("file_kind = 'tc1'")
        expected = [
            line
            for line in lines
            if line.fiscal_year != "FY2020" and line.file_kind == "tc1"
        ]
        assert_same_rows(filtered_df.collect(), expected)


def test_parses_year_and_kind_from_file_name(spark, tmp_path, caplog):
    for file_name in ("fy24_tc1.txt", "ROLL_TC234_T2026.TXT", "readme.txt"):
        (tmp_path / file_name).write_text("line\n")
    metadata_df = read_roll_files(spark, str(tmp_path)).select(
        "fiscal_year", "tax_year", "file_kind"
    )
    assert_same_rows(
        metadata_df.collect(),
        [("FY2024", "2023/24", "tc1"), ("FY2026", "2025/26", "tc234")],
    )
    assert "readme.txt" in caplog.text

    (tmp_path / "copy").mkdir()
    (tmp_path / "copy" / "fy24_tc1.txt").write_text("line\n")
    with pytest.raises(ValueError, match="same name"):
        read_roll_files(spark, str(tmp_path))


def test_panel_history_uses_first_loaded_line(spark, tmp_path, caplog):
    rows = [
        *make_roll_file_rows(
            2025, "tc234", [make_roll_line(finacttot=1, finactland=1)], name="a.txt"
        ),
        *make_roll_file_rows(
            2025,
            "tc1",
            [
                make_roll_line(lot=9),
                make_roll_line(finactland=2),
                make_roll_line(finacttot=3),
            ],
            name="b.txt",
        ),
        *make_complete_year(
            2026,
            make_roll_line(finacttot=8),
            make_roll_line(finacttot=9),
            make_roll_line(lot=2),
        ),
    ]
    load_rolls(make_table(spark, "roll_lines", rows), f"{tmp_path}/rolls")
    panel_df = merge_panel(
        RollStore(spark, f"{tmp_path}/rolls").read(), f"{tmp_path}/panel"
    )
    history_df = panel_df.select(
        "lot", "finacttot_fy2025", "finactland_fy2025", "finacttot_fy2024"
    )
    assert_same_rows(
        history_df.collect(),
        [(1, None, 2.0, None), (1, None, 2.0, None), (2, None, None, None)],
    )
    assert "no FY2024 records" in caplog.text
