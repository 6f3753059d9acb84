"""Tests for the diagnostic health checks."""

import pytest

from lotlens.diagnostics import queries, sql
from lotlens.diagnostics.data import estimate_sales_coverage
from lotlens.diagnostics.jobs import HealthChecks, run_diagnostics
from lotlens.sources.tables import read_table
from tests.support import assert_same_rows, collect_by_key, read_csv_folder, run_sql


def test_skips_checks_with_missing_inputs(spark, small_dir, tmp_path, caplog):
    checks = HealthChecks(
        spark,
        read_table(spark, small_dir, "labeled_lots"),
        None,
        f"{tmp_path}/no models",
    )
    run_diagnostics(checks, f"{tmp_path}/report")
    report = read_csv_folder(tmp_path / "report")
    assert [
        row["check_name"] for row in report if not row["details"].startswith("skipped")
    ] == ["label_sanity"]
    assert (
        len(report) == 6
        and "check sales skipped: there is no sales table" in caplog.text
    )
    assert not (tmp_path / "no models").exists()


def test_pruning_keeps_first_of_collinear_features(spark, odd_dir):
    correlations = {
        (a, b): corr for a, b, corr in run_sql(odd_dir, sql.COLLINEAR_PAIRS)[1]
    }
    rows = collect_by_key(queries.collinear_pruning(spark, odd_dir), "feature")
    retained_features = sorted(name for name, row in rows.items() if row.kept)
    assert (
        len(retained_features) < len(rows) == 126
        and "log_finacttot_fy2021" in retained_features
    )
    for name, row in rows.items():
        collinear = [
            other for other in retained_features if (other, name) in correlations
        ]
        expected = (
            (False, collinear[0], pytest.approx(correlations[collinear[0], name]))
            if collinear
            else (True, None, None)
        )
        assert row[1:] == expected


def test_sales_coverage_is_exact_when_sample_includes_all_lots(spark, odd_dir):
    boroughs = run_sql(odd_dir, sql.SALES_MATCH_RATE)[1]
    n_lots = sum(row[1] for row in boroughs)
    match_pct = boroughs[0][-1]
    result = queries.sampled_match_rate(spark, odd_dir)
    assert_same_rows(result.collect(), [(n_lots, n_lots, match_pct, match_pct < 30)])


def test_sales_coverage_is_estimated_from_sample_for_large_table(spark):
    lots = spark.range(60_000).selectExpr("id AS row_id", "string(id) AS bbl")
    sold_lots = lots.where("row_id < 15000")
    sales = sold_lots.selectExpr(
        "bbl", "2020 AS sale_year", "NULL AS sale_date", "1e5 AS sale_price"
    )
    assert estimate_sales_coverage(lots, sales).first() == (
        60_000,
        10_000,
        pytest.approx(25, abs=2.5),
        True,
    )
