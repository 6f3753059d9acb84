"""Tests for the dashboard's JSON exports and approximate statistics."""

import json
import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product

import pytest

from lotlens.schema import TARGET
from lotlens.serving import queries
from lotlens.serving.jobs import export_demo_lots, export_summary
from lotlens.serving.peers import QUARTILES, estimate_peer_quartiles
from lotlens.serving.summaries import (
    compute_borough_histograms,
    preaggregate_lot_counts,
)
from lotlens.sources.tables import read_table
from tests.rows import make_labelled_lot
from tests.support import assert_near_rank, collect_by_key, make_table


def test_values_on_bin_edge_fall_in_upper_bin(spark):
    values = [
        (10_000, 1200),
        (9_999, 1200),
        (25, 1),
        (500, 1),
        (1e300, 0.5),
        (None, 1),
        (-4, 1),
    ]
    lots = [
        make_labelled_lot(i, finacttot=value, gross_sqft=area)
        for i, (value, area) in enumerate(values)
    ]
    histogram_df = compute_borough_histograms(
        preaggregate_lot_counts(make_table(spark, "labeled_lots", lots)),
        make_table(spark, "boroughs", []),
    )
    assert {row.bin_no: row.n_lots for row in histogram_df.collect() if row.n_lots} == {
        0: 3,
        1: 1,
        3: 1,
        59: 2,
    }


def test_binning_matches_exact_rational_arithmetic(spark):
    values = [
        (1e308, 1e308),
        (1.7e308, 1e306),
        (5e-324, 5e-324),
        (1e308, 5e-324),
        (41.666666666666664, 1.0),
    ]
    for area, bin_no in product((1.0, 3.0, 0.1, 1234.56, 1e305, 3e-310), range(1, 62)):
        edge = float(Fraction(area) * bin_no * Fraction(500, 60))
        values += [
            (value, area)
            for value in (math.nextafter(edge, 0), edge, math.nextafter(edge, math.inf))
        ]
    lots = [
        make_labelled_lot(i, boro=i, finacttot=value, gross_sqft=area)
        for i, (value, area) in enumerate(values)
    ]
    bins = [
        row.bin_no
        for row in sorted(
            preaggregate_lot_counts(make_table(spark, "labeled_lots", lots)).collect()
        )
    ]
    assert bins == [
        min(Fraction(value) / Fraction(area) // Fraction(500, 60), 59)
        for value, area in values
    ]


def test_summary_export_totals_reconcile(spark, odd_dir, tmp_path):
    lots_df, boroughs_df = (
        read_table(spark, odd_dir, name) for name in ("labeled_lots", "boroughs")
    )
    (tmp_path / "summary.json").write_text("an earlier document")
    export_summary(lots_df, boroughs_df, f"{tmp_path}/summary.json")

    document = json.loads((tmp_path / "summary.json").read_text())
    assert list(document) == [
        "boro_class",
        "bldg_class",
        "hist_data",
        "summary",
        "totals",
    ]
    assert [entry["boro_name"] for entry in document["summary"]] == [
        "East",
        "Unknown",
        "West",
    ]
    for borough in document["summary"]:
        histogram = document["hist_data"][borough["boro_name"]]
        label_counts = [
            entry["count"]
            for entry in document["boro_class"]
            if entry["boro_name"] == borough["boro_name"]
        ]
        assert (
            len(histogram["counts"]),
            len(histogram["edges"]),
            histogram["edges"][-1],
        ) == (60, 61, 500)
        assert sum(histogram["counts"]) == sum(label_counts) == borough["Total"]
    assert document["totals"]["total"] == lots_df.count()


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_demo_sample_uses_latest_rows_and_balances_strata(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    latest_by_bbl = {
        row.bbl.strip(): row
        for row in read_table(spark, data_dir, "labeled_lots")
        .orderBy("row_id")
        .collect()
    }
    eligible_lots = {
        bbl: row for bbl, row in latest_by_bbl.items() if row[TARGET] != "unknown"
    }
    peer_stats = collect_by_key(
        queries.peer_group_stats(spark, data_dir), "boro", "bldg_class"
    )
    sampled_lots = collect_by_key(queries.demo_sample_export(spark, data_dir), "bbl")

    assert len(sampled_lots) == min(100, len(eligible_lots))
    for bbl, lot in sampled_lots.items():
        assert lot.row_id == eligible_lots[bbl].row_id
        assert lot[7:11] == peer_stats.get((lot.boro, lot.bldg_class), (None,) * 6)[2:]
        same_label_ids = [
            other.row_id
            for other in sampled_lots.values()
            if other[TARGET] == lot[TARGET]
        ]
        assert lot.quick_pick == (lot.row_id == min(same_label_ids))
    eligible_counts, sampled_counts = (
        Counter((row[TARGET], row.boro) for row in rows.values())
        for rows in (eligible_lots, sampled_lots)
    )
    assert all(
        sampled_counts[stratum] >= max(sampled_counts.values()) - 1
        for stratum in eligible_counts - sampled_counts
    )


def test_demo_export_includes_all_lot_columns(spark, small_dir, tmp_path):
    lots_df = read_table(spark, small_dir, "labeled_lots")
    export_demo_lots(lots_df, f"{tmp_path}/examples.json", size=7, seed=1)
    entries = json.loads((tmp_path / "examples.json").read_text())
    assert len(entries) == 7
    assert set(entries[0]) == {*lots_df.columns, "peer_size", *QUARTILES, "quick_pick"}


def test_approximate_quartiles_are_within_rank_error(spark, odd_dir):
    assert (
        queries.approx_peer_group_stats(spark, odd_dir).dtypes
        == queries.peer_group_stats(spark, odd_dir).dtypes
    )
    lots_df = spark.range(0, 30_000, 1, 6).selectExpr(
        "1 AS boro",
        "string(floor(log2(id + 1))) AS bldg_class",
        "1D AS gross_sqft",
        "abs(hash(id)) + 1D AS finacttot",
    )
    values_by_class = defaultdict(list)
    for lot in lots_df.collect():
        values_by_class[lot.bldg_class].append(lot.finacttot)
    estimates = collect_by_key(estimate_peer_quartiles(lots_df), "bldg_class")
    for bldg_class, values in values_by_class.items():
        assert estimates[bldg_class].peer_size == len(values)
        for column, quantile in QUARTILES.items():
            assert_near_rank(
                estimates[bldg_class][column], values, quantile, error=0.005
            )
