"""End-to-end tests for running and chaining jobs through the CLI."""

import json
import logging
from pathlib import Path

import pytest

from lotlens.cli import build_parser, main
from lotlens.features.jobs import read_features
from lotlens.features.sales import SaleRules
from lotlens.features.sql import FEATURE_TABLE
from lotlens.features.table import FeatureRules
from lotlens.models.boosted_job import Scorer
from lotlens.models.shelf import ModelShelf
from lotlens.plans.sql import FULL_REBUILD
from lotlens.serving.sql import TOP_BUILDING_CLASSES
from lotlens.sources.tables import TABLE_SCHEMAS, read_table, table_path
from lotlens.storage.reports import create_small_dataframe
from lotlens.streaming.sales import MonthlySalesStream
from lotlens.streaming.sql import SALES_BY_MONTH_STREAM
from lotlens.tuning.search import SearchCheckpointLog
from tests.support import assert_matches_sql, assert_same_rows, run_sql


@pytest.fixture
def run(spark, caplog):
    """Return a function that runs a subcommand in the test Spark session, passing keyword arguments as options."""

    def run_subcommand(subcommand, **options):
        with caplog.at_level(logging.INFO, logger="lotlens"):
            main(
                [
                    subcommand,
                    *(
                        f"--{name.replace('_', '-')}={value}"
                        for name, value in options.items()
                    ),
                ]
            )

    return run_subcommand


def test_chained_jobs_match_full_rebuild(spark, run, data_dir, tmp_path, caplog):
    run(
        "load-rolls",
        rolls=table_path(data_dir, "roll_lines"),
        output=tmp_path / "rolls",
    )
    run(
        "load-sales",
        sheets=table_path(data_dir, "sale_sheets"),
        output=tmp_path / "sales",
    )
    run("merge-panel", records=tmp_path / "rolls", output=tmp_path / "panel")
    run("label", panel=tmp_path / "panel", output=tmp_path / "labelled")
    run(
        "features",
        labelled=tmp_path / "labelled",
        sales=tmp_path / "sales",
        output=tmp_path / "features",
    )
    features = read_features(spark, f"{tmp_path}/features").rows
    lineage = spark.read.parquet(f"{tmp_path}/labelled").select(
        "row_id", "source_file", "line_no"
    )
    assert_matches_sql(
        lineage.join(features, "row_id").drop("row_id"), data_dir, FULL_REBUILD
    )
    for message in (
        "rows kept: source_file=",
        "sales: measure=sale_year",
        "merged: fiscal_year=FY2020",
        "match_pct=",
    ):
        assert message in caplog.text

    run(
        "export-examples",
        labelled=tmp_path / "labelled",
        output=tmp_path / "examples.json",
        size=5,
    )
    assert len(json.loads((tmp_path / "examples.json").read_text())) == 5


def test_nonstandard_input_schemas_produce_same_features(
    spark, run, small_dir, tmp_path, caplog
):
    lots = read_table(spark, small_dir, "labeled_lots").drop("row_id")
    sales = read_table(spark, small_dir, "property_sales")
    uppercase_lots = lots.withColumn("boro", lots.boro.cast("double")).toDF(
        *map(str.upper, lots.columns)
    )
    uppercase_lots.write.parquet(f"{tmp_path}/lots")
    sales.toDF(
        *(name.upper().replace("_", " ") for name in sales.columns)
    ).write.parquet(f"{tmp_path}/sales")

    run(
        "features",
        labelled=tmp_path / "lots",
        sales=tmp_path / "sales",
        output=tmp_path / "out",
    )
    rows = read_features(spark, f"{tmp_path}/out").rows.collect()
    expected = run_sql(small_dir, FEATURE_TABLE)[1]
    assert_same_rows(
        [(row[1], *row[3]) for row in rows], [(row[1], *row[3]) for row in expected]
    )
    assert (
        len({row.row_id for row in rows}) == len(rows)
        and "has no row_id" in caplog.text
    )


def test_runs_query_by_name(spark, run, small_dir, tmp_path):
    run("query", name="top_building_classes", data=small_dir, output=tmp_path)
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), small_dir, TOP_BUILDING_CLASSES
    )


def test_stream_stops_after_processing_available_files(spark, run, small_dir, tmp_path):
    read_table(spark, small_dir, "property_sales").repartition(2).write.parquet(
        f"{tmp_path}/inbox"
    )
    run(
        "stream-monthly-sales",
        arrivals=tmp_path / "inbox",
        output=tmp_path / "job",
        files_per_batch=1,
    )
    assert_matches_sql(
        MonthlySalesStream(spark, f"{tmp_path}/job").read(),
        small_dir,
        SALES_BY_MONTH_STREAM,
    )


def test_search_status_reports_partial_progress(spark, run, tmp_path, capsys):
    search = ModelShelf(spark, str(tmp_path), "linear").search(
        "trial", lambda: [{"a": 1}, {"a": 2}], lambda _: 0.625
    )
    search.advance(max_trials=1)
    run("search-status", models=tmp_path)
    assert "|trial|2|2|1|0|1|0.625|1|" in capsys.readouterr().out.replace(" ", "")


def test_training_preserves_stored_feature_rules_and_applies_search_options(
    spark, run, small_dir, tmp_path
):
    tables = {
        "labelled": table_path(small_dir, "labeled_lots"),
        "sales": table_path(small_dir, "property_sales"),
    }
    grid = [("boosted", "n_estimators", float(rounds)) for rounds in (1, 2, 3)] + [
        ("boosted", "num_leaves", 5.0)
    ]
    create_small_dataframe(spark, grid, TABLE_SCHEMAS["search_space"]).write.parquet(
        f"{tmp_path}/grid"
    )
    run(
        "features",
        **tables,
        output=tmp_path / "features",
        min_price=300_000,
        history_years="2023,2024",
    )
    options = {
        "candidates": 2,
        "folds": 2,
        "scoring": "accuracy",
        "subsample": 100,
        "models": tmp_path / "models",
    }
    run(
        "train-boosted",
        features=tmp_path / "features",
        search_space=tmp_path / "grid",
        **options,
    )

    registry = ModelShelf(spark, f"{tmp_path}/models", "boosted")
    scorer = Scorer.load(
        spark, registry.latest(), read_table(spark, small_dir, "property_sales")
    )
    assert scorer.builder.rules == FeatureRules(SaleRules(300_000, 2024), (2023, 2024))
    assert scorer.builder.sale_summary.where(
        "last_sale_price < 300000 OR last_sale_year > 2024"
    ).isEmpty()
    assert (
        scorer.builder.build(read_table(spark, small_dir, "labeled_lots")).names
        == scorer.model.names
    )
    assert (
        json.loads(Path(registry.latest(), "model.json").read_text())["leaf_limit"] == 4
    )
    trials = (
        SearchCheckpointLog(spark, f"{registry.folder}/searches", "boosted")
        .load()
        .evaluated
    )
    assert len(trials) == 2 and all(trial.score > 0 for trial in trials)


def test_looks_up_stored_lot_profile_by_bbl(run, small_dir, spark, tmp_path, capsys):
    tables = {
        "labelled": table_path(small_dir, "labeled_lots"),
        "boroughs": table_path(small_dir, "boroughs"),
    }
    run("profile-lots", **tables, output=tmp_path)
    profile = spark.read.parquet(str(tmp_path)).first()
    run("lookup", profiles=tmp_path, bbl=f" {profile.bbl}\t")
    assert json.loads(capsys.readouterr().out) == profile.asDict()
    with pytest.raises(SystemExit, match="not found"):
        run("lookup", profiles=tmp_path, bbl="it's not a key")


def test_scoring_requires_saved_model(run, small_dir, tmp_path):
    with pytest.raises(SystemExit, match="train-boosted"):
        run(
            "score",
            lots=table_path(small_dir, "labeled_lots"),
            models=tmp_path,
            output=tmp_path / "scores",
        )


def test_paths_are_required(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["label", "--panel", "somewhere"])
    assert "--output" in capsys.readouterr().err
