"""Tests for generic operators against brute-force references, on both small-group and large-group code paths."""

import random
import statistics
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from lotlens.operators.binning import QuantileBands, with_quantile_bands
from lotlens.operators.dedupe import get_latest_per_key
from lotlens.operators.joins import join_lookup
from lotlens.operators.peers import PeerComparison, PeerGroups
from lotlens.operators.quantiles import MEDIAN, exact_quantiles
from lotlens.operators.ranking import with_position
from lotlens.operators.spreading import ensure_parallelism
from lotlens.operators.steps import add_projection_barrier, with_expensive_columns
from lotlens.storage.reports import create_small_dataframe
from lotlens.storage.workspace import write_table
from tests.support import assert_same_rows, collect_by_key, get_final_plan, settings

FRACTIONS = {
    "lowest": Fraction(0),
    "third": Fraction(1, 3),
    "median": MEDIAN,
    "highest": Fraction(1),
}


@pytest.fixture(params=["small groups", "large groups"])
def either_path(request):
    if request.param == "large groups":
        request.getfixturevalue("tiny_group_limit")


def test_quantiles_match_numpy(spark, either_path):
    rng = random.Random(3)
    groups = {
        "spread": [rng.lognormvariate(0, 20) * rng.choice([-1, 1]) for _ in range(501)],
        "within one band": [1000 + rng.random() for _ in range(400)],
        "ties": [rng.choice([-1.0, -0.0, 0.0, 2.0]) for _ in range(300)],
        "constant": [0.1] * 50,
        "extremes": [5e-324, -5e-324, 1.7e308, -1.7e308] * 5,
        "single": [7.0],
        None: [float(n) for n in range(20)],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("empty", None)] * 20
    df = create_small_dataframe(spark, rows, {"key": "string", "x": "double"})
    expected = [
        (
            key,
            len(values) + 1,
            *np.quantile(values, [float(q) for q in FRACTIONS.values()]).tolist(),
        )
        for key, values in groups.items()
    ]
    result_df = exact_quantiles(df, ["key"], "x", FRACTIONS, {"n": "count(*)"})
    assert_same_rows(
        result_df.collect(),
        [*expected, ("empty", 20, None, None, None, None)],
        tolerance=1e-300,
    )


def test_quantiles_of_empty_input_are_empty(spark, either_path):
    assert exact_quantiles(
        create_small_dataframe(spark, [], {"key": "int", "x": "double"}),
        ["key"],
        "x",
        FRACTIONS,
    ).isEmpty()


def test_positions_follow_sort_order_within_each_group(spark, either_path):
    rows = [(key, order, order % 3 + 1) for key in ("a", None) for order in range(150)]
    df = create_small_dataframe(
        spark,
        random.Random(1).sample(rows, len(rows)),
        {"key": "string", "at": "int", "n": "int"},
    )
    expected = [
        (*row, sum(n for key, order, n in rows if key == row[0] and order < row[1]))
        for row in rows
    ]
    assert_same_rows(
        with_position(df, ["key"], "at", "n", at_most=150).collect(), expected
    )


@pytest.mark.parametrize(
    ("values", "labels"),
    [
        ([1, 2, 3, 4, 5, 6, 7, 8, 9], "aaabbccdd"),
        ([0, 0, 0, 0, 0, 0, 7, 8, 9], "aaaaaaabb"),
        ([1, None, None, 9, 20], "aaaab"),
        ([5, 5, None], "aaa"),
        ([None, None], "aa"),
    ],
)
@pytest.mark.parametrize("at_most", [10, None])
def test_quantile_bands(spark, values, labels, at_most):
    df = create_small_dataframe(spark, enumerate(values), {"id": "int", "x": "double"})
    binned_df = with_quantile_bands(
        df, [QuantileBands("band", "x", tuple("abcd"))], at_most=at_most
    )
    assert binned_df.columns == ["id", "x", "band"]
    assert "".join(row.band for row in sorted(binned_df.collect())) == labels


@pytest.mark.parametrize(
    "levels",
    [[("a", "b", "c"), ("a", "b"), ("a",)], [("a", "b"), ("b", "c"), ("c",), ("a",)]],
)
def test_peer_groups_match_brute_force_reference(spark, levels):
    rng = random.Random(5)
    rows = [
        {
            "id": n,
            **{key: rng.choice([0, 0, 0, 1, 1, 2, 3, 4, None]) for key in "abc"},
            "x": rng.random(),
        }
        for n in range(400)
    ]
    expected, unmatched_rows = {row["id"]: (None, None, None) for row in rows}, rows
    for level_index, level in enumerate(levels):
        groups = defaultdict(list)
        for row in unmatched_rows:
            groups[tuple(row[key] for key in level)].append(row)
        for key, members in groups.items():
            if None not in key and len(members) >= 10:
                peer_stats = (
                    level_index,
                    len(members),
                    statistics.median(row["x"] for row in members),
                )
                expected |= {row["id"]: peer_stats for row in members}
        unmatched_rows = [
            row for row in unmatched_rows if expected[row["id"]][0] is None
        ]

    df = create_small_dataframe(
        spark,
        [row.values() for row in rows],
        {**dict.fromkeys(["id", *"abc"], "int"), "x": "double"},
    )
    result_df = PeerGroups(df, levels, {1: PeerComparison("x", 10)}).compared_rows()
    actual = collect_by_key(
        result_df.select("id", "peer_level_1", "peer_count_1", "peer_median_1"), "id"
    )
    assert {key: row[1:] for key, row in actual.items()} == expected
    assert {level for level, _, _ in expected.values()} >= {None, 0, 1, 2}


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = (
        spark.range(120_000).selectExpr("id DIV 2 AS key").groupBy("key").count()
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": 1000,
        "spark.sql.shuffle.partitions": 50,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, skew_conf):
        plan = get_final_plan(join_lookup(skewed_df, lookup_df, ["key"]))
    assert "skew=true" in plan and "Broadcast" not in plan


def test_latest_per_key_partially_deduplicates_before_shuffle(spark):
    latest_df = get_latest_per_key(
        spark.range(0, 1000, 1, 4).selectExpr("id", "id % 2 AS key"), ["key"], "id"
    )
    assert sorted(row.id for row in latest_df.collect()) == [998, 999]
    assert "Partial" in get_final_plan(latest_df).split("Exchange")[-1]


def test_filter_does_not_recompute_expensive_column(spark):
    hashed_df = with_expensive_columns(spark.range(9), {"digest": "sha1(string(id))"})
    assert (
        get_final_plan(hashed_df.where("digest > '5' AND digest < 'c'")).count("sha1(")
        == 1
    )


def test_projection_barrier_preserves_partition_count(spark):
    assert add_projection_barrier(spark.range(0, 100, 1, 7)).rdd.getNumPartitions() == 7


def test_ensure_parallelism_repartitions_only_inputs_with_few_files(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    single_file_df = write_table(spark.range(0, 1000, 1, 1), f"{tmp_path}/one")
    multi_file_df = write_table(spark.range(0, 1000, 1, n_cores), f"{tmp_path}/many")
    assert ensure_parallelism(single_file_df).rdd.getNumPartitions() == n_cores
    assert ensure_parallelism(multi_file_df) is multi_file_df
