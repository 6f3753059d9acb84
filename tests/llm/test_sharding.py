import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lotlens.llm import queries
from lotlens.llm.sharding import assign_shards, jump_hash, rows_to_move, write_shards
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
)
from tests.support import get_final_plan


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(0)
    shard_counts = (1, 2, 8, 9, 1000, 2**31 - 1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *range(200),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key bigint")
    for key, *shards in keys_df.select(
        "key", *(jump_hash(F.col("key"), count) for count in shard_counts)
    ).collect():
        assert shards == [reference_jump_hash(key, count) for count in shard_counts]


def test_adding_a_shard_moves_only_its_share_of_rows(spark):
    keys_df = spark.range(18_000).toDF("doc_id")
    assignments_df = keys_df.select(
        "doc_id",
        jump_hash(F.col("doc_id"), 8).alias("old"),
        jump_hash(F.col("doc_id"), 9).alias("new"),
    )
    moved_rows = assignments_df.where("old <> new").collect()
    assert {row.new for row in moved_rows} == {8} and 1_850 < len(moved_rows) < 2_150
    assert {row.doc_id for row in rows_to_move(keys_df, 8, 9).collect()} == {
        row.doc_id for row in moved_rows
    }


def test_all_edge_case_rows_are_assigned_a_slot(spark):
    texts = [*EDGE_CASE_TEXTS, "x" * 3_000_000, "same", "same"]
    doc_ids = [*range(7), None, None, 5, 5]
    result_df = assign_shards(
        documents(spark, texts, doc_ids, (*COLLIDING_COLUMNS, "Shard")), 3
    )
    rows = result_df.drop("text").collect()
    assert result_df.columns == [
        "doc_id",
        "text",
        *COLLIDING_COLUMNS,
        "shard",
        "slot",
    ] and len(rows) == len(texts)
    assert all(row.shard == reference_jump_hash(row.doc_id or 0, 3) for row in rows)
    assert_contiguous_slots(rows)
    assert_colliding_columns_preserved(result_df)
    assert assign_shards(documents(spark, []), 3).collect() == []


def test_slots_are_independent_of_input_partitioning(spark):
    keys_df = spark.range(500).toDF("doc_id")
    assert sorted(assign_shards(keys_df, 4).collect()) == sorted(
        assign_shards(keys_df.repartition(5), 4).collect()
    )


def test_sharding_by_string_key_writes_partitioned_output(spark, tmp_path):
    write_shards(
        documents(spark, [f"text {i % 20}" for i in range(100)]),
        str(tmp_path / "out"),
        4,
        key_col="text",
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert (
        output_df.count() == 100
        and output_df.select("text", "shard").distinct().count() == 20
    )


def test_rejects_shard_count_below_one(spark):
    with pytest.raises(ValueError):
        jump_hash(F.lit(1), 0)


def test_query_runs_without_python_udfs(spark, small_dir):
    result_df = queries.jump_sharding(spark, small_dir)
    assert not any(
        keyword in get_final_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    assert all(row.grown_shard in (row.shard, 8) for row in result_df.collect())
    assert_contiguous_slots(result_df.collect())
