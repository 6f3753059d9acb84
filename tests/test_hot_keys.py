"""Data skew tests: a building class with a third of all lots must be distributed across many tasks."""

import pytest

from lotlens.operators.joins import BROADCAST_LIMIT_SETTING
from lotlens.operators.peers import PeerComparison, PeerGroups
from lotlens.operators.ranking import GROUP_LIMIT_SETTING
from lotlens.serving.peers import compare_with_peers, compute_peer_quartiles
from lotlens.storage.workspace import materialize
from tests.support import measured_work, settings

N_LOTS = 90_000
MAX_SHARE = 0.15

# Cluster thresholds for splitting skewed partitions, scaled down to the test data.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.shuffle.partitions": 24,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    GROUP_LIMIT_SETTING: 2_000,
}


def against_quartiles(lots):
    return compare_with_peers(lots, compute_peer_quartiles(lots))


def against_class_median(lots):
    return PeerGroups(
        lots, [("boro", "bldg_class"), ("boro",)], {0: PeerComparison("finacttot", 10)}
    ).compared_rows()


def against_block_median(lots):
    levels = [("boro", "bldg_class", "block"), ("boro", "bldg_class")]
    return PeerGroups(
        lots, levels, {0: PeerComparison("finacttot", 10)}
    ).compared_rows()


@pytest.fixture(scope="module")
def lots(spark):
    skewed_df = spark.range(0, N_LOTS, 1, 8).selectExpr(
        "IF(id % 3 = 0, 1, id % 5 + 1) AS boro",
        "IF(id % 3 = 0, 'K4', string(pmod(xxhash64(id), 200))) AS bldg_class",
        "id DIV 6 AS block",
        "double(pmod(xxhash64(id, 1), 900000) + 100000) AS finacttot",
        "1000D AS gross_sqft",
    )
    return materialize(skewed_df, "lots")


@pytest.mark.parametrize("broadcast_keys", [1_000, 0])
@pytest.mark.parametrize(
    "compare", [against_quartiles, against_class_median, against_block_median]
)
def test_hot_key_is_distributed_across_tasks(spark, lots, compare, broadcast_keys):
    conf = CLUSTER_LIKE_SETTINGS | {BROADCAST_LIMIT_SETTING: broadcast_keys}
    with settings(spark, conf), measured_work(spark) as metrics:
        compare(lots).write.format("noop").mode("overwrite").save()
    max_task_shares = [
        max(task_counts) / sum(task_counts)
        for task_counts in metrics.received.values()
        if sum(task_counts) > N_LOTS / 10
    ]
    assert max(max_task_shares) <= MAX_SHARE
