import random
import re
from itertools import combinations

import pytest

from lotlens.llm import queries, sql
from lotlens.llm.components import connected_components
from lotlens.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from lotlens.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    assert_matches_document_sql,
    documents,
    prose,
)
from tests.support import assert_same_rows, measured_work, settings

NO_BROADCAST_SETTINGS = {
    BROADCAST_LIMIT_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def brute_force_clusters(texts, config):
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^ \x09-\x0d]+", (text or "").encode().lower())
        starts = range(max(len(words) - config.width + 1, 1)) if words else ()
        shingle_sets.append(
            {tuple(words[start : start + config.width]) for start in starts}
        )
    roots = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= config.percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), root) for doc_id, root in enumerate(roots)
    ]


def families(seed):
    """Generate lightly edited copies above and below the similarity threshold, plus texts sharing only a passage."""
    rng = random.Random(seed)
    texts = []
    shared_passage = prose(seed + 1, 60)
    for group_id, group_size in enumerate([150, 30, 5, 3, 2, 2, 2]):
        base_words = prose(100 * seed + group_id, rng.randint(40, 200)).split()
        for _ in range(group_size):
            words = base_words[rng.randint(0, 3) :]
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(4)}"
            texts.append(" ".join(words))
    texts += [f"{prose(i, i % 12)} {shared_passage}" for i in range(40)]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(60)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("rules", "session"),
    [
        (JaccardJoinConfig(), {}),
        (JaccardJoinConfig(3, 90, block_sets=16), NO_BROADCAST_SETTINGS),
        (JaccardJoinConfig(1, 60, block_shingles=900), {}),
    ],
)
def test_clusters_match_brute_force(spark, rules, session):
    texts = [*families(rules.width), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "TWO\twords "]
    with settings(spark, session):
        assert sorted(
            cluster_near_duplicates(documents(spark, texts), rules).collect()
        ) == brute_force_clusters(texts, rules)


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(spark):
    nine_words = "a b c d e f g h i"
    long_text = " ".join(map(str, range(200_000)))
    cases = [
        (1, nine_words, 9, 1),
        (2, f"{nine_words} j", 10, 1),
        (3, f"{nine_words} k l", 11, 3),
        (None, nine_words, 9, None),
        (4, "x y", 2, 4),
        (6, "x y", 2, 4),
        (6, "z", 1, 4),
        (6, None, 0, 4),
        (5, "Z", 1, 4),
        (7, long_text, 200_000, 7),
        (8, f"{long_text} more", 200_001, 7),
        (9, long_text[: len(long_text) // 2].rpartition(" ")[0], 107_936, 9),
    ]
    doc_ids, texts, *_ = zip(*cases)
    result_df = cluster_near_duplicates(
        documents(spark, texts, doc_ids, COLLIDING_COLUMNS), JaccardJoinConfig(1, 90)
    )
    assert_same_rows(
        result_df.collect(), [(doc_id, *expected) for doc_id, _, *expected in cases]
    )


def test_candidates_within_a_group_are_verified_against_each_other(spark):
    texts = [f"{prose(1, 100)} {suffix}" for suffix in ("x", "y", "z")]
    assert sorted(cluster_near_duplicates(documents(spark, texts)).collect()) == [
        (i, 97, 0) for i in range(3)
    ]


def test_shuffle_volume_for_one_cluster_does_not_grow_with_block_count(spark):
    rng = random.Random(0)
    base_words = prose(1, 100).split()
    texts = []
    for i in range(3_000):
        position = rng.randrange(len(base_words))
        texts.append(
            " ".join([*base_words[:position], f"edit{i}", *base_words[position + 1 :]])
        )

    def count_shuffled_rows(block_sets):
        with measured_work(spark) as metrics:
            rows = cluster_near_duplicates(
                documents(spark, texts), JaccardJoinConfig(block_sets=block_sets)
            ).collect()
        assert [row.component_id for row in rows] == [0] * len(texts)
        return metrics.n_shuffled

    assert count_shuffled_rows(block_sets=16) - count_shuffled_rows(
        block_sets=2_000
    ) < 30 * len(texts)


def test_deduplication_keeps_lowest_id_per_cluster_with_all_columns(spark):
    texts = [prose(1, 200), prose(1, 199), prose(2, 200), None, None, prose(2, 200)]
    deduplicated_df = drop_near_duplicates(
        documents(spark, texts, [5, 4, 3, 2, 1, None], COLLIDING_COLUMNS)
    )
    assert_same_rows(
        deduplicated_df.drop("text").collect(),
        [(doc_id, *COLLIDING_COLUMNS) for doc_id in (4, 3, 2, 1, None)],
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        JaccardJoinConfig(percent=0)


def test_connected_components_resolves_long_chain_and_large_star(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7000, 7000),
    ]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(1001, 3000), 5000], 1000
    )


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_document_sql(
        queries.jaccard_classes(spark, small_dir), small_dir, sql.JACCARD_CLASSES
    )
