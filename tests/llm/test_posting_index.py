from collections import defaultdict

import numpy as np
import pytest

from lotlens.llm import queries
from lotlens.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    find_nearest_centroids,
)
from lotlens.llm.posting_index import IndexSettings, PostingIndex, filter_valid_vectors
from lotlens.llm.tables import read_corpus_table
from lotlens.storage.reports import create_small_dataframe


def embeddings(spark, vectors, vec_ids=None):
    rows = [
        (vec_id, vector, "clash", "clash")
        for vec_id, vector in zip(vec_ids or range(len(vectors)), vectors)
    ]
    schema = {
        "vec_id": "bigint",
        "embedding": "array<double>",
        "id": "string",
        "page": "string",
    }
    return create_small_dataframe(spark, rows, schema)


def collect_search_results(result_df):
    results = defaultdict(list)
    for row in sorted(result_df.collect()):
        assert row.rank == len(results[row.query_id]) + 1
        results[row.query_id].append((row.vec_id, row.score))
    return results


def recall(results, vectors, k=20):
    """Return recall@k against exact search, after validating each query's result count, order and scores."""
    hits = 0
    for query_id, neighbours in results.items():
        scores = (vectors * vectors[query_id]).sum(1)
        assert len(dict(neighbours)) == k and query_id not in dict(neighbours)
        assert neighbours == sorted(
            neighbours, key=lambda neighbour: (-neighbour[1], neighbour[0])
        )
        assert all(
            score == pytest.approx(scores[vec_id], rel=1e-12)
            for vec_id, score in neighbours
        )
        scores[query_id] = -np.inf
        hits += len(set(np.argsort(-scores, kind="stable")[:k]) & set(dict(neighbours)))
    return hits / (k * len(results))


def test_centroids_are_balanced_and_graph_search_finds_the_nearest():
    rng = np.random.default_rng(0)
    points = np.vstack([rng.normal(0, 0.1, (9000, 8)), rng.normal(3, 1, (1000, 8))])
    centroids = fit_balanced_centroids(points, 400)
    cluster_sizes = np.bincount(find_nearest_centroids(points, centroids, 1)[0][:, 0])
    assert cluster_sizes.min() >= 1 and cluster_sizes.max() <= 3 * 25
    centroid_ids, _ = CentroidGraph.of(centroids).search(points[::20], beam=16)
    assert (
        centroid_ids[:, 0]
        == find_nearest_centroids(points[::20], centroids, 1)[0][:, 0]
    ).mean() > 0.98


def test_graph_search_reaches_outlier_centroids():
    centroids = np.random.default_rng(3).normal(size=(1000, 64))
    centroids[5::100] *= 3
    assert CentroidGraph.of(centroids).search(centroids[5::100], beam=32)[0][
        :, 0
    ].tolist() == list(range(5, 1000, 100))


def test_reopened_index_probes_few_posting_lists_for_clustered_vectors(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 16)).repeat(100, axis=0) + rng.normal(
        0, 0.2, (6000, 16)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    embeddings_df = embeddings(spark, vectors.tolist())
    PostingIndex.build(embeddings_df, str(tmp_path))
    index = PostingIndex(spark, str(tmp_path))
    queries_df = embeddings_df.where("vec_id % 20 = 0")
    assert recall(collect_search_results(index.search(queries_df)), vectors) >= 0.9
    assert (
        index.postings().select("id").distinct().count()
        == 6000
        < index.postings().count()
    )
    probes = index.probes(
        filter_valid_vectors(queries_df, "vec_id", "embedding"), 20
    ).collect()
    assert (
        sum(len(row.lists) for row in probes) / 300
        < 0.1 * index.postings().select("list_no").distinct().count()
    )


def test_skewed_norms_and_duplicate_vectors_keep_high_recall_and_small_pages(
    spark, tmp_path
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 12)) * rng.lognormal(0, 0.5, (3000, 1))
    vectors[::3] = 4 * vectors[0]
    embeddings_df = embeddings(spark, vectors.tolist())
    index = PostingIndex.build(
        embeddings_df,
        str(tmp_path),
        IndexSettings(page_values=12 * 400, block_queries=50),
    )
    results = collect_search_results(
        index.search(embeddings_df.where("vec_id % 20 = 0"))
    )
    assert len(results) == 150 and recall(results, vectors) >= 0.9
    assert index.postings().groupBy("page").count().where("count > 500").isEmpty()


def test_invalid_vectors_are_excluded_and_ties_break_by_lowest_id(spark, tmp_path):
    valid = [[1.0, 0.0], [2.0, 5.0], [2.0, -5.0], [-1.0, 0.0], [-1.0, 0.0]]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0, 2.0, 3.0],
        [9.0, 9.0],
    ]
    embeddings_df = embeddings(
        spark, valid + invalid, [0, 2, 1, 3, 3, *range(4, 11), None]
    )
    results = collect_search_results(
        PostingIndex.build(embeddings_df, str(tmp_path)).search(embeddings_df)
    )
    assert sorted(results) == [0, 1, 2, 3] and results[0] == [
        (1, 2.0),
        (2, 2.0),
        (3, -1.0),
    ]


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]]])
def test_search_returns_no_rows_without_neighbours(spark, tmp_path, vectors):
    embeddings_df = embeddings(spark, vectors)
    result_df = PostingIndex.build(embeddings_df, str(tmp_path)).search(embeddings_df)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result_df.collect() == []


def test_query_meets_recall_target(spark, data_dir):
    rows = sorted(read_corpus_table(spark, data_dir, "embeddings").collect())
    results = collect_search_results(queries.nearest_neighbours(spark, data_dir))
    assert sorted(results) == [row.vec_id for row in rows if row.vec_id % 20 == 0]
    assert recall(results, np.array([row.embedding for row in rows])) >= 0.9
