"""Approximate maximum inner product search over balanced posting lists (based on Chen et al., 2021).

Only the centroids and their graph are kept in memory. Each vector is stored in the posting list of its nearest
centroid, and boundary vectors are replicated to lists whose centroids are almost as close. A query searches the graph
and probes the lists whose centroid distance is within a ratio of the nearest one, so easy queries read fewer lists than
hard ones. The beam width and distance ratio are tuned against brute-force results when the index is built.

Inner product search is reduced to nearest-neighbour search by adding a component that puts all vectors on one sphere.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.llm.arrays import (
    to_list_array,
    iter_batch_slices,
    flatten_lists,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from lotlens.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    find_nearest_centroids,
)
from lotlens.llm.list_scan import TopKSelector, vectors_to_matrix, scan_page
from lotlens.llm.samples import bounded_sample
from lotlens.llm.tasks import WorkerSingleton
from lotlens.session import get_shuffle_partitions
from lotlens.storage import files
from lotlens.storage.reports import create_small_dataframe
from lotlens.storage.workspace import materialize, scratch_scope, write_table

logger = logging.getLogger(__name__)

_MIN_BEAM_WIDTH = 32
_MIN_SAMPLE_PER_LIST = 8
_MERGED_PAGES = 1_024
_PAGE_RESULTS_SCHEMA = "id bigint, page bigint, ids array<bigint>, scores array<double>"
_RESULTS_SCHEMA = {
    "query_id": "bigint",
    "rank": "int",
    "vec_id": "bigint",
    "score": "double",
}


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building an index.

    Centroids are fitted on at most ``sample_rows`` vectors and target ``list_rows`` vectors each, if the sample is
    large enough. A vector is assigned to up to ``max_replicas`` lists within ``replica_ratio`` of its minimum squared
    distance. Search is tuned to reach ``target_recall`` of the ``k`` true neighbours of ``tuning_queries`` sampled
    vectors. Each task holds at most about ``page_values`` posting vector components and ``block_queries`` queries.
    """

    sample_rows: int = 50_000
    list_rows: int = 64
    max_replicas: int = 6
    replica_ratio: float = 1.25
    k: int = 20
    target_recall: float = 0.97
    tuning_queries: int = 256
    page_values: int = 1 << 21
    block_queries: int = 8_192


@dataclass(frozen=True)
class TuningResult:
    """Build-time measurements: vector dimension and maximum norm, tuned beam width and distance ratio, and recall."""

    dimension: int = 0
    max_norm: float = 1.0
    beam: int = _MIN_BEAM_WIDTH
    ratio: float = 1.0
    recall: float = 1.0


def filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector``, dropping null ids and vectors that are null, zero, or have null/non-finite values.

    Valid rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    vectors = df.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")
    )
    is_finite = "forall(vector, value -> coalesce(abs(value) < double('inf'), false))"
    valid_vectors = vectors.where(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, value -> value <> 0)"
    )
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _project_to_unit_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(1), 0))]
    )


@dataclass(frozen=True)
class _Router:
    """Routes queries to nearby posting lists. ``n_own`` is the number of vectors per list, excluding replicas."""

    graph: CentroidGraph
    n_own: np.ndarray
    k: int

    def near_lists(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lists found by graph search for each query, nearest first, and their distance ratios.

        Ratios are relative to the first list at which the cumulative count guarantees k other vectors, usually the
        nearest. A nearly empty list around the query itself gives no indication of the distance to its neighbours.
        """
        unit_queries = np.pad(
            queries / np.linalg.norm(queries, axis=1, keepdims=True), ((0, 0), (0, 1))
        )
        list_ids, distances = self.graph.search(
            unit_queries, max(beam_width, self.k + 1)
        )
        is_needed = self.n_own[list_ids].cumsum(1) - self.n_own[list_ids] <= self.k
        return list_ids, distances / distances.max(
            1, keepdims=True, where=is_needed, initial=1e-30
        )


def _assign_posting_lists(
    vectors: DataFrame, graph: WorkerSingleton, max_norm: float, settings: IndexSettings
) -> DataFrame:
    """Add a ``lists`` column with the posting lists each vector is assigned to, nearest first."""
    max_replicas = settings.max_replicas
    ratio = settings.replica_ratio

    def assign_lists(column: pa.Array) -> pa.Array:
        points = _project_to_unit_sphere(
            vectors_to_matrix(pa.table({"vector": column})), max_norm
        )
        list_ids, distances = find_nearest_centroids(
            points, graph.get().centroids, max_replicas
        )
        is_assigned = distances <= ratio * distances[:, :1]
        return to_list_array(
            list_ids[is_assigned], lengths_to_offsets(is_assigned.sum(1))
        )

    return vectors.withColumn(
        "lists", F.arrow_udf(assign_lists, "array<bigint>")("vector")
    )


def _find_exact_neighbours(assigned: DataFrame, queries: pa.Table, k: int) -> pa.Table:
    """Search a small query set by brute force and return ``query_row`` and ``lists`` for each true neighbour."""
    shared_queries = WorkerSingleton(assigned.sparkSession, lambda: queries)

    def find_batch_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            selector = TopKSelector(shared_queries.get(), batch, k)
            selector.compare(
                np.arange(len(shared_queries.get())), np.arange(len(batch))
            )
            query_rows, rows, scores = selector.best()
            top_k = batch.select(["id", "lists"]).take(rows)
            yield top_k.append_column("query_row", pa.array(query_rows)).append_column(
                "score", pa.array(scores)
            )

    candidates = assigned.mapInArrow(
        find_batch_top_k,
        "id bigint, lists array<bigint>, query_row bigint, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_row").orderBy(F.desc("score"), "id")
    )
    return (
        candidates.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_row", "lists")
        .toArrow()
    )


def _tune_search_params(
    router: _Router, queries: np.ndarray, ground_truth: pa.Table, target_recall: float
) -> tuple[int, float, float]:
    """Return the smallest beam width, then the smallest ratio, that reach the target recall, and the actual recall."""
    list_ids, offsets = flatten_lists(ground_truth["lists"])
    query_rows = ground_truth["query_row"].to_numpy()[
        lengths_to_row_indices(np.diff(offsets))
    ]
    beam_width = _MIN_BEAM_WIDTH // 2
    ratio = math.inf
    min_ratios = np.ones(1)
    while ratio == math.inf:
        beam_width *= 2
        ratios = np.full((len(queries), len(router.n_own)), np.inf)
        np.put_along_axis(ratios, *router.near_lists(queries, beam_width), axis=1)
        min_ratios = (
            np.minimum.reduceat(ratios[query_rows, list_ids], offsets[:-1])
            if len(list_ids)
            else min_ratios
        )
        ratio = max(float(np.quantile(min_ratios, target_recall, method="higher")), 1.0)
    return beam_width, ratio, float(np.mean(min_ratios <= ratio))


def _directory(assigned: DataFrame, centroids: np.ndarray, page_rows: int) -> pa.Table:
    """Build a table of each list's centroid, non-replica vector count and page range. Short lists share a page."""
    entries = assigned.select(F.posexplode("lists").alias("place", "list_no"))
    counts = (
        entries.groupBy("list_no")
        .agg(F.count("*"), F.count_if(F.col("place") == 0))
        .toArrow()
    )
    list_ids, *count_columns = (column.to_numpy() for column in counts.columns)
    sizes, n_own = (
        np.bincount(list_ids, count, len(centroids)).astype(np.int64)
        for count in count_columns
    )
    page_rows = max(
        min(page_rows, sizes.sum() // get_shuffle_partitions(assigned.sparkSession)), 1
    )
    n_pages = np.maximum(-(-sizes // page_rows), 1)
    first_pages = np.zeros_like(sizes)
    next_page = 0
    for list_slice in iter_batch_slices(sizes, page_rows):
        first_pages[list_slice] = next_page
        next_page += n_pages[list_slice].max()
    columns = {
        "list_no": np.arange(len(sizes)),
        "n_own": n_own,
        "first_page": first_pages,
        "n_pages": n_pages,
    }
    return pa.table(columns | {"vector": pa.array(list(centroids))})


def _build_list_page_lookup(spark: SparkSession, directory: pa.Table) -> DataFrame:
    """Build a broadcast list-to-page lookup. It has one row per centroid, so its size is bounded by the sample size."""
    return F.broadcast(
        spark.createDataFrame(directory.select(["list_no", "first_page", "n_pages"]))
    )


def _write_index(
    vectors: DataFrame, path: str, settings: IndexSettings
) -> TuningResult:
    spark = vectors.sparkSession
    norm = F.expr(
        "sqrt(aggregate(vector, 0D, (total, value) -> total + double(value) * value))"
    )
    dimension_stats = vectors.groupBy(F.size("vector").alias("dimension")).agg(
        F.count("*").alias("n_rows"), F.max(norm)
    )
    if not (
        most_common := dimension_stats.orderBy(F.desc("n_rows"), "dimension").first()
    ):
        return TuningResult()
    dimension, n_rows, max_norm = most_common
    vectors = vectors.where(F.size("vector") == dimension)

    sample = np.unique(
        vectors_to_matrix(
            bounded_sample(vectors, "id", settings.sample_rows, n_rows).toArrow()
        ),
        axis=0,
    )
    n_lists = max(
        min(n_rows // settings.list_rows, len(sample) // _MIN_SAMPLE_PER_LIST), 1
    )
    graph = CentroidGraph.of(
        fit_balanced_centroids(_project_to_unit_sphere(sample, max_norm), n_lists)
    )
    assigned = materialize(
        _assign_posting_lists(
            vectors, WorkerSingleton(spark, lambda: graph), max_norm, settings
        ),
        "assigned",
    )

    directory = _directory(assigned, graph.centroids, settings.page_values // dimension)
    write_table(spark.createDataFrame(directory).coalesce(1), f"{path}/lists")
    postings = assigned.withColumn("list_no", F.explode("lists")).join(
        _build_list_page_lookup(spark, directory), "list_no"
    )
    postings = postings.selectExpr(
        "first_page + pmod(xxhash64(id), n_pages) AS page", "list_no", "id", "vector"
    )
    write_table(
        postings.repartition("page").sortWithinPartitions("page", "list_no"),
        f"{path}/postings",
    )

    queries = bounded_sample(
        vectors, "id", settings.tuning_queries, n_rows, seed=1
    ).toArrow()
    ground_truth = _find_exact_neighbours(assigned, queries, settings.k)
    router = _Router(graph, directory["n_own"].to_numpy(), settings.k)
    return TuningResult(
        dimension,
        max_norm,
        *_tune_search_params(
            router, vectors_to_matrix(queries), ground_truth, settings.target_recall
        ),
    )


class PostingIndex:
    """A persisted index: Parquet tables for the postings and the list directory, plus a JSON settings file."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        metadata = files.read_json(spark, f"{path}/index.json")
        self.settings = IndexSettings(**metadata["settings"])
        self.tuning = TuningResult(**metadata["tuning"])

    @classmethod
    def build(
        cls,
        df: DataFrame,
        path: str,
        settings: IndexSettings = IndexSettings(),
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> "PostingIndex":
        """Index the vectors from :func:`filter_valid_vectors` with the most common dimension. There may be none."""
        with scratch_scope(df.sparkSession):
            tuning = _write_index(
                materialize(filter_valid_vectors(df, id_col, vector_col), "vectors"),
                path,
                settings,
            )
        logger.info("index at %s: %s", path, tuning)
        metadata = {"settings": asdict(settings), "tuning": asdict(tuning)}
        files.write_json(df.sparkSession, f"{path}/index.json", metadata)
        return cls(df.sparkSession, path)

    def postings(self) -> DataFrame:
        """Read ``page``, ``list_no``, ``id`` and ``vector`` for every stored vector, including replicas."""
        return self._spark.read.parquet(f"{self._path}/postings")

    def probes(self, queries: DataFrame, k: int) -> DataFrame:
        """Return one row per (``id``, ``vector``) query and ``page`` to read, with the ``lists`` to probe there."""
        directory = (
            self._spark.read.parquet(f"{self._path}/lists").toArrow().sort_by("list_no")
        )
        router = _Router(
            CentroidGraph.of(vectors_to_matrix(directory)),
            directory["n_own"].to_numpy(),
            k,
        )
        shared_router = WorkerSingleton(self._spark, lambda: router)
        tuning = self.tuning

        def select_lists(column: pa.Array) -> pa.Array:
            list_ids, ratios = shared_router.get().near_lists(
                vectors_to_matrix(pa.table({"vector": column})), tuning.beam
            )
            should_probe = ratios <= tuning.ratio
            return to_list_array(
                list_ids[should_probe], lengths_to_offsets(should_probe.sum(1))
            )

        list_probes = queries.select(
            "id",
            F.explode(F.arrow_udf(select_lists, "array<bigint>")("vector")).alias(
                "list_no"
            ),
        )
        page_probes = list_probes.join(
            _build_list_page_lookup(self._spark, directory), "list_no"
        )
        page_probes = page_probes.withColumn(
            "page", F.expr("explode(sequence(first_page, first_page + n_pages - 1))")
        )
        return page_probes.groupBy("id", "page").agg(
            F.collect_list("list_no").alias("lists")
        )

    def search(
        self,
        df: DataFrame,
        k: int | None = None,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return the top ``k`` found per query: ``query_id``, 1-based ``rank``, ``vec_id`` and the exact ``score``.

        Results exclude the query's own id, include all other vectors if there are at most ``k``, and break ties by id.
        Queries are validated and deduplicated by :func:`filter_valid_vectors`, and skipped unless they match the index
        dimension. Other columns are not read, and empty input or an empty index produces empty output.
        """
        k, dimension = k or self.settings.k, self.tuning.dimension
        if not dimension:
            return create_small_dataframe(self._spark, [], _RESULTS_SCHEMA)
        queries = materialize(
            filter_valid_vectors(df, id_col, vector_col).where(
                F.size("vector") == dimension
            ),
            "queries",
        )
        probes = materialize(self.probes(queries, k), "probes")

        # Salt hot pages to limit skew: each copy of a page is cogrouped with a bounded block of queries.
        n_blocks = F.ceil(F.count("*") / self.settings.block_queries)
        block_counts = materialize(
            probes.groupBy("page").agg(n_blocks.alias("n_blocks")), "demand"
        )
        page_queries = probes.join(block_counts, "page").join(queries, "id")
        page_queries = page_queries.selectExpr(
            "page", "pmod(xxhash64(id), n_blocks) AS block", "id", "vector", "lists"
        )
        pages = self.postings().join(block_counts, "page")
        pages = pages.selectExpr(
            "page",
            "explode(sequence(0L, n_blocks - 1)) AS block",
            "list_no",
            "id",
            "vector",
        )
        cogrouped = pages.groupBy("page", "block").cogroup(
            page_queries.groupBy("page", "block")
        )
        page_results = cogrouped.applyInArrow(
            lambda page, block: scan_page(page, block, k), _PAGE_RESULTS_SCHEMA
        )

        candidate_expr = "named_struct('loss', -score, 'vec_id', id)"
        with_replicas = F.slice(
            F.sort_array(F.flatten(F.collect_list("best"))),
            1,
            k * self.settings.max_replicas,
        )
        top_k = F.slice(F.array_distinct(with_replicas), 1, k).alias("best")
        return (
            page_results.withColumn(
                "best",
                F.expr(f"zip_with(scores, ids, (score, id) -> {candidate_expr})"),
            )
            .groupBy("id", F.expr(f"page div {_MERGED_PAGES}"))
            .agg(top_k)
            .groupBy("id")
            .agg(top_k)
            .select("id", F.posexplode("best"))
            .selectExpr(
                "id AS query_id", "pos + 1 AS rank", "col.vec_id", "-col.loss AS score"
            )
        )
