"""Near-duplicate detection using an exact Jaccard self-join on word n-gram sets.

Implements a grouped prefix join (Bouros et al., 2012). With shingles sorted by ascending frequency, two sets can only
be similar if their prefixes overlap. The steps are:

1. Deduplicate identical sets into one node, identified by their smallest document id.
2. Prune sets whose prefix contains only shingles that occur in no other set. This removes most sets.
3. Compute prefixes for the remaining sets and group them by prefix and size, so each group is indexed once.
4. Where many sets are similar, run one linear pass of the join to find families: sets known to be connected.
5. Partition the sets into bounded blocks, co-locating similar ones, and route each group only to blocks outside its
   family that share a prefix shingle. Then filter pairs of groups and verify the members of the remaining pairs.
6. Compute connected components over the resulting edges.

Candidates are skipped only if already connected, buckets are never capped, and document pairs are never materialized
as rows. Pairwise work is limited to sets in different families with overlapping prefixes and is spread over all tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.llm.components import connected_components
from lotlens.llm.frames import unpack_row_struct, with_struct_fields
from lotlens.llm.prefix_groups import find_similar_pairs
from lotlens.llm.shingles import shingle_sets
from lotlens.llm.tasks import map_texts, iter_text_chunks, text_or_empty
from lotlens.operators.joins import join_lookup, broadcast_if_small
from lotlens.session import get_shuffle_partitions
from lotlens.storage.workspace import (
    materialize,
    scratch_path,
    scratch_scope,
    write_table,
)

_MIN_BLOCK_SETS = 128
_DENSE_BLOCK_SETS = 256
_N_ANCHORS = 8
_COMPARISON_COLUMNS = ("node", "size", "n_prefix", "shared")


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Join settings. Two sets of ``width``-word shingles match when 100 * intersection >= ``percent`` * union.

    ``block_sets`` and ``block_shingles`` are approximate per-block limits. They affect the plan but not the result.
    """

    width: int = 5
    percent: int = 80
    block_sets: int = 2_000
    block_shingles: int = 1_000_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the similarity must be above 0 and at most 100%"
            )

    def prefix_length(self, size_col: str) -> Column:
        """Return the prefix length: one more than the maximum number of a set's shingles that a match can lack."""
        return F.expr(f"{size_col} * {100 - self.percent} div 100 + 1")


def _hash_shingle_set(shingles: np.ndarray) -> tuple[int, int]:
    """Return the 128-bit hash of a shingle set as two signed 64-bit integers."""
    return tuple(np.frombuffer(xxhash.xxh3_128_digest(shingles), "<i8").tolist())


def _compute_set_keys(texts: DataFrame, width: int) -> DataFrame:
    """Compute the ``size`` and 128-bit hash (``key``, ``key_rest``) of each document's shingle set."""

    def compute_keys(chunk: pa.Array) -> list[tuple]:
        return [
            (len(shingles), *_hash_shingle_set(shingles))
            for shingles in shingle_sets(chunk, width)
        ]

    schema = dict.fromkeys(("size", "key", "key_rest"), "bigint")
    return materialize(
        with_struct_fields(texts, map_texts("text", schema, compute_keys)).drop("text"),
        "members",
    )


def _count_exclusive_shingles(texts: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return a lower bound on the number of shingles exclusive to each ``key``.

    The bound comes from sampling the same hash range across all documents. A sample slightly over twice the prefix
    fraction prunes nearly every unique text. Sets that are not pruned simply go through the full join.
    """
    sample_percent = min(2 * (100 - config.percent) + 5, 100)
    max_hash = (2**64 - 1) * sample_percent // 100 - 2**63
    width = config.width

    def sample_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            samples = {
                _hash_shingle_set(shingles): shingles[shingles <= max_hash]
                for shingles in shingle_sets(chunk["text"], width)
            }
            keys = np.repeat(
                [key for key, _ in samples],
                [len(sample) for sample in samples.values()],
            )
            yield pa.record_batch(
                {"shingle": np.concatenate(list(samples.values())), "key": keys}
            )

    postings = texts.select("text").mapInArrow(
        sample_postings, "shingle bigint, key bigint"
    )
    key_ranges = postings.groupBy("shingle").agg(
        F.min("key").alias("key"), F.max("key").alias("last_key")
    )
    return (
        key_ranges.where("key = last_key")
        .groupBy("key")
        .agg(F.count("*").alias("n_private"))
    )


def _get_candidate_sets(
    texts: DataFrame, nodes: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return ``set_no``, ``node``, ``size`` and ``shingles`` for sets whose prefix may contain a shared shingle."""
    # Exclusive shingles are counted per 64-bit half of the hash, so the count is invalid for sets that collide on it.
    unique_keys = nodes.groupBy("key").count().where("count = 1")
    with_counts = nodes.join(
        _count_exclusive_shingles(texts, config).join(unique_keys, "key", "left_semi"),
        "key",
        "left",
    )
    is_candidate = (F.col("size") > 0) & (
        F.coalesce("n_private", F.lit(0)) < config.prefix_length("size")
    )
    candidate_keys = materialize(
        with_counts.where(is_candidate).selectExpr("node AS doc_id", "text_hash"),
        "open-sets",
    )
    width = config.width

    def compute_shingles(chunk: pa.Array) -> list[tuple]:
        return [(len(shingles), shingles) for shingles in shingle_sets(chunk, width)]

    candidates = texts.join(
        broadcast_if_small(candidate_keys), ["doc_id", "text_hash"], "left_semi"
    )
    shingled = with_struct_fields(
        candidates,
        map_texts(
            "text", {"size": "bigint", "shingles": "array<bigint>"}, compute_shingles
        ),
    )
    return materialize(
        shingled.selectExpr(
            "monotonically_increasing_id() AS set_no",
            "doc_id AS node",
            "size",
            "shingles",
        ),
        "sets",
    )


def _with_prefixes(sets: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Add each set's ``shared`` shingles, sorted by ascending frequency. The first ``n_prefix`` are in the prefix.

    Also adds the bucket key ``home``: the minimum hash of a set's frequent shingles, usually equal for near duplicates.
    """
    postings = sets.select("set_no", F.explode("shingles").alias("shingle"))
    frequencies = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("frequency"))
        .where("frequency > 1")
    )
    rarest_first = F.sort_array(
        F.collect_list(F.struct("frequency", "shingle"))
    ).shingle.alias("shared")
    shared_shingles = (
        join_lookup(postings, frequencies, ["shingle"], "inner")
        .groupBy("set_no")
        .agg(rarest_first)
    )
    prefixed = (
        sets.drop("shingles")
        .join(shared_shingles, "set_no")
        .withColumn(
            "n_prefix",
            (config.prefix_length("size") - F.col("size") + F.size("shared")).cast(
                "int"
            ),
        )
        .where("n_prefix > 0")
        .withColumn("home", F.expr("array_min(slice(shared, n_prefix, size(shared)))"))
    )
    return materialize(prefixed, "prefixes")


def _sample_anchor_sets(sets: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Select a few anchors per ``home`` bucket (fewer for large sets), ranked by descending ``n_sets``, then hash."""
    rank = F.row_number().over(
        Window.partitionBy("home").orderBy(F.desc("n_sets"), F.xxhash64("set_no"))
    )
    ranked = sets.withColumn("rank", rank).where(F.col("rank") <= _N_ANCHORS)
    return ranked.where(f"(rank - 1) * size <= {config.block_shingles // 4}").drop(
        "rank"
    )


def _find_connected_families(
    sets: DataFrame, config: JaccardJoinConfig
) -> DataFrame | None:
    """Return ``node`` and ``family`` for large groups of sets known to be connected, or None if no bucket is skewed.

    Each skewed ``home`` bucket is salted into blocks, and each block is joined only with itself and a few replicated
    anchors that connect the blocks. Local anchors come from the bucket itself. External anchors only contain its
    shingle and connect it to their own bucket. The full join finds anything this pass misses, so the choice of
    anchors affects performance but not the result.
    """
    percent = config.percent
    block_sets = min(config.block_sets, _DENSE_BLOCK_SETS)
    n_parts = F.ceil(
        F.greatest(F.count("*") / block_sets, F.sum("size") / config.block_shingles)
    )
    buckets = sets.groupBy("home").agg(
        F.count("*").alias("n_sets"), n_parts.alias("n_parts")
    )
    buckets = materialize(buckets.where(F.col("n_sets") > block_sets), "crowded-homes")
    if buckets.isEmpty():
        return None
    skewed_sets = join_lookup(sets, buckets, ["home"], "inner")
    local_anchors = materialize(_sample_anchor_sets(skewed_sets, config), "anchors")
    anchor_postings = local_anchors.selectExpr(
        "set_no", "n_sets", "size", "explode(array_remove(shared, home)) AS home"
    )
    external_anchors = _sample_anchor_sets(
        join_lookup(anchor_postings, buckets.drop("n_sets"), ["home"], "inner"), config
    )
    anchors = local_anchors.unionByName(
        external_anchors.join(
            local_anchors.select("set_no", "node", "n_prefix", "shared"), "set_no"
        )
    )
    salted = skewed_sets.withColumn(
        "block", F.expr("pmod(xxhash64(set_no), n_parts)")
    ).unionByName(
        anchors.withColumn("block", F.expr("explode(sequence(0L, n_parts - 1))"))
    )
    blocks = salted.select("home", "block", *_COMPARISON_COLUMNS).groupBy(
        "home", "block"
    )
    roots = connected_components(
        blocks.applyInArrow(
            lambda table: find_similar_pairs(table, percent), "a bigint, b bigint"
        )
    )
    large_components = (
        roots.groupBy("root")
        .count()
        .where(F.col("count") >= block_sets // 2)
        .select("root")
    )
    members = join_lookup(roots, large_components, ["root"], "left_semi").union(
        large_components.select("root", "root")
    )
    return materialize(members.toDF("node", "family"), "families")


def _with_blocks(sets: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Add ``block``, salting large ``home`` buckets to bound block size and create enough block pairs for all tasks."""
    target_parts = math.isqrt(2 * get_shuffle_partitions(sets.sparkSession))
    n_parts = F.greatest(
        F.count("*") / config.block_sets,
        F.sum("size") / config.block_shingles,
        F.least(F.count("*") / _MIN_BLOCK_SETS, F.lit(target_parts)),
    )
    large_buckets = materialize(
        sets.groupBy("home").agg(F.ceil(n_parts).alias("n_parts")).where("n_parts > 1"),
        "homes",
    )
    block = F.expr("xxhash64(home, pmod(xxhash64(set_no), coalesce(n_parts, 1)))")
    return join_lookup(sets, large_buckets, ["home"]).withColumn("block", block)


def _find_cross_family_edges(sets: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return edges connecting all similar sets, except within the same ``family``. A null family means unassigned."""
    percent = config.percent
    members = _with_blocks(sets, config).withColumn(
        "prefix", F.expr("slice(shared, 1, n_prefix)")
    )
    members = members.withColumn("group", F.xxhash64("block", "size", "prefix"))
    groups = members.groupBy("group", "block", "family", "size", "prefix").agg(
        F.count("*").alias("n_members")
    )
    postings = groups.withColumn("shingle", F.explode("prefix")).drop("prefix")
    other_postings = postings.withColumnsRenamed(
        {"block": "other_block", "family": "other_family"}
    )
    block_index = other_postings.groupBy("shingle", "other_block", "other_family").agg(
        F.sum("n_members").alias("n_holders"),
        F.min("size").alias("min_size"),
        F.max("size").alias("max_size"),
    )
    # Exclude a family's own blocks once per shingle, before the join fans out to its many groups.
    family_shingles = (
        postings.where("family IS NOT NULL").select("shingle", "family").distinct()
    )
    cross_family = join_lookup(
        block_index, family_shingles, ["shingle"], "inner"
    ).where("NOT family <=> other_family")
    routes = (
        join_lookup(
            postings,
            cross_family.unionByName(block_index, allowMissingColumns=True),
            ["shingle", "family"],
            "inner",
        )
        .where("block <> other_block OR n_holders > 1")
        .where(
            f"100 * max_size >= {percent} * size AND 100 * size >= {percent} * min_size"
        )
        .select("group", "other_block")
        .distinct()
    )
    routed = join_lookup(
        members, materialize(routes, "routes"), ["group"], "inner"
    ).selectExpr(
        "least(block, other_block) AS low",
        "greatest(block, other_block) AS high",
        "block",
        *_COMPARISON_COLUMNS,
    )
    return routed.groupBy("low", "high").applyInArrow(
        lambda table: find_similar_pairs(table, percent), "a bigint, b bigint"
    )


def _find_similarity_edges(sets: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return edges connecting all similar sets."""
    families = _find_connected_families(sets, config)
    if families is None:
        return _find_cross_family_edges(
            sets.withColumn("family", F.lit(None).cast("bigint")), config
        )
    bucket_key = F.expr("if(family IS NULL, home, xxhash64(family))")
    return _find_cross_family_edges(
        join_lookup(sets, families, ["node"]).withColumn("home", bucket_key), config
    ).union(families)


def cluster_near_duplicates(
    docs: DataFrame,
    config: JaccardJoinConfig = JaccardJoinConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its cluster) for each row.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. The similarity
    threshold is inclusive, and texts are never truncated. Null texts and texts without words have no shingles and
    match nothing. Rows with a null id match nothing and get a null component. Rows with the same id are all kept and
    share a component. Other columns are not read, and empty input produces empty output.
    """
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    members = _compute_set_keys(texts, config.width)
    distinct_sets = members.where("size > 0 AND doc_id IS NOT NULL").groupBy(
        "key", "key_rest", "size"
    )
    distinct_sets = distinct_sets.agg(
        F.min("doc_id").alias("node"),
        F.min_by("text_hash", "doc_id").alias("text_hash"),
    )
    nodes = materialize(distinct_sets, "nodes")
    with_nodes = join_lookup(
        members, nodes.select("key", "key_rest", "node"), ["key", "key_rest"]
    )
    duplicate_ids = members.groupBy("doc_id").count().where("count > 1")
    same_id_edges = join_lookup(
        with_nodes, duplicate_ids, ["doc_id"], "inner"
    ).selectExpr("doc_id AS a", "node AS b")

    path = scratch_path(docs.sparkSession, "components")
    with scratch_scope(docs.sparkSession):
        edges = _find_similarity_edges(
            _with_prefixes(_get_candidate_sets(texts, nodes, config), config), config
        )
        roots = write_table(connected_components(edges.union(same_id_edges)), path)
    with_roots = join_lookup(
        with_nodes,
        roots.withColumnRenamed("node", "member"),
        {"member": "coalesce(node, doc_id)"},
    )
    component_expr = "if(doc_id IS NULL, NULL, coalesce(root, node, doc_id))"
    return with_roots.selectExpr(
        "doc_id", "size AS n_shingles", f"{component_expr} AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: JaccardJoinConfig = JaccardJoinConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose id is null or the smallest in its :func:`cluster_near_duplicates` cluster, with all columns."""
    duplicates = (
        cluster_near_duplicates(docs, config, id_col, text_col)
        .where("doc_id <> component_id")
        .select("doc_id")
    )
    keyed = docs.select(
        F.struct("*").alias("row"), F.col(id_col).cast("bigint").alias("doc_id")
    )
    return unpack_row_struct(
        keyed.join(
            broadcast_if_small(materialize(duplicates, "copies")), "doc_id", "left_anti"
        )
    )
