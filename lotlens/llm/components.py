"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a min aggregation with a map-side combine followed by a many-to-one join, so large components and
high-degree nodes are never collected in one task. The number of iterations is logarithmic in the longest path length.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lotlens.operators.joins import join_lookup
from lotlens.storage.workspace import materialize


def _with_min_neighbor(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``least``: the smallest lower-numbered neighbor of the node in ``endpoint_col``, or null if it has none."""
    return join_lookup(
        edges,
        edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")),
        {"node": endpoint_col},
    )


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, dict]:
    """Deduplicate and materialize the edges, returning them with a checksum used to detect convergence."""
    observation = Observation()
    observed = edges.distinct().observe(
        observation, F.count("*"), F.bit_xor(F.xxhash64("high", "low"))
    )
    return materialize(observed, "edges"), observation.get


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each non-root ``node`` to ``root``, the smallest node in its component."""
    edges = materialize(
        pairs.where("a <> b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        ),
        "links",
    )
    prev_checksum = None
    checksum = None if edges.isEmpty() else {}
    while checksum != prev_checksum:
        large_star = _with_min_neighbor(edges, "low").selectExpr(
            "high", "coalesce(least, low) AS low"
        )
        small_star = _with_min_neighbor(large_star, "high").selectExpr(
            "if(low = least, high, low) AS high", "least AS low"
        )
        prev_checksum, (edges, checksum) = checksum, _materialize_edges(small_star)
    return edges.selectExpr("high AS node", "low AS root")
