"""Hierarchical peer groups that fall back from fine to coarse keys until they reach a minimum size.

A *cell* is the set of rows with the same values for all keys. Its rows always belong to the same group, which
depends only on the row count of each cell. The hierarchy is therefore resolved on cell counts in one small shuffle,
instead of shuffling the rows once per level. Multiple comparisons, such as one per year, are computed together.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotlens.functions.expressions import aliased, case_when, columns, over, stack
from lotlens.operators.joins import join_lookup, broadcast_if_small
from lotlens.operators.quantiles import (
    MEDIAN,
    large_group_quantiles,
    small_group_quantiles,
)
from lotlens.operators.ranking import fits_one_task, get_group_limit, highest
from lotlens.session import get_shuffle_partitions
from lotlens.storage.workspace import materialize

Levels = Sequence[Sequence[str]]

# Approximate medians are exact for groups up to this size. Above it, the relative rank error is <= 1 / SKETCH_SIZE.
SKETCH_SIZE = 1000


@dataclass(frozen=True)
class PeerComparison:
    """A comparison of rows with a non-null ``ratio`` expression, in groups of at least ``min_size`` rows."""

    ratio: str
    min_size: int


def get_hierarchy_keys(levels: Levels) -> list[str]:
    """Return all hierarchy keys, most frequently used first, so that all levels can reuse one sort."""
    return [
        key
        for key, _ in Counter(key for level in levels for key in level).most_common()
    ]


def _with_group_sums(
    cells_df: DataFrame,
    keys: Sequence[str],
    exprs: Mapping[str, str],
    use_windows: bool,
) -> DataFrame:
    """Add per-group sums of ``exprs``, using window functions or a two-stage aggregation salted by ``_salt``."""
    sum_exprs = {name: f"sum({expr})" for name, expr in exprs.items()}
    if use_windows:
        return cells_df.selectExpr(
            "*",
            *(
                f"{sum_expr} {over(keys)} AS {name}"
                for name, sum_expr in sum_exprs.items()
            ),
        )
    salted_keys = [*keys, "_salt"]
    partial_sums_df = cells_df.groupBy(*salted_keys).agg(*columns(**sum_exprs))
    totals_df = partial_sums_df.selectExpr(
        *salted_keys, *(f"sum({name}) {over(keys)} AS {name}" for name in sum_exprs)
    )
    return join_lookup(
        cells_df, broadcast_if_small(materialize(totals_df, "sums")), salted_keys
    )


class PeerGroups:
    """Peer group assignments of ``rows`` for each numbered run in ``comparisons``, within each ``scope`` group.

    Each level groups the unassigned rows whose keys for that level are all non-null, and assigns the groups that
    reach the minimum size. If ``estimate`` is set, large groups use approximate instead of exact medians.
    ``at_most`` is an optional upper bound on the row count.
    """

    def __init__(
        self,
        rows: DataFrame,
        levels: Levels,
        comparisons: Mapping[int, PeerComparison],
        scope: Sequence[str] = (),
        estimate: bool = False,
        at_most: int | None = None,
    ):
        self.rows = rows
        self.levels = levels
        self.comparisons = comparisons
        self._scope = scope
        self._estimate = estimate
        self._at_most = at_most
        self._keys = [*scope, *get_hierarchy_keys(levels)]
        self._shared = [
            key
            for key in self._keys
            if key in scope or all(key in level for level in levels)
        ]
        self._masked = {
            f"group_{key}": self._key_of_group(key)
            for key in self._keys
            if key not in self._shared
        }
        self._group_keys = [
            "run",
            *self._shared,
            "peer_level",
            *self._masked,
            "peer_count",
        ]
        self._cell_hash = f"xxhash64({', '.join(self._keys)})"
        self._cells = materialize(self._walk_levels(), "peer-cells")

    def sizes(self) -> DataFrame:
        """Return ``run``, ``peer_level`` and ``n_rows`` for each group. Unassigned rows have a null level."""
        groups_df = (
            self._cells_by_run()
            .groupBy(*self._group_keys)
            .agg(*columns(n_rows="sum(n_rows)"))
        )
        return groups_df.select("run", "peer_level", "n_rows")

    def compared_rows(self) -> DataFrame:
        """Join each row to its cell's ``peer_level_<run>``, ``peer_count_<run>`` and ``peer_median_<run>``."""
        return join_lookup(self.rows, self.cell_outcomes(), self._keys)

    def cell_outcomes(self) -> DataFrame:
        """Return one row per assigned cell with its keys and its group's level, count and median for each run."""
        # Salt the join: replicate each large group's median so its cells are spread across tasks.
        n_salts = f"ceil(peer_count / {get_group_limit(self.rows.sparkSession)})"
        medians_df = self._medians().selectExpr(
            "*", f"explode(sequence(0L, {n_salts} - 1)) AS _salt"
        )
        cells_df = self._cells_by_run().where("peer_level IS NOT NULL")
        cells_df = cells_df.selectExpr(
            "*", f"pmod({self._cell_hash}, {n_salts}) AS _salt"
        )
        joined_df = join_lookup(
            cells_df, medians_df, [*self._group_keys, "_salt"], "inner"
        )
        pivot_exprs = {
            f"{stat}_{run}": f"max(IF(run = {run}, {stat}, NULL))"
            for run in self.comparisons
            for stat in ("peer_level", "peer_count", "peer_median")
        }
        return materialize(
            joined_df.groupBy(*self._keys).agg(*columns(**pivot_exprs)), "peer-medians"
        )

    def _walk_levels(self) -> DataFrame:
        """Compute each cell's row count, assigned level and peer group size for each run."""
        count_exprs = {
            f"n_rows_{run}": f"count({comparison.ratio})"
            for run, comparison in self.comparisons.items()
        }
        cells_df = self.rows.groupBy(*self._keys).agg(*columns(**count_exprs))
        use_windows = fits_one_task(cells_df.sparkSession, self._at_most)
        if not use_windows:
            cells_df = materialize(cells_df, "counted-cells")
            use_windows = fits_one_task(
                cells_df.sparkSession,
                highest(cells_df.groupBy(*self._shared).count(), "count"),
            )
        if not use_windows:
            cells_df = cells_df.selectExpr(
                "*",
                f"pmod({self._cell_hash}, {get_shuffle_partitions(cells_df.sparkSession)}) AS _salt",
            )
        elif self._shared:
            # Cells that share the coarsest keys fit in one task, so all levels can reuse one shuffle.
            cells_df = cells_df.repartition(*self._shared)

        # Assign each cell to the first level whose group reaches the minimum size.
        unassigned = {run: f"n_rows_{run}" for run in self.comparisons}
        for index, level in enumerate(self.levels):
            keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in level)
            group_keys = [
                key for key in self._keys if key in self._scope or key in level
            ]
            size_exprs = {
                f"size_{index}_{run}": f"IF({keys_not_null}, {count}, 0)"
                for run, count in unassigned.items()
            }
            if group_keys == self._keys:
                cells_df = cells_df.selectExpr("*", *aliased(size_exprs))
            else:
                cells_df = _with_group_sums(
                    cells_df, group_keys, size_exprs, use_windows
                )
            unassigned = {
                run: f"IF({self._is_taken(index, run)}, 0, {count})"
                for run, count in unassigned.items()
            }

        peer_exprs = {}
        for run in self.comparisons:
            conditions = {
                index: self._is_taken(index, run) for index in range(len(self.levels))
            }
            peer_exprs[f"peer_level_{run}"] = case_when(
                (cond, index) for index, cond in conditions.items()
            )
            peer_exprs[f"peer_count_{run}"] = case_when(
                (cond, f"size_{index}_{run}") for index, cond in conditions.items()
            )
        return cells_df.selectExpr(*self._keys, *count_exprs, *aliased(peer_exprs))

    def _is_taken(self, level_index: int, run: int) -> str:
        return f"size_{level_index}_{run} >= {max(self.comparisons[run].min_size, 1)}"

    def _key_of_group(self, key: str) -> str:
        """Build an expression that returns ``key`` if the cell's assigned level groups by it, otherwise null."""
        level_indices = ", ".join(
            str(index) for index, level in enumerate(self.levels) if key in level
        )
        return f"IF(peer_level IN ({level_indices}), {key}, NULL)"

    def _by_run(
        self, cells_df: DataFrame, value_col: str, value_exprs: Mapping[int, str]
    ) -> DataFrame:
        """Unpivot to one row per input row and run, with the cell keys, group keys and ``value_col``."""
        runs = [
            (run, f"peer_level_{run}", f"peer_count_{run}", expr)
            for run, expr in value_exprs.items()
        ]
        long_df = cells_df.selectExpr(
            *self._keys, stack(["run", "peer_level", "peer_count", value_col], runs)
        )
        return long_df.selectExpr("*", *aliased(self._masked))

    def _cells_by_run(self) -> DataFrame:
        count_cols = {run: f"n_rows_{run}" for run in self.comparisons}
        return self._by_run(self._cells, "n_rows", count_cols).where("n_rows > 0")

    def _medians(self) -> DataFrame:
        ratio_exprs = {
            run: comparison.ratio for run, comparison in self.comparisons.items()
        }
        members_df = self._by_run(
            join_lookup(self.rows, self._cells, self._keys), "ratio", ratio_exprs
        )
        members_df = members_df.where("ratio IS NOT NULL AND peer_level IS NOT NULL")
        if self._estimate:
            exact = f"median(IF(peer_count <= {SKETCH_SIZE}, ratio, NULL))"
            approx = f"approx_percentile(IF(peer_count > {SKETCH_SIZE}, ratio, NULL), 0.5, {SKETCH_SIZE})"
            return members_df.groupBy(*self._group_keys).agg(
                *columns(peer_median=f"coalesce({exact}, {approx})")
            )

        limit = get_group_limit(members_df.sparkSession)
        quantile_args = (self._group_keys, "ratio", {"peer_median": MEDIAN})
        if (
            fits_one_task(members_df.sparkSession, self._at_most)
            or highest(self._cells_by_run(), "peer_count") <= limit
        ):
            return small_group_quantiles(members_df, *quantile_args)
        members_df = materialize(
            members_df.select(*self._group_keys, "ratio"), "peer-members"
        )
        small_df = small_group_quantiles(
            members_df.where(f"peer_count <= {limit}"), *quantile_args
        )
        return small_df.unionByName(
            large_group_quantiles(
                members_df.where(f"peer_count > {limit}"), *quantile_args
            )
        )
