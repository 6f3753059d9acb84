"""Splits, folds and samples based on a seeded pseudorandom row ordering.

Rows are ordered by a hash of their key, so results are independent of input order and file layout, and a
retried task samples the same rows. The leading bits of the hash divide each stratum into evenly sized slices,
so a stratum of any size can be ranked in parallel.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotlens.functions.expressions import double, over, quoted
from lotlens.operators.joins import join_lookup
from lotlens.operators.ranking import with_position_from_offsets, compute_slice_offsets
from lotlens.schema import TARGET
from lotlens.session import get_shuffle_partitions
from lotlens.storage.workspace import materialize

SEED = 42

_SLICES_PER_PARTITION = 8
_HELPER_COLUMNS = ("draw", "position", "group_size", "quota")


@dataclass(frozen=True)
class SeededSampler:
    """Deterministic hash-based sampler for rows uniquely identified by the ``key`` columns."""

    seed: int = SEED
    key: Sequence[str] = ("row_id",)

    def shuffled(
        self,
        df: DataFrame,
        strata: Sequence[str],
        salt: str,
        quota_expr: str = "group_size",
    ) -> DataFrame:
        """Return each stratum's first ``quota_expr`` rows in hash order, with 0-based ``position`` and ``group_size``.

        ``quota_expr`` is a SQL expression over the slice offsets; slices beyond the quota are pruned before the
        shuffle. Different salts produce independent orderings.
        """
        sliced_df = self._sliced(df, salt)
        offsets_df = (
            compute_slice_offsets(sliced_df, strata)
            .selectExpr("*", f"{quota_expr} AS quota")
            .where("slice_offset < quota")
        )
        return with_position_from_offsets(
            sliced_df, offsets_df, strata, self._order
        ).where("position < quota")

    def _sliced(self, df: DataFrame, salt: str) -> DataFrame:
        n_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        hashed_df = df.selectExpr(
            "*",
            f"xxhash64({quoted(salt)}, {self.seed}L, {', '.join(self.key)}) AS draw",
        )
        return hashed_df.selectExpr(
            "*", f"shiftright(draw, {64 - (n_slices - 1).bit_length()}) AS slice_no"
        )

    @property
    def _order(self) -> str:
        return ", ".join(["draw", *self.key])

    def split(
        self, df: DataFrame, test_fraction: float = 0.2, label_col: str = TARGET
    ) -> DataFrame:
        """Add ``split``: 'test' for ``test_fraction`` of each class, rounded to the nearest row, otherwise 'train'.

        Only the keys in the slice containing each class's last test row are sorted. All rows are then compared
        with that cutoff row.
        """
        keys_df = self._sliced(df.select(label_col, *self.key), "split")
        cutoff = f"round(group_size * {double(test_fraction)}) - 1"
        boundary_df = compute_slice_offsets(keys_df, [label_col]).where(
            f"{cutoff} >= slice_offset AND {cutoff} < slice_offset + slice_size"
        )
        cutoffs_df = with_position_from_offsets(
            keys_df, boundary_df, [label_col], self._order
        ).where(f"position = {cutoff}")
        cutoffs_df = materialize(
            cutoffs_df.selectExpr(label_col, f"struct({self._order}) AS last_test_row"),
            "cuts",
        )
        joined_df = join_lookup(self._sliced(df, "split"), cutoffs_df, [label_col])
        split_expr = (
            f"IF(struct({self._order}) <= last_test_row, 'test', 'train') AS split"
        )
        return joined_df.selectExpr("*", split_expr).drop(
            "draw", "slice_no", "last_test_row"
        )

    def folds(
        self, df: DataFrame, counts: Sequence[int], label_col: str = TARGET
    ) -> DataFrame:
        """Assign stratified folds, adding a ``fold_<k>`` column with values 1 to k for each k in ``counts``."""
        fold_exprs = (f"{_fold_expr(n_folds)} AS fold_{n_folds}" for n_folds in counts)
        return (
            self.shuffled(df, [label_col], "folds")
            .selectExpr("*", *fold_exprs)
            .drop(*_HELPER_COLUMNS)
        )

    def subsample(
        self,
        df: DataFrame,
        size: int,
        n_folds: int | None = None,
        label_col: str = TARGET,
    ) -> DataFrame:
        """Return a stratified sample of exactly ``size`` rows, or all rows if there are fewer.

        Each class is within one row of its proportional allocation. If ``n_folds`` is set, also assign stratified
        folds in a ``fold`` column.
        """
        # Round the cumulative class allocation rather than each class's own, so the quotas sum to the sample size.
        total = f"sum(slice_size) {over()}"
        running_total = f"sum(slice_size) OVER (ORDER BY {label_col})"
        quota_expr = f"({size} * {running_total}) DIV {total} - ({size} * ({running_total} - group_size)) DIV {total}"
        sample_df = self.shuffled(df, [label_col], "subsample", quota_expr)
        return (
            sample_df.selectExpr("*", f"{_fold_expr(n_folds)} AS fold")
            if n_folds
            else sample_df
        ).drop(*_HELPER_COLUMNS)

    def sample(self, df: DataFrame, size: int) -> DataFrame:
        """Return a simple random sample of exactly ``size`` rows, or all rows if there are fewer."""
        return self.shuffled(df, [], "sample", str(size)).drop(*_HELPER_COLUMNS)

    def even_sample(self, df: DataFrame, size: int, strata: Sequence[str]) -> DataFrame:
        """Sample ``size`` rows round-robin across strata, so both small and large strata are represented."""
        stratum_order = f"xxhash64({self.seed}L, {', '.join(strata)}) AS turn"
        candidates_df = self.shuffled(df, strata, "even sample", str(size)).selectExpr(
            "*", stratum_order
        )
        return (
            candidates_df.orderBy("position", "turn", *strata)
            .limit(size)
            .drop("turn", *_HELPER_COLUMNS)
        )


def _fold_expr(n_folds: int) -> str:
    return f"int(position % {n_folds}) + 1"
