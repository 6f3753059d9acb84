"""Deterministic, size-bounded sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 40


def uniform_draw(key: Column | str, seed: int = 0) -> Column:
    """Hash the key and seed to a deterministic, uniformly distributed value in [0, 1)."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_HASH_RANGE)) / _HASH_RANGE


def is_held_out(id_col: str, n_folds: int = 5) -> Column:
    """Return whether a row is in the holdout fold.

    Uses the CRC-32 of the id cast to a string, so other tools can reproduce the split.
    """
    return F.crc32(F.col(id_col).cast("string")) % n_folds == 0


def bounded_sample(
    df: DataFrame, key_col: str, max_rows: int, n_rows: int | None = None, seed: int = 0
) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing ``key_col``. Inputs within the limit are returned in full.

    Rows are prefiltered at the scan, so only slightly more than ``max_rows`` are sorted. Pass ``n_rows`` to avoid
    counting the input.
    """
    n_rows = df.count() if n_rows is None else n_rows
    sample_value = uniform_draw(key_col, seed)
    return (
        df.where(sample_value < (1.1 * max_rows + 100) / max(n_rows, 1))
        .orderBy(sample_value)
        .limit(max_rows)
    )
