"""Sharding by jump consistent hashing (Lamping and Veach, 2014), implemented with Spark built-in functions.

Each key seeds a pseudorandom sequence of jumps to increasing shard numbers and is assigned the last one below the
shard count. No hash ring or lookup table is needed, and growing from n to n + 1 shards moves 1 / (n + 1) of the keys,
all of them to the new shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lotlens.llm.frames import unpack_row_struct, with_hashed_position
from lotlens.storage import files

# Multiplier of the 64-bit linear congruential generator used in the paper.
_LCG_MULTIPLIER = 2862933555777941757
# A key jumps about ln(n) times. Even with 2**31 shards, the probability of exceeding this limit is below 1e-30.
_MAX_JUMPS = 96
_LIMB_BITS = 22


def _next_state(state: Column) -> Column:
    """Compute ``state * _LCG_MULTIPLIER + 1`` modulo 2**64, using three limbs to avoid overflow errors in ANSI mode."""
    mask = (1 << _LIMB_BITS) - 1
    state_limbs = [
        F.shiftrightunsigned(state, _LIMB_BITS * i).bitwiseAND(mask) for i in range(3)
    ]
    multiplier_limbs = [_LCG_MULTIPLIER >> _LIMB_BITS * i & mask for i in range(3)]
    result, carry = F.lit(0), F.lit(1)
    for limb_index in range(3):
        total = sum(
            (
                state_limbs[i] * multiplier_limbs[limb_index - i]
                for i in range(limb_index + 1)
            ),
            carry,
        )
        result = result.bitwiseOR(
            F.shiftleft(total.bitwiseAND(mask), _LIMB_BITS * limb_index)
        )
        carry = F.shiftright(total, _LIMB_BITS)
    return result


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the zero-based shard for a 64-bit key, matching the published algorithm. Null keys are treated as 0."""
    if not 0 < n_shards < 1 << 31:
        raise ValueError(
            f"the number of shards must be from 1 to 2**31 - 1, not {n_shards}"
        )

    def advance_state(state: Column, shard: Column) -> Column:
        return F.struct(
            _next_state(state).alias("state"), shard.cast("bigint").alias("shard")
        )

    def jump(acc: Column, _: Column) -> Column:
        next_shard = F.floor(
            (acc.shard + 1)
            * (F.lit(float(1 << 31)) / (F.shiftrightunsigned(acc.state, 33) + 1))
        )
        return F.when(
            next_shard < n_shards, advance_state(acc.state, next_shard)
        ).otherwise(acc)

    initial = advance_state(F.coalesce(key.cast("bigint"), F.lit(0)), F.lit(0))
    return F.aggregate(
        F.array_repeat(F.lit(0), min(n_shards - 1, _MAX_JUMPS)), initial, jump
    ).shard.cast("int")


def _stable_key(docs: DataFrame, key_col: str) -> Column:
    """Return integer keys unchanged and hash keys of any other type."""
    is_integer = isinstance(docs.select(key_col).schema[0].dataType, IntegralType)
    return F.col(key_col) if is_integer else F.xxhash64(key_col)


def assign_shards(docs: DataFrame, n_shards: int, key_col: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot`` columns, where ``slot`` is a contiguous zero-based row index within the shard.

    The shard depends only on the key and the shard count, so texts may be null or of any length. Rows with equal keys,
    including nulls, get the same shard and adjacent slots. Slots are numbered in slices, so no task holds an entire
    shard. Existing ``shard`` and ``slot`` columns are replaced, other columns are preserved, and empty input produces
    empty output.
    """
    keyed_df = docs.select(
        F.struct("*").alias("row"), _stable_key(docs, key_col).alias("key")
    )
    sharded_df = with_hashed_position(
        keyed_df.withColumn("shard", jump_hash(F.col("key"), n_shards)), "shard", "key"
    )
    return unpack_row_struct(
        sharded_df.withColumnRenamed("position", "slot"), "shard", "slot"
    )


def rows_to_move(
    docs: DataFrame, n_shards: int, new_n_shards: int, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows reassigned when scaling from ``n_shards`` up to ``new_n_shards``, with their new ``shard``."""
    return docs.withColumn(
        "shard", jump_hash(_stable_key(docs, key_col), new_n_shards)
    ).where(F.col("shard") >= n_shards)


def write_shards(
    docs: DataFrame, path: str, n_shards: int, key_col: str = "doc_id"
) -> None:
    """Write the output of :func:`assign_shards` as Parquet partitioned by shard, with many tasks writing each shard."""
    files.create_overwrite_writer(
        assign_shards(docs, n_shards, key_col), path
    ).partitionBy("shard").parquet(path)
