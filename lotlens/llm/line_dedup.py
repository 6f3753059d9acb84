"""Cross-document line deduplication, for removing boilerplate such as menus, footers and license notices."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.llm.arrays import concat_ranges, lengths_to_row_indices
from lotlens.llm.frames import unpack_row_struct
from lotlens.llm.sorted_runs import SortedRunStore
from lotlens.llm.tasks import iter_text_chunks, text_or_empty
from lotlens.storage.workspace import scratch_path

MIN_KEY_LENGTH = 10
N_BATCHES = 4

_WHITESPACE = " \t\n\x0b\x0c\r"
_LINES_SCHEMA = "owner bigint, text_hash bigint, line_no bigint, line_hash binary"


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    """Return one row per line whose normalized key has at least ``min_length`` code points, with its 128-bit hash."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            lines = pc.split_pattern(chunk["text"], "\n")
            n_lines = lines.value_lengths().to_numpy()
            keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), _WHITESPACE))
            eligible_indices = np.flatnonzero(
                pc.utf8_length(keys).to_numpy() >= min_length
            )
            digests = map(
                xxhash.xxh3_128_digest,
                keys.take(eligible_indices).cast(pa.large_binary()).to_pylist(),
            )
            rows = chunk.select(["owner", "text_hash"]).take(
                lengths_to_row_indices(n_lines)[eligible_indices]
            )
            rows = rows.append_column(
                "line_no",
                pa.array(
                    concat_ranges(np.zeros_like(n_lines), n_lines)[eligible_indices]
                ),
            )
            yield rows.append_column("line_hash", pa.array(digests, pa.binary()))

    return texts.mapInArrow(hash_partition, _LINES_SCHEMA)


def _assign_batch(df: DataFrame, n_batches: int) -> Column:
    """Return a batch number column that range-partitions ``owner`` ids into roughly equal batches."""
    quantiles = [i / n_batches for i in range(1, n_batches)]
    bounds = df.approxQuantile("owner", quantiles, 0.01) if quantiles else []
    return sum(((F.col("owner") > bound).cast("int") for bound in bounds), F.lit(0))


def find_duplicate_lines(
    texts: DataFrame, store: SortedRunStore, batches: range, min_length: int
) -> DataFrame:
    """Per ``owner`` and ``text_hash``, collect the line numbers whose key occurs in a smaller id or earlier batch."""
    spark = texts.sparkSession
    path = scratch_path(spark, "lines")
    hashed = _hash_lines(texts, min_length).withColumn(
        "batch_no", batches.start + _assign_batch(texts, len(batches))
    )
    hashed.write.partitionBy("batch_no").parquet(path)
    lines = spark.read.schema(hashed.schema).parquet(path)
    first_seen = [
        store.admit(batch_no, lines.where(F.col("batch_no") == batch_no))
        for batch_no in batches
    ]
    # Including the owner in the join key avoids skew, even for a line that appears in a third of all documents.
    duplicates = lines.join(
        reduce(DataFrame.union, first_seen), ["line_hash", "owner"], "left_anti"
    )
    return duplicates.groupBy("owner", "text_hash").agg(
        F.collect_set("line_no").alias("dropped")
    )


def drop_duplicate_lines(
    docs: DataFrame,
    store: SortedRunStore | None = None,
    first_batch: int | None = None,
    n_batches: int = N_BATCHES,
    min_length: int = MIN_KEY_LENGTH,
    with_counts: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep each line only in the first document that contains it. ``with_counts`` adds ``n_lines`` and ``n_dropped``.

    Lines are split on line feeds and compared by a normalized key, with ASCII whitespace trimmed and A-Z lowercased.
    Lines with keys shorter than ``min_length`` code points are always kept, as are repeats within the first document.

    Documents are ingested into ``store`` in ``n_batches`` ascending id ranges, so "first" means the smallest id.
    Reuse ``store`` in later calls to deduplicate incrementally against all earlier documents, and pass the same
    ``first_batch`` to retry an interrupted call. By default, a new store is created in the shared scratch directory.

    Null or empty text counts as one empty line and is unchanged; a text with all lines removed becomes empty. Texts
    can be any length. Rows with the same id count as one document and are all kept. Rows with a null id are excluded
    from deduplication. Other columns pass through unless replaced by an added column of the same name. Empty input
    produces empty output.
    """
    spark = docs.sparkSession
    store = store or SortedRunStore(spark, scratch_path(spark, "line-runs"))
    first_batch = store.next_batch() if first_batch is None else first_batch
    key_cols = [
        F.col(id_col).cast("bigint").alias("owner"),
        F.xxhash64(text_col).alias("text_hash"),
    ]
    texts = docs.select(*key_cols, text_or_empty(text_col).alias("text")).where(
        "owner IS NOT NULL"
    )
    duplicates = find_duplicate_lines(
        texts, store, range(first_batch, first_batch + n_batches), min_length
    )

    text = F.col("row")[text_col]
    joined = docs.select(F.struct("*").alias("row"), *key_cols).join(
        duplicates, ["owner", "text_hash"], "left"
    )
    with_lines = joined.withColumn("lines", F.split(F.coalesce(text, F.lit("")), "\n"))
    retained_lines = F.expr(
        "transform(array_except(sequence(0L, size(lines) - 1), dropped), at -> lines[at])"
    )
    cleaned_text = F.when(F.col("dropped").isNull(), text).otherwise(
        F.array_join(retained_lines, "\n")
    )
    result = with_lines.select(
        F.col("row").withField(text_col, cleaned_text).alias("row"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )
    return (
        unpack_row_struct(result, "n_lines", "n_dropped")
        if with_counts
        else unpack_row_struct(result)
    )
