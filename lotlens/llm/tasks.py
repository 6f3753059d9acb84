"""Helpers for running Python text processing inside Spark tasks, in chunks of bounded byte size."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lotlens.llm.arrays import iter_batch_slices
from lotlens.schema import to_ddl

CHUNK_BYTES = 4 << 20


class WorkerSingleton:
    """Lazily builds and caches a bounded-size object, such as a model or tokenizer, once per Python worker.

    The factory and the data in its closure are broadcast, so executors do not need access to the source files.
    """

    def __init__(self, spark: SparkSession, factory: Callable[[], Any]):
        self._broadcast = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self) -> Any:
        """Return this worker's instance, building it on first access."""
        cache = self._broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["recipe"])()
        return cache["built"]


def text_or_empty(text: Column | str) -> Column:
    """Apply the text normalization shared by all operators: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_text_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices covering about ``chunk_bytes`` bytes of text, releasing unused Arrow memory after each."""
    for row_slice in iter_batch_slices(pc.binary_length(texts).to_numpy(), chunk_bytes):
        yield row_slice
        pa.default_memory_pool().release_unused()


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` bytes in the ``text`` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]


def map_texts(
    text: Column | str,
    fields: Mapping[str, str],
    batch_fn: Callable[[pa.Array], Sequence[tuple]],
) -> Column:
    """Build a struct column by applying ``batch_fn`` to chunks of texts. It must return one tuple per text."""
    schema = StructType.fromDDL(to_ddl(fields))
    arrow_type = to_arrow_type(schema)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(batch_fn(texts[row_slice]), arrow_type)
            for row_slice in iter_text_slices(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(apply_in_chunks, schema)(text_or_empty(text))
