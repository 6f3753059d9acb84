"""Parquet storage for ingested rolls, partitioned by fiscal year."""

from collections.abc import Collection
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from lotlens.ingest.rolls import LINEAGE_COLUMNS
from lotlens.operators.joins import join_lookup
from lotlens.schema import RECORD_COLUMNS, to_ddl
from lotlens.session import get_shuffle_partitions
from lotlens.storage import files
from lotlens.storage.clustered import (
    BUCKET_COLUMN,
    sort_by_bucket,
    with_small_pages,
    lookup_by_keys,
)
from lotlens.storage.reports import create_small_dataframe

SPARE_FILES = 16

# Opening a file costs about as much as reading this many bytes.
_OPEN_COST_BYTES = 4 << 20
_STORE_SCHEMA = RECORD_COLUMNS | LINEAGE_COLUMNS
_YEAR_PREFIX = "fiscal_year="


class RollStore:
    """A dataset partitioned by fiscal year. A partition is visible only after it is marked complete."""

    _layout = _STORE_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def year_folder(self, year: str) -> str:
        """Return the partition path for a fiscal year."""
        return f"{self.folder}/{_YEAR_PREFIX}{quote(year, safe=' ')}"

    def finished_years(self) -> list[str]:
        """List the years whose partitions are marked complete."""
        names = (
            name
            for name in files.list_names(self.spark, self.folder)
            if name.startswith(_YEAR_PREFIX)
        )
        years = (unquote(name.removeprefix(_YEAR_PREFIX)) for name in names)
        return [
            year
            for year in years
            if files.is_complete(self.spark, self.year_folder(year))
        ]

    def read(self, years: Collection[str] | None = None) -> DataFrame:
        """Read records and lineage columns from completed partitions, optionally filtered to ``years``."""
        return self._stored(years).select(*_STORE_SCHEMA)

    def write_years(self, records: DataFrame, years: Collection[str]) -> None:
        """Overwrite the partitions for ``years`` with ``records`` in one pass, leaving other partitions unchanged."""
        for path in map(self.year_folder, years):
            if files.exists(self.spark, path):
                # Dynamic partition overwrite only replaces partitions that receive records, so clear stale data first.
                empty_df = create_small_dataframe(self.spark, [], _STORE_SCHEMA).drop(
                    "fiscal_year"
                )
                files.create_overwrite_writer(empty_df, path, completes=False).parquet(
                    path
                )
        self._writer(records).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.folder)
        for year in years:
            files.mark_complete(self.spark, self.year_folder(year))

    def _stored(self, years: Collection[str] | None) -> DataFrame:
        paths = [
            self.year_folder(year)
            for year in self.finished_years()
            if years is None or year in years
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], self._layout)
        return (
            self.spark.read.schema(to_ddl(self._layout))
            .option("basePath", self.folder)
            .parquet(*paths)
        )

    def _writer(self, records: DataFrame) -> DataFrameWriter:
        return records.write.partitionBy("fiscal_year")


class AppendableRollStore(RollStore):
    """A roll store that supports appends. Files are clustered by bbl, so point lookups read few Parquet pages."""

    _layout = {**_STORE_SCHEMA, BUCKET_COLUMN: "int"}

    def takes_more(self, year: str) -> bool:
        """Return whether to append to a year's partition rather than rewrite it.

        A rewrite is needed if the partition is incomplete or has so many small files that opening them costs more
        than reading them.
        """
        path = self.year_folder(year)
        if not files.is_complete(self.spark, path):
            return False
        n_bytes, n_files, _ = files.fingerprint(self.spark, path)
        return (
            n_files
            <= get_shuffle_partitions(self.spark)
            + SPARE_FILES
            + n_bytes // _OPEN_COST_BYTES
        )

    def add_records(self, records: DataFrame, years: Collection[str]) -> None:
        """Idempotently append ``records`` that are not already in the completed partitions for ``years``.

        Only stored records with a matching bbl are checked for duplicates.
        """
        existing_df = lookup_by_keys(
            self._stored(years).select(*RECORD_COLUMNS, BUCKET_COLUMN),
            records.select("bbl"),
        )
        new_df = join_lookup(records, existing_df, list(RECORD_COLUMNS), "left_anti")
        self._writer(new_df).mode("append").parquet(self.folder)

    def _writer(self, records: DataFrame) -> DataFrameWriter:
        return with_small_pages(
            super()._writer(sort_by_bucket(records, "bbl", "fiscal_year"))
        )
