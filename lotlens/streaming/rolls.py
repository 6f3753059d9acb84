"""Streaming jobs that incrementally update the yearly rolls and the wide panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lotlens.functions.expressions import columns, is_in, over
from lotlens.ingest import rolls
from lotlens.ingest.roll_store import AppendableRollStore
from lotlens.panel.history import IS_PANEL_RECORD, deciding_records, build_wide_panel
from lotlens.schema import HISTORY_COLUMNS, RECORD_COLUMNS
from lotlens.sources.tables import TABLE_SCHEMAS
from lotlens.storage.batches import AppendTable, KeyedTable
from lotlens.storage.workspace import materialize, scratch_scope
from lotlens.streaming.base import StreamJob


class RollStream(StreamJob):
    """Ingests roll lines, which may arrive out of order, into one output per fiscal year.

    A micro-batch normally appends only its new records. Raw lines are retained because a year needs a full reload
    when its second file kind arrives, when a late first line changes a file's field count, or when it accumulates
    too many small files. Until that reload, an appended record keeps the source metadata it first arrived with.
    """

    source_table = "roll_lines"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._lines = AppendTable(
            spark, f"{folder}/lines", TABLE_SCHEMAS[self.source_table]
        )
        self._files = AppendTable(
            spark,
            f"{folder}/files",
            {**rolls.FILE_METADATA_SCHEMA, "batch_no": "bigint"},
        )
        self._store = AppendableRollStore(spark, self.output)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.apply_batch)

    def read(self) -> DataFrame:
        return self._store.read().select(*RECORD_COLUMNS)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Ingest a micro-batch idempotently."""
        new_lines_df = self._lines.append(batch_df, batch_id)
        self._files.append(
            rolls.describe_files(new_lines_df).selectExpr(
                "*", f"{batch_id}L AS batch_no"
            ),
            batch_id,
        )
        files_df = self._files.read(batch_id)

        def extract_records(lines_df: DataFrame, years: list[str]) -> DataFrame:
            return rolls.extract_distinct_records(
                rolls.validate_lines(
                    lines_df.where(is_in("fiscal_year", years)), files_df
                )
            )

        affected_years = _get_affected_years(files_df, batch_id)
        needs_reload = {
            year: is_stale or not self._store.takes_more(year)
            for year, is_stale in affected_years.items()
        }
        if reload_years := [year for year, reload in needs_reload.items() if reload]:
            self._store.write_years(
                extract_records(self._lines.read(batch_id), reload_years), reload_years
            )
        if append_years := [
            year for year, reload in needs_reload.items() if not reload
        ]:
            with scratch_scope(self.spark):
                self._store.add_records(
                    materialize(extract_records(new_lines_df, append_years), "records"),
                    append_years,
                )


def _get_affected_years(files_df: DataFrame, batch_id: int) -> dict[str, bool]:
    """Map each complete fiscal year affected by the batch to whether it needs a full reload."""
    is_prior_batch = f"batch_no < {batch_id}"
    old_field_count, new_field_count = (
        f"min_by(first_line_fields, IF({condition}, first_line_no, NULL)) {over(['source_file'])}"
        for condition in (is_prior_batch, "true")
    )
    years_df = (
        files_df.selectExpr(
            "*", f"{old_field_count} <> {new_field_count} AS width_changed"
        )
        .groupBy("fiscal_year")
        .agg(
            *columns(
                kinds="collect_set(file_kind)",
                old_kinds=f"collect_set(file_kind) FILTER (WHERE {is_prior_batch})",
                width_changed="count_if(width_changed) > 0",
                has_new_lines=f"NOT bool_and({is_prior_batch})",
            )
        )
    )
    return {
        row.fiscal_year: row.width_changed or not rolls.FILE_KINDS <= set(row.old_kinds)
        for row in years_df.where("has_new_lines OR width_changed").collect()
        if rolls.FILE_KINDS <= set(row.kinds)
    }


class PanelStream(StreamJob):
    """Incrementally updates the wide panel, rebuilding rows only for the lots in each micro-batch.

    Records that can affect a panel row are stored clustered by bbl, so a batch reads and shuffles only its own lots.
    """

    source_table = "assessments"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = TABLE_SCHEMAS[self.source_table]
        self._records = AppendTable(
            spark, f"{folder}/records", schema, deciding_records, cluster_by="bbl"
        )
        self._panel = KeyedTable(
            spark, self.output, schema | HISTORY_COLUMNS, ["record_id"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.where(IS_PANEL_RECORD).writeStream.foreachBatch(
            self.apply_batch
        )

    def read(self) -> DataFrame:
        return self._panel.read()

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently upsert the panel rows for the lots in a micro-batch."""
        affected_keys_df = self._records.append(batch_df, batch_id).select("bbl")
        self._panel.upsert(
            build_wide_panel(self._records.lookup(affected_keys_df, batch_id)), batch_id
        )
