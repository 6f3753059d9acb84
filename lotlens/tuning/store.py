"""Persistent store of the best parameters found so far for each model key."""

import threading

from pyspark.sql import DataFrame, SparkSession

from lotlens.functions.expressions import quoted
from lotlens.storage.batches import KeyedTable
from lotlens.storage.reports import create_small_dataframe
from lotlens.tuning.grid import Params
from lotlens.tuning.saves import get_final_results

_STORE_SCHEMA = {
    "model_key": "string",
    "params": "map<string, double>",
    "score": "double",
    "save_id": "bigint",
}


class ParamStore:
    """A persisted table with one entry per model key. A missing table reads as empty; null params delete an entry."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._table = KeyedTable(
            spark, folder, _STORE_SCHEMA, ["model_key"], snapshot_every=1
        )
        self._writing = threading.Lock()

    def entries(self) -> DataFrame:
        """Return one row per model key and parameter, with the best score and the ID of its source checkpoint."""
        return self._table.read().selectExpr(
            "model_key", "explode(params) AS (param, param_value)", "score", "save_id"
        )

    def get(self, model_key: str) -> Params | None:
        """Return the stored parameters for ``model_key``, or None if there are none."""
        params_df = self.entries().where(f"model_key = {quoted(model_key)}")
        return {row.param: row.param_value for row in params_df.collect()} or None

    def put(
        self,
        model_key: str,
        params: Params,
        score: float | None = None,
        save_id: int | None = None,
    ) -> None:
        """Upsert the entry for ``model_key``."""
        self._merge(
            create_small_dataframe(
                self.spark, [(model_key, params, score, save_id)], _STORE_SCHEMA
            )
        )

    def delete(self, model_key: str) -> None:
        """Delete the entry for ``model_key``."""
        self._merge(
            create_small_dataframe(
                self.spark, [(model_key, None, None, None)], _STORE_SCHEMA
            )
        )

    def apply_saves(self, checkpoints_df: DataFrame) -> None:
        """Merge a batch of search checkpoints, upserting completed searches and deleting cleared ones."""
        self._merge(get_final_results(checkpoints_df))

    def _merge(self, updates_df: DataFrame) -> None:
        with self._writing:
            self._table.upsert(updates_df)
