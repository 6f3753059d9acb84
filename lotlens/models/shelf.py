"""Storage for trained models, hyperparameter search checkpoints and best parameters."""

import hashlib
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from lotlens import __version__
from lotlens.sources.tables import table_path
from lotlens.storage import files
from lotlens.storage.batches import list_committed_versions, numbered_folder
from lotlens.storage.workspace import get_shared_folder
from lotlens.tuning.grid import Params
from lotlens.tuning.search import HyperparameterSearch, SearchCheckpointLog
from lotlens.tuning.store import ParamStore

MODEL_HOME_SETTING = "spark.lotlens.modelHome"

_TRAINING_TABLES = ("labeled_lots", "property_sales", "search_space")


class ModelShelf:
    """Versioned storage for one model type. Each training run adds a version, so a model in use is never modified."""

    def __init__(self, spark: SparkSession, model_dir: str, kind: str):
        self.spark = spark
        self.folder = f"{model_dir}/{kind}"
        self.params = ParamStore(spark, f"{self.folder}/params")

    def search(
        self,
        model_key: str,
        sample_candidates: Callable[[], list[Params]],
        score_fn: Callable[[Params], float],
        parallelism: int = 4,
    ) -> HyperparameterSearch:
        """Create a hyperparameter search for one model that resumes from any saved checkpoints."""
        checkpoint_log = SearchCheckpointLog(
            self.spark, f"{self.folder}/searches", model_key
        )
        return HyperparameterSearch(
            checkpoint_log, self.params, sample_candidates, score_fn, parallelism
        )

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield a new version directory and commit it as the latest version if the block exits without an error."""
        version_dir = numbered_folder(self.folder, "version", time.time_ns() // 1000)
        yield version_dir
        files.mark_complete(self.spark, version_dir)

    def latest(self) -> str | None:
        """Return the directory of the latest committed version, or None if there is none."""
        versions = list_committed_versions(self.spark, self.folder, "version")
        return (
            numbered_folder(self.folder, "version", versions[-1]) if versions else None
        )


def get_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Return the model directory for a data directory. The path changes whenever a training table changes.

    It is located under ``spark.lotlens.modelHome`` if set, otherwise under the shared checkpoint directory.
    """
    paths = [table_path(data_dir, name) for name in _TRAINING_TABLES]
    cache_key = repr(
        (__version__, [(path, files.fingerprint(spark, path)) for path in paths])
    )
    model_home = (
        spark.conf.get(MODEL_HOME_SETTING, None) or f"{get_shared_folder(spark)}/models"
    )
    return f"{model_home}/{hashlib.sha256(cache_key.encode()).hexdigest()[:16]}"
