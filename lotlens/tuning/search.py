"""Resumable hyperparameter searches that checkpoint after every trial."""

import json
import logging
import re
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from enum import StrEnum

from py4j.protocol import Py4JNetworkError
from pyspark.sql import DataFrame, SparkSession

from lotlens.concurrency import map_as_completed
from lotlens.schema import to_ddl
from lotlens.sources.tables import TABLE_SCHEMAS
from lotlens.storage import files
from lotlens.tuning.grid import Params
from lotlens.tuning.saves import FAILED_SCORE
from lotlens.tuning.store import ParamStore

logger = logging.getLogger(__name__)

# Spark cancellation and infrastructure errors are unrelated to the candidate, so they abort the search and leave
# the candidate pending.
_INTERRUPTION_PATTERN = re.compile(
    r"SPARK_JOB_CANCELLED|Job \d+ cancelled|SparkContext (was|has been) shut ?down|stopped SparkContext"
    r"|ExecutorLostFailure|FetchFailed|TaskResultLost|InterruptedException"
)


class Retune(StrEnum):
    """How to handle parameters that are already in the store."""

    CACHED = "cached"  # reuse stored parameters; search only if there are none
    FORCE = "force"  # discard stored parameters and search from scratch
    SAFE = "safe"  # search, but replace stored parameters only if the score strictly improves


@dataclass(frozen=True)
class Trial:
    """An evaluated candidate. ``run_no`` identifies the search run (initial or resumed) that evaluated it."""

    params: Params
    score: float
    run_no: int = 1


@dataclass
class SearchState:
    """The fixed list of candidates and the completed trials, kept in candidate order."""

    candidates: list[Params]
    evaluated: list[Trial] = field(default_factory=list)

    @property
    def remaining(self) -> list[Params]:
        """The candidates that have not been evaluated yet."""
        evaluated_params = [trial.params for trial in self.evaluated]
        return [params for params in self.candidates if params not in evaluated_params]

    @property
    def best(self) -> Trial | None:
        """The first trial with the highest score, or None if no trial succeeded."""
        successful_trials = (
            trial for trial in self.evaluated if trial.score > FAILED_SCORE
        )
        return max(successful_trials, key=lambda trial: trial.score, default=None)

    def record(self, trial: Trial) -> None:
        """Add a trial, preserving candidate order."""
        self.evaluated = sorted(
            [*self.evaluated, trial], key=lambda t: self.candidates.index(t.params)
        )


class SearchCheckpointLog:
    """The saves of one search, one small file each, so that a save cut off by a stop harms no earlier one."""

    def __init__(self, spark: SparkSession, folder: str, model_key: str):
        self.spark = spark
        self.folder = f"{folder}/{model_key}"
        self.model_key = model_key

    def save_ids(self) -> list[int]:
        """Return all checkpoint IDs in ascending order."""
        matches = (
            re.fullmatch(r"save-(\d+)\.json", name)
            for name in files.list_names(self.spark, self.folder)
        )
        return sorted(int(match[1]) for match in matches if match)

    def load(self) -> SearchState | None:
        """Load the latest readable state, or return None if there is none or the search was cleared."""
        for save_id in reversed(self.save_ids()):
            try:
                body = json.loads(
                    files.read_json(self.spark, self._path(save_id))["body"] or "null"
                )
            except ValueError:
                logger.warning("ignoring unreadable save %s", self._path(save_id))
                continue
            return body and SearchState(
                body["candidates"], [Trial(**trial) for trial in body["evaluated"]]
            )
        return None

    def save(self, state: SearchState | None) -> None:
        """Append a checkpoint. Passing None writes a tombstone that clears the search."""
        save_id = max(self.save_ids(), default=0) + 1
        checkpoint = {
            "save_id": save_id,
            "model_key": self.model_key,
            "saved_at": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%S"),
            "body": state and json.dumps(asdict(state)),
        }
        files.write_json(self.spark, self._path(save_id), checkpoint)

    def _path(self, save_id: int) -> str:
        return f"{self.folder}/save-{save_id:08d}.json"


def read_search_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Read all search checkpoints under ``folder``, using the schema that :mod:`lotlens.tuning.saves` expects."""
    reader = spark.read.schema(to_ddl(TABLE_SCHEMAS["search_checkpoints"]))
    return reader.json(folder, recursiveFileLookup=True, mode="DROPMALFORMED")


@dataclass(frozen=True)
class TuningResult:
    """The selected parameters, with the trial count, best trial and score of any previously stored parameters."""

    kept: Params
    n_searched: int = 0
    found: Trial | None = None
    old_score: float | None = None


@dataclass(frozen=True)
class HyperparameterSearch:
    """Searches for the parameters that maximize ``score``, evaluating ``parallelism`` candidates at a time."""

    log: SearchCheckpointLog
    store: ParamStore
    draw_candidates: Callable[[], list[Params]]
    score: Callable[[Params], float]
    parallelism: int = 4

    def advance(self, max_trials: int | None = None) -> SearchState:
        """Start or resume the search and evaluate the pending candidates, up to ``max_trials`` if given."""
        state = self.log.load()
        if state is None:
            state = SearchState(self.draw_candidates())
            self.log.save(state)
        run_no = max((trial.run_no for trial in state.evaluated), default=0) + 1
        pending = state.remaining[:max_trials]
        # Record trials here, not in the worker threads, so an interruption cannot mark in-flight trials as failed.
        for index, score in map_as_completed(
            self.log.spark, self._score_or_failed, pending, self.parallelism
        ):
            state.record(Trial(pending[index], score, run_no))
            self.log.save(state)
            logger.info("%s: %s scores %.4f", self.log.model_key, pending[index], score)
        return state

    def finish(self) -> SearchState:
        """Evaluate all pending candidates and store the best parameters, unless every trial failed."""
        state = self.advance()
        if state.best:
            self._keep(state.best)
        return state

    def tune(self, policy: Retune = Retune.CACHED) -> TuningResult:
        """Select and store parameters, running a search if ``policy`` requires one."""
        model_key = self.log.model_key
        stored_params = self.store.get(model_key)
        if policy == Retune.CACHED and stored_params:
            logger.info("%s: using the saved parameters %s", model_key, stored_params)
            return TuningResult(stored_params)

        if policy == Retune.FORCE:
            self.log.save(None)
            self.store.delete(model_key)
            stored_params = None
        elif (
            policy == Retune.SAFE
            and (previous_state := self.log.load())
            and not previous_state.remaining
        ):
            self.log.save(None)

        state = self.advance()
        best_trial = state.best
        n_searched = len(state.evaluated)
        old_score = (
            self._known_or_new_score(stored_params, state) if stored_params else None
        )
        if stored_params and (best_trial is None or best_trial.score <= old_score):
            return TuningResult(stored_params, n_searched, best_trial, old_score)
        if best_trial is None:
            raise RuntimeError(f"all {n_searched} candidates of {model_key} failed")
        self._keep(best_trial)
        return TuningResult(best_trial.params, n_searched, best_trial, old_score)

    def _keep(self, trial: Trial) -> None:
        self.store.put(
            self.log.model_key, trial.params, trial.score, self.log.save_ids()[-1]
        )

    def _known_or_new_score(self, params: Params, state: SearchState) -> float:
        cached_scores = [
            trial.score for trial in state.evaluated if trial.params == params
        ]
        return cached_scores[0] if cached_scores else self._score_or_failed(params)

    def _score_or_failed(self, params: Params) -> float:
        try:
            return float(self.score(params))
        except Exception as error:
            if isinstance(error, Py4JNetworkError) or _INTERRUPTION_PATTERN.search(
                str(error)
            ):
                raise
            logger.warning(
                "%s: candidate %s failed", self.log.model_key, params, exc_info=True
            )
            return FAILED_SCORE
