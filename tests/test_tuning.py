"""Tests for hyperparameter grids, resumable searches and the parameter store."""

from collections import defaultdict
from itertools import product

import pytest

from lotlens.models.boosted import DEFAULT_PARAMS
from lotlens.models.linear import LINEAR_FAMILIES
from lotlens.models.shelf import ModelShelf
from lotlens.sources.tables import read_table
from lotlens.storage import files
from lotlens.tuning import queries, saves, sql
from lotlens.tuning.default_space import default_search_space
from lotlens.tuning.grid import draw_candidates
from lotlens.tuning.search import Retune, Trial, read_search_checkpoints
from lotlens.tuning.store import ParamStore
from tests.rows import make_search_checkpoint
from tests.support import assert_matches_sql, assert_same_rows, make_table

CANDIDATES = [{"alpha": alpha} for alpha in (3.0, 1.0, 4.0, 2.0)]
SCORES = {3.0: 0.5, 1.0: 0.8, 2.0: 0.8, 8.0: 0.8, 9.0: 0.1}


class SimulatedInterrupt(BaseException):
    """Simulated interruption that a search must not treat as a failed trial."""


@pytest.fixture
def shelf(spark, tmp_path):
    return ModelShelf(spark, str(tmp_path), "test")


def make_search(registry, evaluated_alphas, stop_at=None):
    """Build a search over ``CANDIDATES`` that records each trial in ``evaluated_alphas``. The trial for alpha=4 fails."""

    def score(params):
        if params["alpha"] == stop_at:
            raise SimulatedInterrupt
        evaluated_alphas.append(params["alpha"])
        return SCORES[params["alpha"]]

    return registry.search("model", lambda: CANDIDATES, score, parallelism=1)


def test_grid_is_cartesian_product_of_param_values(spark, data_dir):
    grids = defaultdict(lambda: defaultdict(list))
    for family, param, value in sorted(
        read_table(spark, data_dir, "search_space").collect()
    ):
        grids[family][param].append(value)
    combos = {family: list(product(*grid.values())) for family, grid in grids.items()}
    expected = [
        (family, combo_no, param, value)
        for family in grids
        for combo_no, values in enumerate(combos[family], 1)
        for param, value in zip(grids[family], values)
    ]
    result_df = queries.search_grid_candidates(spark, data_dir)
    rows = result_df.collect()
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "bigint",
        "string",
        "double",
        "boolean",
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for family in grids:
        flags = {
            (row.combo_no, row.picked) for row in rows if row.model_family == family
        }
        assert len(flags) == len(combos[family]) and sum(
            picked for _, picked in flags
        ) == min(20, len(flags))


def test_candidate_sampling_depends_only_on_seed(spark, data_dir):
    search_space_df = read_table(spark, data_dir, "search_space")
    draw_args = ("linear_wide", ["alpha", "l1_ratio"])
    baseline = draw_candidates(search_space_df, *draw_args)
    assert (
        len(baseline) == 20
        and draw_candidates(search_space_df.repartition(5), *draw_args) == baseline
    )
    assert draw_candidates(search_space_df, *draw_args, seed=1) != baseline
    assert (
        len(draw_candidates(search_space_df, "linear_wide", ["alpha"], count=None)) == 8
    )
    with pytest.raises(ValueError, match="no values"):
        draw_candidates(search_space_df, "absent", ["alpha"])


def test_interrupted_search_resumes_without_repeating_trials(spark, shelf):
    evaluated_alphas = []
    with pytest.raises(SimulatedInterrupt):
        make_search(shelf, evaluated_alphas, stop_at=2.0).finish()
    assert shelf.params.get("model") is None
    # Simulate a checkpoint truncated by an interrupted write.
    files.write_text(
        spark,
        f"{shelf.folder}/searches/model/save-00000099.json",
        '{"save_id": 99, "body": "{\\"cand',
    )
    checkpoints_df = read_search_checkpoints(spark, f"{shelf.folder}/searches")
    assert_same_rows(
        saves.summarize_progress(checkpoints_df).collect(),
        [("model", 4, 4, 3, 1, 1, 0.8, 2)],
    )

    state = make_search(shelf, evaluated_alphas).finish()
    assert evaluated_alphas == [3.0, 1.0, 4.0, 2.0]
    assert [(trial.score, trial.run_no) for trial in state.evaluated] == [
        (0.5, 1),
        (0.8, 1),
        (-1, 1),
        (0.8, 2),
    ]
    assert state.best == Trial({"alpha": 1.0}, 0.8) and shelf.params.get("model") == {
        "alpha": 1.0
    }


@pytest.mark.parametrize(
    ("mode", "old", "kept", "n_searched"),
    [
        (Retune.CACHED, 9.0, 9.0, 0),
        (Retune.FORCE, 8.0, 1.0, 4),
        (Retune.SAFE, 9.0, 1.0, 4),
        (Retune.SAFE, 8.0, 8.0, 4),
    ],
)
def test_retune_policies(shelf, mode, old, kept, n_searched):
    make_search(shelf, []).advance()
    shelf.params.put("other", {"depth": 2.0})
    shelf.params.put("model", {"alpha": old})

    evaluated_alphas = []
    result = make_search(shelf, evaluated_alphas).tune(mode)
    assert (result.kept, result.n_searched, len(evaluated_alphas[:4])) == (
        {"alpha": kept},
        n_searched,
        n_searched,
    )
    assert result.old_score == (SCORES[old] if mode == Retune.SAFE else None)
    entries_df = shelf.params.entries().select("model_key", "param_value")
    assert_same_rows(entries_df.collect(), [("model", kept), ("other", 2.0)])


def test_cancelled_trial_is_retried_on_resume(spark, shelf):
    def run_cancelled_job(_):
        spark.sparkContext._jsc.sc().cancelJobGroupAndFutureJobs("doomed")
        spark.sparkContext.setJobGroup("doomed", "made up for the test")
        return spark.range(10).count()

    with pytest.raises(Exception, match="cancelled"):
        shelf.search("model", lambda: CANDIDATES[1:2], run_cancelled_job).finish()
    assert make_search(shelf, []).finish().best == Trial({"alpha": 1.0}, 0.8)


def test_unknown_params_are_logged_and_do_not_affect_sampling(spark, data_dir, caplog):
    search_space_df = read_table(spark, data_dir, "search_space")
    full_candidates = draw_candidates(
        search_space_df, "linear_wide", ["alpha", "l1_ratio"], count=3
    )
    alphas = [
        params["alpha"]
        for params in draw_candidates(
            search_space_df, "linear_wide", ["alpha"], count=3
        )
    ]
    assert alphas == list(dict.fromkeys(params["alpha"] for params in full_candidates))
    assert "no use for the parameters ['l1_ratio']" in caplog.text


def test_search_stores_no_params_when_all_trials_fail(shelf):
    with pytest.raises(RuntimeError, match="all 4 candidates"):
        shelf.search("model", lambda: CANDIDATES, lambda params: 1 / 0).tune()
    assert shelf.params.entries().isEmpty()


def test_param_store_is_independent_of_checkpoint_batching(spark, odd_dir, tmp_path):
    checkpoints_df = read_table(spark, odd_dir, "search_checkpoints")
    store = ParamStore(spark, str(tmp_path))
    for start, end in [(0, 300), (300, 700), (700, 1000), (700, 1000)]:
        store.apply_saves(
            checkpoints_df.where(f"save_id >= {start} AND save_id < {end}")
        )
    assert_matches_sql(store.entries(), odd_dir, sql.BEST_PARAMS_UPSERT)


def test_checkpoints_with_invalid_schema_are_dropped(spark):
    invalid_bodies = [
        '{"candidates": [{"a": "1"}], "evaluated": []}',
        '{"candidates": [{"a": NaN}], "evaluated": []}',
        '{"candidates": [null], "evaluated": []}',
        '{"candidates": [], "evaluated": [{"params": {"a": 1}}]}',
        '{"candidates": []}',
        '[{"candidates": [], "evaluated": []}]',
        "null",
    ]
    checkpoints_df = make_table(
        spark,
        "search_checkpoints",
        [
            make_search_checkpoint(i, "key", body)
            for i, body in enumerate(invalid_bodies)
        ],
    )
    assert saves.parse_valid_checkpoints(checkpoints_df).isEmpty()


def test_default_search_space_covers_every_model_family(spark, caplog):
    search_space_df = default_search_space(spark)
    assert [
        len(draw_candidates(search_space_df, family.name, family.tunable, None))
        for family in LINEAR_FAMILIES
    ] == [4, 4, 8]
    assert (
        len(draw_candidates(search_space_df, "boosted", DEFAULT_PARAMS)) == 6
        and "no use for" not in caplog.text
    )
