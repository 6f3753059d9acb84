"""Parsing and summaries of search checkpoints, given as rows with the ``search_checkpoints`` schema."""

from pyspark.sql import DataFrame

from lotlens.functions.expressions import quoted
from lotlens.operators.dedupe import get_latest_per_key
from lotlens.operators.steps import with_expensive_columns

FAILED_SCORE = -1.0

_PARAMS_TYPE = "map<string, double>"
_STATE_SCHEMA = f"struct<candidates: array<{_PARAMS_TYPE}>, evaluated: array<struct<params: {_PARAMS_TYPE}, score: double>>>"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def _is_complete(params_expr: str) -> str:
    return f"({params_expr} IS NOT NULL AND forall(map_values({params_expr}), value -> value IS NOT NULL))"


def _canonicalize_params(params_expr: str) -> str:
    """Return SQL that makes a parameter map comparable by value. Adding 0 normalizes -0 to 0."""
    return f"array_sort(map_entries(transform_values({params_expr}, (name, value) -> value + 0D)))"


def parse_valid_checkpoints(checkpoints_df: DataFrame) -> DataFrame:
    """Return valid checkpoints with their parsed ``state``, which is null for tombstones that clear a search."""
    # from_json stops after the first value and returns partial results for malformed input. Wrapping the
    # body in an envelope with a trailing sentinel field detects whether it is exactly one complete JSON value.
    envelope = """concat('{"state":', body, ',"closed":true}')"""
    parse_expr = f"from_json({envelope}, {quoted(f'state {_STATE_SCHEMA}, closed boolean')}, {_STRICT_JSON_OPTIONS})"
    is_valid = f"""parsed.closed
        AND forall(parsed.state.candidates, candidate -> {_is_complete('candidate')})
        AND forall(parsed.state.evaluated, trial -> trial.score IS NOT NULL AND {_is_complete('trial.params')})"""
    valid_df = with_expensive_columns(checkpoints_df, {"parsed": parse_expr}).where(
        f"body IS NULL OR ({is_valid})"
    )
    return valid_df.select("model_key", "save_id", "parsed.state")


def _with_trial_summary(states_df: DataFrame) -> DataFrame:
    """Add ``is_open`` (one pending flag per candidate), ``best_score`` and ``best_trial_no``."""
    evaluated_expr = (
        f"transform(state.evaluated, trial -> {_canonicalize_params('trial.params')})"
    )
    best_score_expr = (
        f"array_max(filter(state.evaluated.score, score -> score > {FAILED_SCORE}))"
    )
    return with_expensive_columns(
        states_df, {"tried": evaluated_expr, "best_score": best_score_expr}
    ).selectExpr(
        "*",
        f"transform(state.candidates, params -> NOT array_contains(tried, {_canonicalize_params('params')})) AS is_open",
        "int(array_position(state.evaluated.score, best_score)) AS best_trial_no",
    )


def _get_latest_states(checkpoints_df: DataFrame) -> DataFrame:
    """Return the latest valid checkpoint for each search, excluding cleared searches."""
    return _with_trial_summary(
        get_latest_per_key(
            parse_valid_checkpoints(checkpoints_df), ["model_key"], "save_id"
        ).where("state IS NOT NULL")
    )


def get_pending_candidates(checkpoints_df: DataFrame) -> DataFrame:
    """Return one row per parameter of each unevaluated candidate. Failed trials count as evaluated."""
    return (
        _get_latest_states(checkpoints_df)
        .selectExpr(
            "model_key",
            "save_id",
            "is_open",
            "posexplode(state.candidates) AS (place, params)",
        )
        .where("is_open[place]")
        .selectExpr(
            "model_key",
            "place + 1 AS candidate_no",
            "explode(params) AS (param, param_value)",
            "save_id",
        )
    )


def summarize_progress(checkpoints_df: DataFrame) -> DataFrame:
    """Return each search's total, evaluated, failed and pending candidate counts, and its best trial so far."""
    return _get_latest_states(checkpoints_df).selectExpr(
        "model_key",
        "save_id",
        "size(state.candidates) AS n_candidates",
        "size(state.evaluated) AS n_evaluated",
        f"size(filter(state.evaluated.score, score -> score = {FAILED_SCORE})) AS n_failed",
        "size(array_remove(is_open, false)) AS n_remaining",
        f"coalesce(best_score, {FAILED_SCORE}) AS best_score",
        "best_trial_no",
    )


def get_final_results(checkpoints_df: DataFrame) -> DataFrame:
    """Return the latest checkpoint that completed or cleared each search, with any best ``params`` and ``score``."""
    terminal_df = _with_trial_summary(parse_valid_checkpoints(checkpoints_df)).where(
        "state IS NULL OR NOT array_contains(is_open, true)"
    )
    results_df = terminal_df.selectExpr(
        "model_key",
        "get(state.evaluated, best_trial_no - 1).params AS params",
        "best_score AS score",
        "save_id",
    )
    return get_latest_per_key(results_df, ["model_key"], "save_id")
