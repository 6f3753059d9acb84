"""Parameter grid expansion and candidate sampling.

Combinations are indexed as mixed-radix numbers with one digit per parameter of a model family. The combinations
that contain a given value can therefore be computed directly, without a cross join.
"""

import logging
from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions.expressions import over, quoted
from lotlens.operators.joins import join_lookup
from lotlens.sampling.draws import SEED

logger = logging.getLogger(__name__)

Params = dict[str, float]

MAX_CANDIDATES = 20


def expand_param_grid(search_space_df: DataFrame) -> DataFrame:
    """Return one row per model family, combination and parameter. ``combo_no`` is 1-based and follows value order."""
    param_keys = ["model_family", "param"]
    digits_df = search_space_df.selectExpr(
        "*",
        f"row_number() {over(param_keys, 'param_value')} - 1 AS digit",
        f"count(*) {over(param_keys)} AS n_values",
    )
    # A parameter cycles through its values every ``period`` combinations, repeating each value ``run`` times in a row.
    family_window = Window.partitionBy("model_family")
    radix_product = F.product(F.expr("IF(digit = 0, n_values, 1)"))
    spans = {
        "period": radix_product.over(family_window.orderBy(F.desc("param"))),
        "n_combos": radix_product.over(family_window),
    }
    return (
        digits_df.withColumns(
            {name: span.cast("bigint") for name, span in spans.items()}
        )
        .selectExpr(
            "*",
            "period DIV n_values AS run",
            "explode(sequence(0, n_combos - 1, period)) AS turn",
        )
        .selectExpr("*", "explode(sequence(1, run)) AS step")
        .selectExpr(
            "model_family",
            "turn + digit * run + step AS combo_no",
            "param",
            "param_value",
        )
    )


def with_candidate_no(
    combos_df: DataFrame, count: int | None = MAX_CANDIDATES, seed: int = SEED
) -> DataFrame:
    """Add ``candidate_no``, a combination's 1-based seeded random rank within its family, or null above ``count``."""
    order_by = f"xxhash64({seed}L, model_family, combo_no), combo_no"
    ranked_df = (
        combos_df.select("model_family", "combo_no")
        .distinct()
        .selectExpr(
            "*", f"row_number() {over(['model_family'], order_by)} AS candidate_no"
        )
    )
    sampled_df = (
        ranked_df if count is None else ranked_df.where(f"candidate_no <= {count}")
    )
    return join_lookup(combos_df, sampled_df, ["model_family", "combo_no"])


def draw_candidates(
    search_space_df: DataFrame,
    family: str,
    tunable_params: Collection[str],
    count: int | None = MAX_CANDIDATES,
    seed: int = SEED,
) -> list[Params]:
    """Sample the candidates for one model family and return them in evaluation order.

    After sampling, parameters not in ``tunable_params`` are dropped with a warning and candidates are deduplicated.
    """
    family_df = search_space_df.where(f"model_family = {quoted(family)}")
    sampled_df = with_candidate_no(expand_param_grid(family_df), count, seed).where(
        "candidate_no IS NOT NULL"
    )
    rows = sorted(sampled_df.select("candidate_no", "param", "param_value").collect())
    if ignored := sorted({param for _, param, _ in rows}.difference(tunable_params)):
        logger.warning(
            "%s has no use for the parameters %s; it knows %s",
            family,
            ignored,
            list(tunable_params),
        )
    candidates = defaultdict(dict)
    for candidate_no, param, value in rows:
        if param in tunable_params:
            candidates[candidate_no][param] = value
    if not candidates:
        raise ValueError(
            f"the search space has no values of {', '.join(tunable_params)} for {family}"
        )
    return list(
        {tuple(params.items()): params for params in candidates.values()}.values()
    )
