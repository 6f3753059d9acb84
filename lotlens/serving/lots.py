"""Lot lookups, per-lot history and demo samples."""

from pyspark.sql import DataFrame

from lotlens.functions.expressions import over, quoted, stack
from lotlens.functions.labels import HAS_LABEL, stored_label
from lotlens.functions.text import trimmed
from lotlens.operators.dedupe import get_latest_per_key
from lotlens.operators.joins import join_lookup
from lotlens.sampling.draws import SEED, SeededSampler
from lotlens.schema import (
    ASSESSED,
    FAIR,
    HISTORY_YEARS,
    LABEL_YEARS,
    TARGET,
    UNKNOWN,
    assessed_column_name,
)
from lotlens.serving.peers import PEER_KEYS, compute_peer_quartiles
from lotlens.serving.summaries import with_borough_name
from lotlens.storage.workspace import materialize

DEMO_SIZE = 100

_DETAIL_COLUMNS = (
    "row_id",
    "boro_name",
    "bldg_class",
    "zip_code",
    "gross_sqft",
    "yrbuilt",
    ASSESSED,
    TARGET,
)


def _get_latest_records(lots_df: DataFrame, *exprs: str) -> DataFrame:
    """Deduplicate by trimmed bbl, keeping the row with the highest ``row_id``."""
    return get_latest_per_key(
        lots_df.selectExpr(f"{trimmed('bbl')} AS bbl", "row_id", *exprs),
        ["bbl"],
        "row_id",
    )


def lot_directory(lots_df: DataFrame, boroughs_df: DataFrame) -> DataFrame:
    """Build the lookup table of lot details, with one row per trimmed bbl."""
    zip_expr = f"{trimmed('zip_code')} AS zip_code"
    latest_df = _get_latest_records(
        lots_df,
        "boro",
        "bldg_class",
        zip_expr,
        "gross_sqft",
        "yrbuilt",
        ASSESSED,
        TARGET,
    )
    return with_borough_name(latest_df, boroughs_df).select("bbl", *_DETAIL_COLUMNS)


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Drop duplicate requests caused by retries."""
    return requests_df.select("request_id", "bbl_text").dropDuplicates()


def resolve_lookup_requests(
    requests_df: DataFrame, directory_df: DataFrame
) -> DataFrame:
    """Join requests to the lot directory on the user-entered bbl, which is trimmed but not otherwise normalized."""
    joined_df = join_lookup(requests_df, directory_df, {"bbl": trimmed("bbl_text")})
    return joined_df.selectExpr(
        "request_id", "row_id IS NOT NULL AS found", *_DETAIL_COLUMNS
    )


def unpivot_assessment_history(lots_df: DataFrame) -> DataFrame:
    """Unpivot assessed values to one row per lot and year, dropping null and zero values."""
    stack_expr = stack(
        ["roll_year", "assessed_value"],
        [(year, assessed_column_name(year)) for year in LABEL_YEARS],
    )
    return lots_df.selectExpr("row_id", "bbl", stack_expr).where("assessed_value <> 0")


def unpivot_status_history(lots_df: DataFrame) -> DataFrame:
    """Unpivot statuses to one row per lot and history year. Unlabelled years default to fair and are flagged."""
    stack_expr = stack(
        ["label_year", "label"], [(year, stored_label(year)) for year in HISTORY_YEARS]
    )
    return lots_df.selectExpr("row_id", "bbl", stack_expr).selectExpr(
        "row_id",
        "bbl",
        "label_year",
        f"IF(label = {quoted(UNKNOWN)}, {quoted(FAIR)}, label) AS shown_status",
        f"label <> {quoted(UNKNOWN)} AS was_labelled",
    )


def demo_lots(lots_df: DataFrame, size: int = DEMO_SIZE, seed: int = SEED) -> DataFrame:
    """Sample lots evenly across labels and boroughs, returning all their columns plus peer quartiles.

    ``quick_pick`` flags one lot per label.
    """
    eligible_df = materialize(
        _get_latest_records(lots_df, "boro", TARGET).where(HAS_LABEL), "demo-candidates"
    )
    sample_df = SeededSampler(seed).even_sample(eligible_df, size, [TARGET, "boro"])
    keys_df = sample_df.selectExpr(
        "row_id", "bbl", f"row_id = min(row_id) {over([TARGET])} AS quick_pick"
    )
    return join_lookup(
        join_lookup(lots_df.drop("bbl"), keys_df, ["row_id"], "inner"),
        compute_peer_quartiles(lots_df),
        PEER_KEYS,
    )
