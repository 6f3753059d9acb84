"""Denormalized lot profiles for the lookup page, with one row per lot."""

from pyspark.sql import DataFrame, Row, SparkSession

from lotlens.functions.expressions import aliased, quoted
from lotlens.functions.labels import stored_label
from lotlens.functions.text import trimmed
from lotlens.operators.dedupe import get_latest_per_key
from lotlens.schema import (
    ASSESSED,
    FAIR,
    HISTORY_YEARS,
    LABEL_YEARS,
    TARGET,
    assessed_column_name,
)
from lotlens.serving.peers import (
    QUARTILES,
    compute_peer_quartiles,
    with_peer_comparison,
)
from lotlens.serving.summaries import with_borough_name
from lotlens.storage.workspace import materialize, write_table

_BUILDING_COLUMNS = ("gross_sqft", "yrbuilt", "units", "num_bldgs", "bld_story")
_PEER_METRIC_COLUMNS = (
    "peer_size",
    *QUARTILES,
    "value_per_sqft",
    "pct_vs_median",
    "standing",
)


def profile_lots(lots_df: DataFrame, boroughs_df: DataFrame) -> DataFrame:
    """Build one profile per trimmed bbl from the row with the highest ``row_id``.

    A profile contains building attributes, the label, value history, yearly statuses and peer metrics. The history
    omits null and zero values, and unlabelled years default to fair. Peer metrics are null for lots without a
    building class or a positive value. Peer statistics are computed before deduplication, so all rows of a bbl count.
    """
    structs = ", ".join(
        f"named_struct('year', {year}, 'amount', {assessed_column_name(year)})"
        for year in LABEL_YEARS
    )
    history_expr = f"filter(array({structs}), point -> point.amount <> 0)"
    series_exprs = {
        "history_years": f"{history_expr}.year",
        "history_values": f"{history_expr}.amount",
        "statuses": f"array({', '.join(stored_label(year, FAIR) for year in HISTORY_YEARS)})",
    }
    key_exprs = {name: trimmed(name) for name in ("bbl", "zip_code")}
    projected_df = lots_df.selectExpr(
        "row_id",
        "boro",
        "bldg_class",
        *_BUILDING_COLUMNS,
        ASSESSED,
        TARGET,
        *aliased(key_exprs | series_exprs),
    )
    stats_df = materialize(compute_peer_quartiles(lots_df), "peer-stats")
    enriched_df = with_borough_name(
        with_peer_comparison(
            get_latest_per_key(projected_df, ["bbl"], "row_id"), stats_df
        ),
        boroughs_df,
    )
    base_cols = ("bbl", "row_id", "boro_name", "bldg_class", "zip_code")
    return enriched_df.select(
        *base_cols, *_BUILDING_COLUMNS, TARGET, *series_exprs, *_PEER_METRIC_COLUMNS
    )


def write_profiles(
    lots_df: DataFrame, boroughs_df: DataFrame, output_path: str
) -> DataFrame:
    """Write and return the profiles. Each file is sorted by bbl so a point lookup reads one Parquet page per file."""
    return write_table(
        profile_lots(lots_df, boroughs_df).sortWithinPartitions("bbl"), output_path
    )


def find_profile(spark: SparkSession, path: str, bbl_text: str) -> Row | None:
    """Return the stored profile for a bbl, or None if not found. The bbl is trimmed but not otherwise normalized."""
    return next(
        iter(
            spark.read.parquet(path)
            .where(f"bbl = {trimmed(quoted(bbl_text))}")
            .collect()
        ),
        None,
    )
