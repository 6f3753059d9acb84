"""Label lots by comparing their assessed value per square foot with the peer group median."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotlens.functions.expressions import aliased, quoted
from lotlens.functions.labels import (
    FAIR_BAND_PCT,
    HAS_AREA,
    classify_against_median,
    value_per_sqft,
)
from lotlens.labeling.bins import PEER_BANDS, with_peer_bins
from lotlens.operators.binning import QuantileBands
from lotlens.operators.peers import (
    PeerComparison,
    Levels,
    PeerGroups,
    get_hierarchy_keys,
)
from lotlens.operators.steps import with_expensive_columns
from lotlens.schema import (
    ASSESSED,
    BASE_YEAR,
    FLAG_COLUMNS,
    FLAG_LABELS,
    HISTORY_YEARS,
    TARGET,
    assessed_column_name,
    flag_column_name,
    get_available_years,
)

logger = logging.getLogger(__name__)

# Grouping keys for each peer level, from most to least specific.
PEER_LEVELS = (
    ("boro", "bldg_class", "fintaxclass", "decade", "size_bin", "market_bin"),
    ("boro", "bldg_class", "fintaxclass", "decade", "market_bin"),
    ("boro", "bldg_class", "fintaxclass", "market_bin"),
    ("boro", "bldg_class", "fintaxclass"),
    ("boro", "bldg_class"),
)


@dataclass(frozen=True)
class PeerRules:
    """Configuration for peer grouping and the fair-value tolerance around the peer median."""

    threshold_pct: float = FAIR_BAND_PCT
    min_group_size: int = 10
    levels: Levels = PEER_LEVELS
    bands: Sequence[QuantileBands] = PEER_BANDS

    def levels_within(self, available_columns: Sequence[str]) -> list[tuple[str, ...]]:
        """Restrict the hierarchy to the available columns, dropping empty and duplicate levels."""
        filtered_levels = (
            tuple(key for key in level if key in available_columns)
            for level in self.levels
        )
        levels = [level for level in dict.fromkeys(filtered_levels) if level]
        if not levels:
            raise ValueError(
                f"the table has none of the peer columns {get_hierarchy_keys(self.levels)}"
            )
        return levels


@dataclass(frozen=True)
class BinnedLots:
    """Lots with a floor area, binned for peer comparison according to ``rules``."""

    rows: DataFrame
    n_rows: int
    input_columns: list[str]
    rules: PeerRules
    scope: Sequence[str]

    def peer_groups(
        self, comparisons: Mapping[int, PeerComparison], estimate: bool = False
    ) -> PeerGroups:
        """Build peer groups using the hierarchy columns present in ``rows``."""
        levels = self.rules.levels_within(self.rows.columns)
        return PeerGroups(
            self.rows, levels, comparisons, self.scope, estimate, self.n_rows
        )

    def comparison(self, year: int) -> PeerComparison:
        """Return the peer comparison for the given year's assessed value per square foot."""
        return PeerComparison(
            value_per_sqft(assessed_column_name(year)), self.rules.min_group_size
        )

    def label(self, year: int) -> str:
        """Return the SQL expression for the given year's label. Requires a comparison run keyed by that year."""
        return classify_against_median(
            self.comparison(year).ratio, f"peer_median_{year}", self.rules.threshold_pct
        )


def bin_lots(
    panel: DataFrame, rules: PeerRules = PeerRules(), scope: Sequence[str] = ()
) -> BinnedLots:
    """Filter and bin a panel for labelling. Each ``scope`` group is binned and compared independently."""
    lots = panel.where(HAS_AREA)
    n_rows = lots.count()
    return BinnedLots(
        with_peer_bins(lots, rules.bands, scope, n_rows),
        n_rows,
        panel.columns,
        rules,
        scope,
    )


def explain_labels(lots: BinnedLots, estimate: bool = False) -> DataFrame:
    """Label the base-year assessed value and include the supporting peer statistics.

    Adds ``value_per_sqft``, ``peer_level``, ``peer_count``, ``peer_median`` and ``label``. With ``estimate``, large
    groups use approximate medians, avoiding the extra passes needed for exact ones.
    """
    comparison = lots.comparison(BASE_YEAR)
    # A lot with a null ratio gets null peer statistics, even if other lots with the same grouping keys have them.
    peer_stats = {
        name: f"IF({comparison.ratio} IS NULL, NULL, {name}_{BASE_YEAR})"
        for name in ("peer_level", "peer_count", "peer_median")
    }
    output_exprs = {
        "value_per_sqft": comparison.ratio,
        **peer_stats,
        "label": lots.label(BASE_YEAR),
    }
    compared = lots.peer_groups({BASE_YEAR: comparison}, estimate).compared_rows()
    return compared.selectExpr(
        *(f"`{name}`" for name in lots.input_columns), *aliased(output_exprs)
    )


def build_yearly_peer_groups(lots: BinnedLots) -> PeerGroups:
    """Build peer groups for every year with an assessed value column, with comparison runs keyed by year."""
    years = [*get_available_years(lots.input_columns, ASSESSED), BASE_YEAR]
    for year in sorted(set(HISTORY_YEARS) - set(years)):
        logger.warning(
            "%s is not labelled: the panel has no column %s",
            year,
            assessed_column_name(year),
        )
    return lots.peer_groups({year: lots.comparison(year) for year in years})


def label_all_years(lots: BinnedLots, groups: PeerGroups) -> DataFrame:
    """Return the input columns with three status flags per history year and the base-year label."""
    label_exprs = {f"label_{year}": lots.label(year) for year in groups.comparisons}
    flag_exprs = {
        flag_column_name(label, year): f"int(label_{year} = {quoted(label)})"
        for year in groups.comparisons
        for label in FLAG_LABELS
        if year != BASE_YEAR
    }
    passthrough_columns = [
        f"`{name}`"
        for name in lots.input_columns
        if name not in (*FLAG_COLUMNS, TARGET)
    ]
    labelled = with_expensive_columns(groups.compared_rows(), label_exprs)
    return labelled.selectExpr(
        *passthrough_columns, *aliased(flag_exprs), f"label_{BASE_YEAR} AS {TARGET}"
    )
