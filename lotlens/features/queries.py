"""Feature queries over a data directory. Unless noted, they cover lots labelled with one of the three classes."""

from pyspark.sql import DataFrame, SparkSession

from lotlens.features import formulas
from lotlens.features.backtest import backtest_projection
from lotlens.features.encoders import CODE_FEATURES, VALUE_GROUPS, Encoders
from lotlens.features.jobs import write_features
from lotlens.features.sales import SaleRules, summarize_sales, with_sale_summary
from lotlens.functions.expressions import aliased
from lotlens.functions.labels import HAS_AREA
from lotlens.sources.tables import read_known_lots, read_table
from lotlens.storage.workspace import scratch_path


def _select_lot_features(lots: DataFrame, features: formulas.Formulas) -> DataFrame:
    return lots.selectExpr("row_id", *aliased(features))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input: each lot's 138 features as one array, sorted by name in code point order."""
    labelled_lots, sales = (
        read_table(spark, data_dir, name) for name in ("labeled_lots", "property_sales")
    )
    return write_features(labelled_lots, sales, scratch_path(spark, "features")).rows


def structure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, density and age features."""
    return _select_lot_features(read_known_lots(spark, data_dir), formulas.structure())


def snapshot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features relating last year's assessment to floor area, market value and age."""
    return _select_lot_features(read_known_lots(spark, data_dir), formulas.snapshot())


def yearly_level_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log values, assessment per square foot and land ratio for each history year."""
    return _select_lot_features(
        read_known_lots(spark, data_dir), formulas.yearly_levels()
    )


def yoy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year changes, their acceleration and volatility, and the growth cap flag."""
    return _select_lot_features(
        read_known_lots(spark, data_dir), formulas.yearly_changes()
    )


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative growth of assessed and market value since the first history year."""
    return _select_lot_features(read_known_lots(spark, data_dir), formulas.trends())


def projection_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assessed, land and market value extrapolated from each lot's linear trend."""
    return _select_lot_features(
        read_known_lots(spark, data_dir), formulas.projections()
    )


def status_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features measuring how consistently each lot was over-, under- or fairly valued."""
    return _select_lot_features(read_known_lots(spark, data_dir), formulas.statuses())


def group_value_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features comparing last year's assessment to ZIP code and building class statistics."""
    lots = read_known_lots(spark, data_dir)
    encoders = Encoders(spark, scratch_path(spark, "encoders")).fit_group_stats(
        lots, lots.count()
    )
    return _select_lot_features(
        encoders.with_group_stats(lots), formulas.group_values()
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordinal codes for borough, building class, ZIP code and zoning."""
    lots = read_known_lots(spark, data_dir)
    encoders = Encoders(spark, scratch_path(spark, "encoders")).fit_codes(
        lots, lots.count()
    )
    return encoders.with_codes(lots).select("row_id", *CODE_FEATURES)


def saved_encoders_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the unlabelled panel using the saved codes and medians fitted on the labelled lots."""
    encoders = Encoders(spark, scratch_path(spark, "encoders")).fit(
        read_known_lots(spark, data_dir)
    )
    new_lots = encoders.with_group_stats(
        encoders.with_codes(read_table(spark, data_dir, "lot_panel").where(HAS_AREA))
    )
    encoded_lots = new_lots.selectExpr(
        "row_id", *CODE_FEATURES, *aliased(formulas.group_values())
    )
    return encoded_lots.select(
        "row_id",
        *CODE_FEATURES,
        *(f"assess_vs_{group}_median" for group in VALUE_GROUPS),
    )


def sale_aggregates(
    spark: SparkSession, data_dir: str, rules: SaleRules = SaleRules()
) -> DataFrame:
    """Aggregate market sales per bbl, including bbls that are not on any assessment roll."""
    return summarize_sales(read_table(spark, data_dir, "property_sales"), rules)


def sale_features(
    spark: SparkSession, data_dir: str, rules: SaleRules = SaleRules()
) -> DataFrame:
    """Return the twelve sale features, with defaults for lots with no sales."""
    lots = with_sale_summary(
        read_known_lots(spark, data_dir), sale_aggregates(spark, data_dir, rules)
    )
    return _select_lot_features(lots, formulas.sales())


def projection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the assessment projection's error to a naive forecast (last year's value) per building class."""
    return backtest_projection(read_known_lots(spark, data_dir))
