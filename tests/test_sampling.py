"""Tests for the sizes, class proportions and reproducibility of splits, folds and samples."""

import statistics
from collections import Counter

import pytest

from lotlens.sampling import queries
from lotlens.sampling.draws import SeededSampler
from lotlens.schema import TARGET
from lotlens.sources.tables import read_known_lots
from tests.support import collect_by_key, settings

SAMPLING_OPERATIONS = {
    "split": lambda sampler, df: sampler.split(df),
    "folds": lambda sampler, df: sampler.folds(df, [5]),
    "subsample": lambda sampler, df: sampler.subsample(df, 100, n_folds=3),
    "sample": lambda sampler, df: sampler.sample(df, 100),
    "even sample": lambda sampler, df: sampler.even_sample(df, 100, [TARGET]),
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return an imbalanced 1,000-row DataFrame with class sizes of 900, 99 and 1."""
    label_expr = "CASE WHEN id < 900 THEN 'a' WHEN id < 999 THEN 'b' ELSE 'c' END"
    return spark.range(1000).selectExpr("id AS row_id", f"{label_expr} AS {TARGET}")


@pytest.fixture(scope="module")
def class_sizes(spark, data_dir):
    return dict(read_known_lots(spark, data_dir).groupBy(TARGET).count().collect())


@pytest.mark.parametrize("name", SAMPLING_OPERATIONS)
def test_sampling_depends_only_on_seed(spark, skewed, name):
    baseline = set(SAMPLING_OPERATIONS[name](SeededSampler(), skewed).collect())
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        assert (
            set(
                SAMPLING_OPERATIONS[name](
                    SeededSampler(), skewed.orderBy(skewed.row_id.desc()).repartition(3)
                ).collect()
            )
            == baseline
        )
    assert (
        set(SAMPLING_OPERATIONS[name](SeededSampler(seed=7), skewed).collect())
        != baseline
    )


def test_stratified_split_holds_out_20_percent_of_each_class(
    spark, data_dir, class_sizes
):
    rows = collect_by_key(queries.stratified_split(spark, data_dir), "row_id")
    counts = Counter((row[TARGET], row.split) for row in rows.values())
    for label, size in class_sizes.items():
        assert (
            abs(counts[label, "test"] - size / 5) < 1
            and counts[label, "test"] + counts[label, "train"] == size
        )
    assert (
        abs(
            statistics.correlation(
                list(rows), [row.split == "test" for row in rows.values()]
            )
        )
        < 0.07
    )


def test_folds_are_balanced_within_each_class(spark, data_dir, class_sizes):
    rows = collect_by_key(queries.stratified_folds(spark, data_dir), "row_id").values()
    for n_folds in (3, 5, 10):
        for label, size in class_sizes.items():
            fold_sizes = Counter(
                row[f"fold_{n_folds}"] for row in rows if row[TARGET] == label
            )
            assert (
                sorted(fold_sizes) == list(range(1, n_folds + 1))
                and fold_sizes.total() == size
            )
            assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1


def test_subsamples_have_requested_size_and_preserve_class_proportions(
    spark, data_dir, class_sizes
):
    rows = collect_by_key(
        queries.stratified_subsample(spark, data_dir), "sample_size", "row_id"
    ).values()
    assert (
        Counter(row[TARGET] for row in rows if row.sample_size == 100_000)
        == class_sizes
    )
    sample_counts = Counter(row[TARGET] for row in rows if row.sample_size == 1000)
    assert sample_counts.total() == 1000
    assert all(
        abs(sample_counts[label] - 1000 * size / sum(class_sizes.values())) < 1
        for label, size in class_sizes.items()
    )


@pytest.mark.parametrize("size", [0, 1, 7, 999, 1000, 1001])
def test_subsample_size_is_exact_with_rare_class(skewed, size):
    assert SeededSampler().subsample(skewed, size).count() == min(size, 1000)


def test_random_samples_have_requested_size_and_approximate_class_proportions(
    spark, data_dir, class_sizes
):
    rows = collect_by_key(
        queries.random_sample(spark, data_dir), "sample_size", "row_id"
    ).values()
    population_size = sum(class_sizes.values())
    assert Counter(row.sample_size for row in rows) == {
        20_000: population_size,
        1000: 1000,
    }
    sample_counts = Counter(row[TARGET] for row in rows if row.sample_size == 1000)
    assert all(
        abs(sample_counts[label] / 1000 - size / population_size) < 0.07
        for label, size in class_sizes.items()
    )


def test_even_sample_includes_all_rows_of_small_strata(skewed):
    counts = Counter(
        row[TARGET]
        for row in SeededSampler().even_sample(skewed, 100, [TARGET]).collect()
    )
    assert counts["c"] == 1 and sorted([counts["a"], counts["b"]]) == [49, 50]
