"""Fixtures shared by all tests."""

import os

import pytest

from lotlens.models.shelf import MODEL_HOME_SETTING
from lotlens.operators.ranking import GROUP_LIMIT_SETTING
from lotlens.session import session_builder
from tests.odd_tables import generate_edge_case_tables
from tests.support import settings, write_tables


def sample_folder(name):
    """Return the path to the named sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("lotlens-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(MODEL_HOME_SETTING, str(tmp_path_factory.mktemp("models")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Sample tables with about 2,400 lots: enough to cover every peer level and train the models."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    """Sample tables with about 240 lots."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Small synthetic tables of edge cases: nulls, ties, duplicates and malformed text."""
    return write_tables(
        spark, tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )


@pytest.fixture
def tiny_group_limit(spark):
    """Treat every group of more than 12 rows as too large for one task."""
    with settings(
        spark,
        {
            GROUP_LIMIT_SETTING: 12,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield
