"""Shared Spark session and dataset fixtures."""

import os

import pytest

from smeltery.operators import joins
from smeltery.session import get_local_session
from smeltery.sources.warehouse import Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.support import override_spark_conf, write_dataset


def _get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(f"set TEST_DATA_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    return get_local_session()


@pytest.fixture(scope="session")
def small() -> str:
    """A realistic dataset of about 6,000 sales lines."""
    return _get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    """A realistic dataset large enough for model training."""
    return _get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    """A realistic dataset with many sales lines even in a range of a few months."""
    return _get_dataset_path("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """A tiny edge-case dataset dominated by nulls, duplicates, ties and extreme values."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """A dataset whose tables have no rows."""
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def at_scale(spark, monkeypatch):
    """Force large-table code paths by disabling broadcasts and lowering the hot-key threshold."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 4)
    with override_spark_conf(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield
