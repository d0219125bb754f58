"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from catalogflow.session import build_session
from tests.awkward import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("catalogflow-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shop_dir():
    """Directory containing the synthetic shop dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small tables with nulls, NaN, infinities, ties and duplicates; its name has special characters."""
    return write_edge_case_tables(
        tmp_path_factory.mktemp("awkward") / "shop data [é] 100%"
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty tables."""
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["shop", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
