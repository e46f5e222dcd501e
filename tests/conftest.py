"""Shared fixtures for the Spark session and the test data directories."""

import os
from datetime import date
from pathlib import Path

import pytest

from stockwright.catalog import entry_points
from stockwright.sources.schemas import SCHEMAS
from tests.awkward_tables import generate_edge_case_tables
from tests.support import start_session, write_tables


@pytest.fixture(scope="session", autouse=True)
def last_day_of_the_samples():
    """Freeze the business date at the last day of the sample data for all tests."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            "stockwright.plans.network.business_day", lambda: date(2025, 12, 31)
        )
        yield


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def small_dir():
    """Path to the smallest sample dataset, with a few dozen SKU-warehouse pairs."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample_dir():
    """Path to a dataset with a few hundred SKU-warehouse pairs, enough for statistical checks."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to a dataset in which every table is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(generate_edge_case_tables(), [])
    )


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given tables, leaving all others empty."""

    def run_query(name, options=None, **tables):
        data_dir = write_tables(tmp_path, dict.fromkeys(SCHEMAS, []) | tables)
        return entry_points()[name](spark, data_dir, **options or {})

    return run_query
