"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
import shutil
from contextlib import closing
from pathlib import Path

import pytest

from daybook.plans import marts
from tests.rough_ledger import write_dirty_ledger
from tests.sessions import large_data_session, small_data_session
from tests.support import INPUT_TABLES, write_table
from tests.sweep import QueryResults
from tests.worked_ledger import PERIOD, create_example_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return small_data_session(
        {"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))}
    )


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    return large_data_session(spark)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_folder(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def rough_folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("rough")
    write_dirty_ledger(folder)
    return str(folder)


@pytest.fixture(scope="session")
def closed_root(spark, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("closed")
    marts.rebuild(create_example_warehouse(spark, root), PERIOD)
    return root


@pytest.fixture
def closed(spark, closed_root, tmp_path):
    """Return a per-test copy of the warehouse with the example ledger's period closed."""
    return create_example_warehouse(
        spark, shutil.copytree(closed_root, tmp_path / "warehouse")
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        write_table(folder, table, [])
    return str(folder)


@pytest.fixture(scope="session")
def sweep(request, spark, spark_at_scale, small_folder, rough_folder, empty_folder):
    """Yield the query results that the selected tests need, keyed by their ``query`` and ``ledger`` parameters."""
    ledgers = {
        "ordinary": (spark, small_folder),
        "rough": (spark_at_scale, rough_folder),
        "empty": (spark, empty_folder),
    }
    test_params = [
        item.callspec.params for item in request.session.items if _uses_sweep(item)
    ]
    with closing(
        QueryResults(
            ledgers, [(params["query"], params["ledger"]) for params in test_params]
        )
    ) as results:
        yield results


@pytest.fixture(scope="session", autouse=True)
def start_sweep_early(request):
    if any(map(_uses_sweep, request.session.items)):
        request.getfixturevalue("sweep")


def pytest_collection_modifyitems(items):
    items.sort(key=_uses_sweep)


def _uses_sweep(item) -> bool:
    return "sweep" in item.fixturenames
