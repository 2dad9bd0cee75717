import os
import re
from pathlib import Path

import pytest

from tests.support.awkward_tables import write_edge_case_tables
from tests.support.comparison import open_tables
from tests.support.session import force_large_input_plans, local_session

# Tests with matching names use a size-dependent join, so they run with both small and large plans.
SIZE_DEPENDENT = re.compile(
    "outliers|segment|earliest|components|fastest|clean_tracked_flights|whole_days|service_gaps"
    "|base_year|compact|incremental|merge_late|upsert"
)


def pytest_generate_tests(metafunc):
    if "chosen_plans" in metafunc.fixturenames:
        metafunc.parametrize("chosen_plans", ["small", "large"], indirect=True)


def pytest_collection_modifyitems(config, items):
    def should_run(item) -> bool:
        plan_mode = (
            item.callspec.params.get("chosen_plans")
            if hasattr(item, "callspec")
            else None
        )
        run_both_plans = config.getoption("--as-large") or bool(
            SIZE_DEPENDENT.search(item.name)
        )
        return plan_mode != "large" or run_both_plans

    items[:] = filter(should_run, items)


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="check the queries on this folder of tables instead"
    )
    parser.addoption(
        "--as-large", action="store_true", help="run every query both ways"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(request, data_root, tmp_path_factory) -> str:
    """Return the ``--tables`` folder, or a copy of the smallest sample with edge cases added."""
    custom_folder = request.config.getoption("--tables")
    if custom_folder:
        return custom_folder
    folder = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(data_root / "sf0.001", folder)
    return str(folder)


@pytest.fixture(scope="session")
def duck(tables):
    return open_tables(tables)


@pytest.fixture
def chosen_plans(request, spark, monkeypatch):
    if request.param == "large":
        yield from force_large_input_plans(spark, monkeypatch)
    else:
        yield
