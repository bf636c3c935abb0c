import os

import pytest

from stayscore.operators.ordered import ROWS_PER_SLICE_SETTING
from stayscore.session import build_session
from stayscore.sources.tables import SCHEMAS
from tests import odd_tables
from tests.support import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # This time zone has a DST gap within the test data, which must not affect any result.
            "spark.sql.session.timeZone": "America/St_Johns",
            # A small slice size exercises the large-data code path on small inputs.
            ROWS_PER_SLICE_SETTING: "25",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _test_data_path(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    for name in SCHEMAS:
        write_table(folder, name, getattr(odd_tables, name)())
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(
            folder, name, odd_tables.serving_model() if name == "serving_model" else []
        )
    return str(folder)


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
