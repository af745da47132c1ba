import os
from pathlib import Path

import pytest

from forecourt.session import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "5g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
            "spark.ui.retainedJobs": "20",
            "spark.ui.retainedStages": "20",
            "spark.sql.ui.retainedExecutions": "5",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def dealership(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("dealership"), listings=samples.dealership_listings()
    )


@pytest.fixture(scope="session")
def misspelt(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("misspelt"), listings=samples.misspelt_listings()
    )


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.edge_case_tables()
    )


@pytest.fixture(scope="session")
def uniform(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("uniform"), **samples.constant_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source(request):
    """Resolve an indirectly parametrised fixture name to its dataset folder."""
    return request.getfixturevalue(request.param)
