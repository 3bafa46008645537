import os
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.shop import ShopDataset, make_messy_shop
from tillsight.operators import net_sales, rollup
from tillsight.session import build_session

pytest.register_assert_rewrite("tests.compare", "tests.brute_force")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.driver.memory": "4g",
        # On tables this small, the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        # Use a zone with daylight saving time to catch any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Halifax",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Path to the sample retail dataset: 79,000 sales lines and 1,600 exported lines."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Small dataset with many nulls, ties, duplicates and boundary dates."""
    return make_messy_shop().write(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Dataset with master tables but no sales or exported lines."""
    return ShopDataset().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", autouse=True)
def small_parts():
    """Lower the salting threshold so that tests cover both salted and unsalted groups."""
    with (
        patch.object(rollup, "MAX_PART_RECEIPTS", 5),
        patch.object(net_sales, "MAX_PART_RECEIPTS", 5),
    ):
        yield


@pytest.fixture
def out(tmp_path):
    """Temporary output path for a job's tables."""
    return str(tmp_path / "out")
