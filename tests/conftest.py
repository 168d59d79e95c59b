import os
from pathlib import Path

import pytest

from noticemart.runs import Run
from noticemart.session import build_session
from noticemart.settings import DEFAULT_SETTINGS
from tests.tables import TableFolder


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # The tests run many tiny jobs, which are fastest with a small young generation and only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:+UseSerialGC -Xms512m -Xmn256m -XX:TieredStopAtLevel=1 "
        "-XX:ReservedCodeCacheSize=256m",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the medium-sized sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def tables(spark, tmp_path) -> TableFolder:
    """Create empty source tables for the test to populate."""
    return TableFolder(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def run(spark, tables, output_dir) -> Run:
    """Return a `Run` for inspecting what jobs wrote to the output directory."""
    return Run.start(spark, tables.path, output_dir, DEFAULT_SETTINGS)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings until the test ends."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
