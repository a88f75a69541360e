import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyloom.operators.ordered import MIN_CHUNK_ROWS_SETTING
from tallyloom.sources.replay import MIN_RANGES_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with a non-UTC time zone and tiny chunks, so small inputs are split."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "3")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(base_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config(MIN_CHUNK_ROWS_SETTING, "10")
        .config(MIN_RANGES_SETTING, "2")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def path(tmp_path):
    """Return a function that builds path strings under the test's temporary directory."""
    return lambda name: str(tmp_path / name)


@pytest.fixture
def stored_as(tmp_path):
    """Return a function that writes a named Parquet table and returns the test's data directory."""

    def write_table(name, df):
        df.write.parquet(str(tmp_path / "tables" / f"{name}.parquet"))
        return str(tmp_path / "tables")

    return write_table
