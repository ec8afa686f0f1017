import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.messy_data import generate_messy_tables
from tests.support import write_tables
from tests.upload_rules import generate_messy_uploads

SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]").config(map=SPARK_SETTINGS).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample data for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(sample_root) -> str:
    return str(sample_root / "sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Write a small dataset with many nulls, duplicates, ties and cycles, and return its path."""
    data_dir = tmp_path_factory.mktemp("messy")
    return write_tables(
        data_dir,
        **generate_messy_tables(seed=7),
        upload_files=generate_messy_uploads(seed=7)
    )
