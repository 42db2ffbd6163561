import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import make_edge_case_tables, write_tables

# Sizes at which the small test tables span many blocks, tiles and parts, and no lookup may be broadcast.
TINY_SIZES = {
    "BLOCK_LINES": 16,
    "BLOCK_BP": 150,
    "TILE_BP": 200,
    "NEIGHBOURS": 2,
    "PART_LINES": 128,
    "RANGE_BYTES": 3000,
    "BUFFER_BYTES": 700,
    "MERGE_FAN_IN": 2,
    "LOOKUP_ROWS": 2,
    "PANEL_SIZE": 2,
    "CROWDED_BIN": 2,
    "SALTS": 4,
    "HOT_KEYS": 5,
    "BROADCAST_LIMIT_BYTES": -1,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session tuned for many tiny queries, in a time zone with daylight saving that no result may depend on.

    Tasks get a second attempt, as they do on a cluster.
    """
    jvm_options = "-XX:+UseParallelGC -Xmn512m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "8g")
        .config("spark.driver.extraJavaOptions", jvm_options)
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config("spark.sql.artifact.isolation.enabled", False)
        .config("spark.sql.codegen.cache.maxEntries", 5000)
        .config("spark.sql.codegen.useIdInClassName", False)
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def given_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[tuple]]:
    return make_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_rows) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="class")
def tiny_sizes():
    """Shrink every block size, so that the paths meant for huge genomes are the ones that run."""
    with pytest.MonkeyPatch.context() as patch:
        for module_name, module in list(sys.modules.items()):
            for name, size in TINY_SIZES.items():
                if module_name.startswith("contigrade") and hasattr(module, name):
                    patch.setattr(module, name, size)
        yield
