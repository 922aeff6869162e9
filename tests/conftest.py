import pytest
from pyspark.sql import SparkSession

from oreflow.session import build_session
from tests.odd_tables import generate_edge_case_records, write_tables
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session whose time zone has a half-hour offset and DST, to expose time-zone-dependent results.

    Failed tasks are retried, as they would be on a cluster.
    """
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        # Tests are too short for the JVM's optimising compiler to pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake_root(tmp_path) -> str:
    return str(tmp_path / "lake")


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory) -> dict[str, str]:
    """Return paths to three variants of the shop tables: standard, small edge-case and empty."""
    return {
        "usual": data_dir("sf0.01"),
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), generate_edge_case_records()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }
