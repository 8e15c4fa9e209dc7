import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from clickrefine.session import build_session
from tests.awkward import write_edge_case_tables
from tests.comparison import explain_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.artifact.isolation.enabled": "false",
        # Use a zone with daylight saving time, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("clickrefine-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop_dir(data_root) -> str:
    """Return a data directory with enough typical events to evaluate estimates and models."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> str:
    """Return a directory with the smallest dataset plus edge-case rows covering every rule boundary."""
    tmp_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_root / "sf0.001", tmp_dir)
    return str(tmp_dir)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the plan of every Parquet write, since a job's final plan often just scans staged or stored data."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(explain_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture
def executed_plans(spark, monkeypatch, configure, written_plans) -> list[str]:
    """Extend `written_plans` to also capture the plan of every `collect`, `count` and `isEmpty` call."""
    configure("spark.sql.maxMetadataStringLength", 1000)
    df_class = type(spark.range(0))

    def wrap_action(action):
        def record_and_run(df):
            written_plans.append(explain_plan(df))
            return action(df)

        return record_and_run

    for name in ("collect", "count", "isEmpty"):
        monkeypatch.setattr(df_class, name, wrap_action(getattr(df_class, name)))
    return written_plans
