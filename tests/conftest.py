import os
import uuid
from pathlib import Path

import pytest

from tests.awkward import build_edge_case_shop
from tests.shop import ShopBuilder
from tillbook.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "3g",
        "spark.buffer.pageSize": "1m",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.stream.error.file={scratch_dir}/derby.log",
        "spark.sql.shuffle.partitions": "4",
        # Use a time zone with DST; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Madrid",
        # Spread even small inputs across multiple partitions, as large tables would be.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.warehouse.dir": f"{scratch_dir}/warehouse",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task.
    session = build_session("tests", "local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch_dir}/checkpoints")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark SQL options for the duration of one test."""
    original_conf = {}

    def set_options(options):
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_data():
    """Return a function that maps a scale factor to its sample data directory."""
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"], f"sf{scale}"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return build_edge_case_shop(tmp_path_factory.mktemp("awkward")).save()


@pytest.fixture
def shop(tmp_path):
    return ShopBuilder(tmp_path / "data")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def database_url(monkeypatch):
    """Return the JDBC URL of a new in-memory Derby database in the test JVM."""
    # Dummy password; the embedded database accepts any value.
    monkeypatch.setenv("DB_PASSWORD", "not-a-real-password")
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"
