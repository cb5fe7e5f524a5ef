import os
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from shoptrail.runtime import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import overridden, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # This zone has a DST gap from 02:00 to 03:00 on 2024-03-10, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # On tables this small, the JVM's optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that joins are planned as they would be for large tables."""
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan, with untruncated paths, of every DataFrame written, collected or counted."""
    captured_plans = []

    def with_plan_capture(method):
        def wrapper(target, *args, **kwargs):
            df = target._df if isinstance(target, DataFrameWriter) else target
            captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
            return method(target, *args, **kwargs)

        return wrapper

    for cls, method_name in [
        (DataFrameWriter, "parquet"),
        (DataFrame, "collect"),
        (DataFrame, "count"),
    ]:
        monkeypatch.setattr(
            cls, method_name, with_plan_capture(getattr(cls, method_name))
        )
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield captured_plans


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        analysis_task=[{"task_id": 2, "task_param": "{}"}],
    )


@pytest.fixture
def shop(tmp_path):
    """Return a factory that writes the input tables to a new folder. Unspecified tables are empty."""
    counter = count()
    return lambda **tables: write_tables(tmp_path / f"shop-{next(counter)}", **tables)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
