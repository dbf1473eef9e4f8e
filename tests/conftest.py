import pytest
from pyspark.sql import DataFrameWriter

from grainsight.operators.joins import BROADCAST_LIMIT_SETTING
from grainsight.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import write_tables
from tests.support import get_physical_plan


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of all twelve input tables, small and full of ties, duplicates, nulls and malformed text."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def tables(tmp_path_factory):
    """Return a function that writes rows as input tables to a new directory and returns its path."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def out(tmp_path):
    """Return a temporary path for a job's output or state."""
    return str(tmp_path / "out")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(settings):
    """Disable size-based broadcast joins."""
    settings(
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


@pytest.fixture
def whole_plan(spark, monkeypatch):
    """Return a function giving the physical plans of a result and all prior checkpoints and writes, even in streams."""
    plans = []

    def capture_plans(cls: type, method_name: str, get_df) -> None:
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_physical_plan(get_df(self)))
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    capture_plans(type(spark.range(0)), "checkpoint", lambda df: df)
    for file_format in ("parquet", "csv", "json"):
        capture_plans(DataFrameWriter, file_format, lambda writer: writer._df)
    return lambda result: "\n".join([*plans, get_physical_plan(result)])
