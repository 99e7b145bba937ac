import os
from pathlib import Path

import pytest

from tests import sites
from threadlens.runtime import (
    session_builder,
    create_small_dataframe,
    unless_configured,
)
from threadlens.sources.dataset import SCHEMAS

# On tiny test tables, the optimising JIT compiler costs more time than it saves.
_SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("threadlens-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _SHORT_RUN_JVM_OPTIONS)
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_site_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample sites")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_site():
    return sample_site_path("sf0.001")


@pytest.fixture(scope="session")
def medium_site():
    return sample_site_path("sf0.01")


@pytest.fixture(scope="session")
def odd_site(tmp_path_factory):
    return sites.write_site(
        tmp_path_factory.mktemp("odd site"), sites.odd_site(), files=3
    )


@pytest.fixture(scope="session")
def seedable_odd_site(tmp_path_factory):
    tables = sites.odd_site(threads_per_language=3)
    return sites.write_site(tmp_path_factory.mktemp("seedable"), tables, files=2)


@pytest.fixture(scope="session")
def empty_site(tmp_path_factory):
    return sites.write_site(tmp_path_factory.mktemp("empty"), sites.empty_site())


@pytest.fixture(scope="session", params=["small_site", "odd_site"])
def site(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame with the schema of a named input table."""
    return lambda name, rows: create_small_dataframe(spark, rows, SCHEMAS[name])


@pytest.fixture
def points(table):
    """Return a factory that builds a points table from coordinates, with question ids from 0."""
    return lambda coords: table(
        "points", [(index, x, y) for index, (x, y) in enumerate(coords)]
    )


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins so that tests exercise the join strategies used for large tables."""
    monkeypatch.setattr("threadlens.operators.joins.MAX_BROADCAST_ROWS", -1)
    with unless_configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles keep their full partition count."""
    with unless_configured(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
