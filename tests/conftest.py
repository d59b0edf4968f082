"""Shared Spark session and test data fixtures."""

import os

import pytest

from platemap.operators import dbscan, graphs, outlines, ranking, skew
from platemap.session import build_session
from platemap.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "2",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Lower the size thresholds so that a few hundred rows exercise the large-scale code paths."""
    monkeypatch.setattr(skew, "HOT_ROWS", 150)
    monkeypatch.setattr(skew, "HOT_PAIRS", 4000)
    monkeypatch.setattr(skew, "SIZING_STEP", 1)
    monkeypatch.setattr(graphs, "EDGES_PER_TASK", 60)
    monkeypatch.setattr(ranking, "ROWS_PER_SORT", 3)
    monkeypatch.setattr(dbscan, "PACKED_POSITIONS", 5)
    monkeypatch.setattr(outlines, "ONE_WAVE_PAIRS", 0)
    monkeypatch.setattr(outlines, "FIRST_WAVE_PER_CELL", 2)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
