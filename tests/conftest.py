"""Fixtures shared by the tests."""

from __future__ import annotations

import pytest

from stockpot.plans.workspace import Workspace
from stockpot.session import build_session
from stockpot.sources.tables import Tables
from tests import odd_tables
from tests.support import get_dataset_path, plans_for_huge_inputs, uncoalesced

# The tests run thousands of tiny jobs, which do not benefit from the optimizing JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-Xms4g -XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "stockpot-tests",
        {
            "spark.master": "local[*]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            # Use a time zone far from UTC to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def provided(spark) -> Tables:
    return Tables(spark, get_dataset_path("sf0.01"))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> Tables:
    return Tables(
        spark, odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build())
    )


@pytest.fixture(params=["provided", "odd"])
def tables(request) -> Tables:
    return request.getfixturevalue(request.param)


@pytest.fixture
def work(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path))


@pytest.fixture
def many_partitions(spark):
    with uncoalesced(spark):
        yield


@pytest.fixture
def as_if_huge():
    with plans_for_huge_inputs():
        yield
