import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tallymill.operators import ordering
from tallymill.session import build_session
from tests import made_up
from tests.running import Finished, run_queries

TINY_BLOCK_ROWS = 25

# The tests run many short jobs, which the optimizing JIT compiler only slows down.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Deliberately far from UTC: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the path to the standard tables at a small scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 with the standard tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small standard tables containing edge cases and return their path."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in made_up.SCHEMAS}
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides session configuration for the duration of one test."""
    overridden_keys = []

    def set_conf(settings: dict) -> None:
        overridden_keys.extend(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def tiny_blocks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Split even small inputs into many blocks, some smaller than any window frame."""
    monkeypatch.setattr(ordering, "BLOCK_ROWS", TINY_BLOCK_ROWS)


@pytest.fixture(scope="session", params=["sample_tables", "odd_tables"])
def tables(request: pytest.FixtureRequest) -> str:
    """Parametrize tests over the sample and edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def finished_queries(
    request: pytest.FixtureRequest, spark: SparkSession, tables: str, odd_tables: str
) -> dict:
    """Run all queries in the selected tests' ``query`` markers, using tiny blocks for the edge-case tables."""
    markers = filter(
        None, (item.get_closest_marker("query") for item in request.session.items)
    )
    with pytest.MonkeyPatch.context() as patch:
        if tables == odd_tables:
            patch.setattr(ordering, "BLOCK_ROWS", TINY_BLOCK_ROWS)
        return run_queries(spark, tables, {marker.kwargs["run"] for marker in markers})


@pytest.fixture
def finished(request: pytest.FixtureRequest, finished_queries: dict) -> Finished:
    """Return the result of the query in this test's ``query`` marker, run against ``tables``."""
    return finished_queries[
        request.node.get_closest_marker("query").kwargs["run"]
    ].result()


@pytest.fixture
def result(finished: Finished) -> pa.Table:
    return finished.rows
