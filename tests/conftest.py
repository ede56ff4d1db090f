from __future__ import annotations

import os

import pytest

from postlens.session import (
    BROADCAST_BYTES,
    INLINE_WORDS,
    ROWS_PER_SLICE,
    build_session,
    overridden,
)
from tests.odd_rows import write_with_edge_cases

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "postlens-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "2",
            # On small test data, full JIT optimisation and codegen take far longer than execution.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.wholeStage": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_dir(dataset_name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset_name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(small_tables, tmp_path_factory) -> str:
    """Return a directory with the small tables plus the edge-case rows from ``odd_rows``."""
    output_dir = tmp_path_factory.mktemp("odd-tables")
    write_with_edge_cases(small_tables, output_dir)
    return str(output_dir)


@pytest.fixture
def as_if_huge(spark):
    """Simulate large inputs: disable inlining and broadcasts, and treat common keys as skewed."""
    thresholds = {INLINE_WORDS.key: 0, BROADCAST_BYTES.key: -1, ROWS_PER_SLICE.key: 5}
    with overridden(spark, {**thresholds, "spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(params=["as_is", "as_if_huge"])
def either_strategy(request):
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")
