"""Check that every job's output matches its reference SQL statement.

The comparison runs on the sample tables, on a corrupted copy of them and on empty tables. The
corrupted copy uses the large-scale code paths, in a different time zone and with ANSI mode disabled.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from plumbline.catalog import JOBS, load_sql_statements
from tests.damage import write_corrupted_copy
from tests.helpers import LARGE_SCALE_CONF, assert_matches_sql, settings
from tests.world import World

STATEMENTS = load_sql_statements()

# Parameters a job needs in order to emit its final result.
END_OF_INPUT_OPTIONS = {"stream_daily_close": {"input_ends": True}}

NON_DEFAULT_SESSION_CONF = LARGE_SCALE_CONF | {
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="module", params=["sample", "damaged", "empty"])
def comparisons(
    request, spark, samples, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since one small job cannot keep the cores busy."""
    data_dir: Path = samples / "sf0.01"
    if request.param == "damaged":
        data_dir = write_corrupted_copy(
            samples / "sf0.001", tmp_path_factory.mktemp("damaged")
        )
    elif request.param == "empty":
        harness = World(spark, tmp_path_factory.mktemp("empty"))
        harness.add_catalog()
        data_dir = harness.data_dir

    def assert_parity(name: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, str(data_dir), **END_OF_INPUT_OPTIONS.get(name, {})),
            data_dir,
            STATEMENTS[name],
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    job_names = [
        case["name"] for case in selected_cases if case["comparisons"] == request.param
    ]
    with settings(
        spark, NON_DEFAULT_SESSION_CONF if request.param == "damaged" else {}
    ):
        pool = ThreadPoolExecutor(6)
        yield {name: pool.submit(assert_parity, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
