"""Helpers for running the jobs of a parametrized test concurrently."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from wellpanel.operators.lookup import BROADCAST_BYTES_SETTING
from wellpanel.operators.partitioning import CHUNK_ROWS_SETTING

# Force the large-scale code paths on small tables: groups are split into chunks and broadcast joins are disabled.
LARGE_SCALE_CONF = {
    CHUNK_ROWS_SETTING: "25",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}


def submit_for_selected_tests(
    request: pytest.FixtureRequest, run_job: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``run_job`` with the ``name`` parameter of every selected test that uses the requesting fixture.

    Query planning dominates on tiny tables, so jobs run concurrently. Each test gets its own future to isolate failures.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in names}
