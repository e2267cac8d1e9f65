"""Run a parametrized test's jobs concurrently, since a single small job leaves cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def prefetch_results(
    request: pytest.FixtureRequest, run_job: Callable[[str], DataFrame]
) -> Iterator[dict[str, Future[pa.Table]]]:
    """Submit ``run_job`` for the ``name`` of each selected test using the requesting fixture."""
    job_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(lambda job_name: run_job(job_name).toArrow(), name)
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)
