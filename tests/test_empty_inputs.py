"""Test that every job succeeds on empty input tables."""

import pytest

from tapeworks.plans.catalog import get_all_jobs
from tapeworks.schemas import TABLE_SCHEMAS
from tests.support.parallel import prefetch_results
from tests.support.tables import write_tables

# Rows emitted even for empty input: a global count of 0, export headers and empty-batch metrics.
FIXED_ROW_COUNTS = {
    "feeds_running": 1,
    "export_metrics_text": 11,
    "recorder_loads": 1,
    "closed_candle_loads": 2,
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, [])
    )

    def run_job(name):
        if name == "restore_archive":
            get_all_jobs()["archive_periods"](spark, data_dir, f"{data_dir}/archive")
            return get_all_jobs()[name](spark, f"{data_dir}/archive")
        return get_all_jobs()[name](spark, data_dir)

    yield from prefetch_results(request, run_job)


@pytest.mark.parametrize("name", get_all_jobs())
def test_job_handles_empty_input(results, name):
    assert len(results[name].result()) == FIXED_ROW_COUNTS.get(name, 0)
