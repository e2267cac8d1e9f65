"""Helpers for capturing and inspecting the physical plans of DataFrame writes."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from threading import Lock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


@contextmanager
def written_plans() -> Iterator[io.StringIO]:
    """Capture the physical plan of every DataFrame written inside the block, on any thread."""
    plans = io.StringIO()
    lock = Lock()
    original_init = DataFrameWriter.__init__

    def capture_plan_and_init(writer: DataFrameWriter, df: DataFrame) -> None:
        with lock, redirect_stdout(plans):
            df.explain("formatted")
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", capture_plan_and_init)
        yield plans


def count_plan_operators(plans: io.StringIO, operator: str, column: str) -> int:
    """Count the operators of a given type, such as ``Exchange``, with ``column`` as an input."""
    return len(re.findall(rf"\) {operator}\b.*\nInput .*\b{column}#", plans.getvalue()))
