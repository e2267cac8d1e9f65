"""Discover jobs and their SQL definitions by name."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

AREAS = [
    "feeds",
    "recording",
    "decoding",
    "books",
    "markets",
    "health",
    "live",
    "models",
]

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_area_jobs(area: str) -> dict[str, Job]:
    """Return the jobs in ``area``, keyed by name."""
    return get_module_jobs(import_module(f"{__package__}.{area}.jobs"))


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's jobs: the public functions it defines with a ``data_dir`` parameter."""
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(job).parameters
    }


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs from all areas, keyed by name."""
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}


def find_sql_files() -> dict[str, Path]:
    """Return SQL file paths keyed by name. Each file defines a job's result or a shared CTE."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def resolve_sql_dependencies(statement: str) -> str:
    """Make a statement self-contained by adding its transitive ``-- uses:`` dependencies as CTEs."""
    sql_files, ctes = find_sql_files(), {}

    def collect_ctes(sql: str) -> None:
        for line in _USES_PATTERN.findall(sql):
            for name in line.split(", "):
                if name not in ctes:
                    body = sql_files[name].read_text(encoding="utf-8")
                    collect_ctes(body)
                    ctes[name] = f"{name} AS MATERIALIZED (\n{body})"

    collect_ctes(statement)
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"


def load_sql_definition(name: str) -> str:
    """Load the reference DuckDB query that defines a job's result over the input tables.

    The queries are written for clarity, not for scale. Tests compare job output against them.
    """
    return resolve_sql_dependencies(find_sql_files()[name].read_text(encoding="utf-8"))
