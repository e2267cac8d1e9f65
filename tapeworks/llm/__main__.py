"""Run a corpus job: ``python -m tapeworks.llm --help``."""

from tapeworks.cli import main
from tapeworks.llm import jobs
from tapeworks.plans.catalog import get_module_jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
