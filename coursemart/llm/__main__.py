"""Command-line interface: `python -m coursemart.llm JOB SOURCE [options]`."""

from coursemart.cli import main
from coursemart.jobs import get_module_jobs
from coursemart.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
