"""CLI entry point for the corpus reports: `python -m shoptrail.llm JOB --data-dir FOLDER [options]`."""

from shoptrail.cli import main
from shoptrail.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
