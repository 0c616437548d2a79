"""Run a corpus job from the command line: ``python -m tabweave.llm JOB INPUT [--output FOLDER]``."""

from tabweave.cli import discover_jobs, main
from tabweave.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs), program="tabweave.llm")
