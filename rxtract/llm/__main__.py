"""Run a corpus job from the command line: ``python -m rxtract.llm JOB DATA_DIR [options]``."""

from rxtract.cli import main
from rxtract.llm import jobs
from rxtract.plans import discover_jobs

if __name__ == "__main__":
    main(offered=discover_jobs(jobs))
