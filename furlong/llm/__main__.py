"""Run a corpus job from the command line: ``python -m furlong.llm JOB DATA_DIR OUTPUT_DIR``."""

from furlong.cli import discover_jobs, main
from furlong.llm import jobs

if __name__ == "__main__":
    main(available=discover_jobs(jobs))
