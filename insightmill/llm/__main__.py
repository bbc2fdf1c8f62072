"""Command-line entry point for the corpus jobs: ``python -m insightmill.llm JOB DATA OUTPUT [options]``."""

from insightmill.cli import discover_jobs, main
from insightmill.llm import jobs

JOBS = discover_jobs(jobs, "corpus_")

if __name__ == "__main__":
    main(jobs=JOBS)
