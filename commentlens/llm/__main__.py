"""Command-line entry point for the corpus jobs: ``python -m commentlens.llm JOB DATA_DIR``."""

from commentlens.cli import main
from commentlens.jobs import collect_jobs
from commentlens.llm import jobs

if __name__ == "__main__":
    main(jobs=collect_jobs(jobs))
