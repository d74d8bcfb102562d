"""CLI entry point for the corpus jobs: ``python -m ripplekit.llm JOB DATA_DIR OUTPUT_DIR``."""

from ripplekit.catalog import get_module_jobs
from ripplekit.cli import main
from ripplekit.llm import jobs

if __name__ == "__main__":
    main(available=get_module_jobs(jobs))
