"""CLI entry point for the corpus jobs: ``python -m arpent.llm JOB --data DIR [options]``."""

from arpent.catalogue import discover_jobs
from arpent.cli import main
from arpent.llm import jobs

raise SystemExit(main(jobs=discover_jobs(jobs)))
