"""Entry point for ``python -m sluice.llm``, which runs the CLI with the corpus jobs."""

from sluice.cli import main
from sluice.jobs import get_module_jobs
from sluice.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
