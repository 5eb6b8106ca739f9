"""CLI entry point for the corpus jobs: ``python -m tickertone.llm JOB FOLDER [options]``."""

from tickertone.cli import main
from tickertone.llm.queries import JOBS

if __name__ == "__main__":
    main(offered=JOBS)
