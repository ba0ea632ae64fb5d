"""CLI entry point for the corpus jobs: ``python -m couchvote.llm JOB DATA_DIR``."""

from couchvote.cli import main
from couchvote.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
