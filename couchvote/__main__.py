"""CLI entry point for ``python -m couchvote`` and ``spark-submit``."""

from couchvote.cli import main

if __name__ == "__main__":
    main()
