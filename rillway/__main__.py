"""CLI entry point for ``python -m rillway`` and ``spark-submit``."""

from rillway.cli import main

if __name__ == "__main__":
    main()
