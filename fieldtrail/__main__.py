"""CLI entry point for ``python -m fieldtrail`` and ``spark-submit``."""

from fieldtrail.cli import main

if __name__ == "__main__":
    main()
