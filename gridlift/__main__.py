"""CLI entry point for ``python -m gridlift`` and ``spark-submit``."""

from gridlift.cli import main

if __name__ == "__main__":
    main()
