"""CLI entry point for ``python -m fundlake`` and ``spark-submit``."""

from fundlake.cli import main

if __name__ == "__main__":
    main()
