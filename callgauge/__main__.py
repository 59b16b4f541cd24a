"""CLI entry point for ``python -m callgauge`` and ``spark-submit``."""

from callgauge.cli import main

if __name__ == "__main__":
    main()
