"""CLI entry point for ``python -m tickbook`` and ``spark-submit``."""

from tickbook.cli import main

main()
