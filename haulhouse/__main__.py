"""CLI entry point for ``python -m haulhouse`` and ``spark-submit``."""

from haulhouse.cli import main

main()
