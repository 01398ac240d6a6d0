"""CLI entry point for ``python -m shopsignal`` and ``spark-submit``."""

from shopsignal.cli import main

main()
