"""CLI entry point for ``python -m rillway``."""

from rillway.cli import main

main()
