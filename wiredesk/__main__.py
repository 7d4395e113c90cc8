"""CLI entry point for ``python -m wiredesk`` and ``spark-submit``."""

from wiredesk.cli import main

if __name__ == "__main__":
    main()
