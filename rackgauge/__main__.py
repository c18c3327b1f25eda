"""CLI entry point for ``python -m rackgauge`` and ``spark-submit``."""

from rackgauge.cli import main

if __name__ == "__main__":
    main()
