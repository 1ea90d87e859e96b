"""CLI entry point for ``python -m vidalens`` and ``spark-submit``."""

import sys

from vidalens.cli import main

if __name__ == "__main__":
    sys.exit(main())
