"""CLI entry point for ``python -m barflow`` and ``spark-submit``."""

import sys

from barflow.cli import main

if __name__ == "__main__":
    main(sys.argv[1:])
