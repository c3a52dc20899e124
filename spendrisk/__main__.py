"""CLI entry point. Run with `python -m spendrisk` or pass this file to spark-submit."""

import sys

from spendrisk.cli import main

if __name__ == "__main__":
    sys.exit(main())
