"""CLI entry point for ``python -m claimsflow`` and ``spark-submit``."""

import sys

from claimsflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
