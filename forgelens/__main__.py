"""CLI entry point for ``python -m forgelens`` and ``spark-submit forgelens/__main__.py``."""

import sys

from forgelens.cli import main

if __name__ == "__main__":
    sys.exit(main())
