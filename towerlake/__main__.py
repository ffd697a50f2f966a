"""CLI entry point. Run with ``python -m towerlake``, or pass this file to ``spark-submit``."""

import sys

from towerlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
