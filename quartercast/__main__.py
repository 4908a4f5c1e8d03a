"""CLI entry point. Run with ``python -m quartercast``, or pass this file to ``spark-submit``."""

import sys

from quartercast.cli import main

if __name__ == "__main__":
    sys.exit(main())
