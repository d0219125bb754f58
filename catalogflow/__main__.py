"""Entry point for ``python -m catalogflow`` and ``spark-submit``."""

import sys

from catalogflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
