"""Entry point for ``python -m spotwatt`` and ``spark-submit``."""

import sys

from spotwatt.cli import main

if __name__ == "__main__":
    sys.exit(main())
