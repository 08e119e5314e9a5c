"""Entry point for ``python -m adshelf`` and ``spark-submit``."""

import sys

from adshelf.cli import main

if __name__ == "__main__":
    sys.exit(main())
