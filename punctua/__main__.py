"""Entry point for ``python -m punctua`` and ``spark-submit``."""

import sys

from punctua.cli import main

if __name__ == "__main__":
    sys.exit(main())
