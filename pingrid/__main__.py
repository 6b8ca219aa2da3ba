"""Entry point for ``python -m pingrid`` and ``spark-submit``."""

import sys

from pingrid.cli import main

if __name__ == "__main__":
    sys.exit(main())
