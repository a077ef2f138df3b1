"""Entry point for ``python -m filmyard`` and ``spark-submit``."""

import sys

from filmyard.cli import main

if __name__ == "__main__":
    sys.exit(main())
