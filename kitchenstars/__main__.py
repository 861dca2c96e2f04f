"""Entry point for ``python -m kitchenstars`` and ``spark-submit``."""

import sys

from kitchenstars.cli import main

if __name__ == "__main__":
    sys.exit(main())
