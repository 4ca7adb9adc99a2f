"""Entry point for ``python -m platepick`` and for spark-submit."""

import sys

from platepick.cli import main

if __name__ == "__main__":
    sys.exit(main())
