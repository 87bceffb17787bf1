"""Entry point for ``python -m townsift`` and ``spark-submit``."""

import sys

from townsift.cli import main

if __name__ == "__main__":
    sys.exit(main())
