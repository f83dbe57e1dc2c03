"""Entry point for ``python -m bannercast`` and ``spark-submit``."""

import sys

from bannercast.cli import main

if __name__ == "__main__":
    sys.exit(main())
