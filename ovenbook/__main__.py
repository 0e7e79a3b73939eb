"""Entry point for ``python -m ovenbook``. This file can also be passed to ``spark-submit``."""

import sys

from ovenbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
