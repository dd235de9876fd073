"""Entry point for ``python -m haulcast`` and for ``spark-submit``."""

import sys

from haulcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
