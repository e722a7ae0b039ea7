"""Entry point for `python -m ledgerfold` and `spark-submit`."""

import sys

from ledgerfold.cli import main

if __name__ == "__main__":
    sys.exit(main())
