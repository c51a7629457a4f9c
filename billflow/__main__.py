"""Entry point for `python -m billflow` and `spark-submit`."""

import sys

from billflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
