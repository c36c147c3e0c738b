"""Entry point for ``python -m fieldmark`` and spark-submit."""

import sys

from fieldmark.cli import main

if __name__ == "__main__":
    sys.exit(main())
