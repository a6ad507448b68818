"""Entry point for `python -m tradeloom` and for spark-submit."""

import sys

from tradeloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
