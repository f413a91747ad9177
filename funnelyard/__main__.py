"""Entry point for `python -m funnelyard` and for spark-submit."""

import sys

from funnelyard.cli import main

if __name__ == "__main__":
    sys.exit(main())
