"""Entry point. Run ``python -m lanemart --help``, or pass this file to ``spark-submit``."""

import sys

from lanemart.cli import main

if __name__ == "__main__":
    sys.exit(main())
