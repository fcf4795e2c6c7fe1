"""CLI entry point. Run ``python -m patronage`` or pass this file to ``spark-submit``."""

import sys

from patronage.cli import main

if __name__ == "__main__":
    sys.exit(main())
