"""Corpus CLI entry point. Run ``python -m patronage.llm`` or pass this file to ``spark-submit``."""

import sys

from patronage.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
