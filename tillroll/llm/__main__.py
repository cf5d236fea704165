"""CLI entry point: ``python -m tillroll.llm QUERY --input FOLDER --output FOLDER``."""

import sys

from tillroll.cli import main
from tillroll.llm.queries import QUERIES

if __name__ == "__main__":
    sys.exit(main(jobs=QUERIES))
