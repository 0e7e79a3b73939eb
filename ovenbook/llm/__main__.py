"""Entry point for ``python -m ovenbook.llm``, the CLI for the training-data jobs."""

import sys

import ovenbook.llm
from ovenbook.cli import main

if __name__ == "__main__":
    sys.exit(main(package=ovenbook.llm))
