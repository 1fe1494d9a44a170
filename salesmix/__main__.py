"""CLI entry point for `python -m salesmix` or `spark-submit salesmix/__main__.py`."""

import sys

from salesmix.cli import main

sys.exit(main())
