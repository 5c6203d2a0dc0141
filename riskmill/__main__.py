"""CLI entry point for ``python -m riskmill`` and spark-submit."""

import sys

from riskmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
