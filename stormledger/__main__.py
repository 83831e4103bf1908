"""CLI entry point for `python -m stormledger` and `spark-submit stormledger/__main__.py`."""

import sys

from stormledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
