"""Entry point for ``python -m townledger`` and spark-submit."""

import sys

from townledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
